"""Reader of the applicant form export when it arrives as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Form headers and the working column names they map to.
FORM_HEADERS = {
    "Full name": "full_name",
    "Email address": "email",
    "WhatsApp number": "whatsapp",
    "Date of birth": "birth_date",
    "Desired positions": "desired_position",
    "Experience": "experience",
    "Highest formal of education": "education",
    "Faculty/Major": "major",
    "Skills": "skills",
    "Expected salary (IDR)": "expected_salary",
    "Current address": "address",
    "Current status": "status",
}


def read_form_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a form export, a CSV file or a folder of them, as the raw applicants table.

    Columns are found by header name and may come in any order; those the
    export lacks are null.  All cells stay text, so phone numbers keep their
    leading zeros.  Quoted cells may span lines, so a file is read by one task:
    deliver large exports as several files with the same header.  Without a
    `candidate_id` column, ids follow the order of the files.
    """
    options = {"header": True, "multiLine": True, "escape": '"'}
    found = spark.read.csv(path, **options).columns
    raw = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in found])).csv(path, **options)
    number = F.col("candidate_id").cast("bigint") if "candidate_id" in found else F.monotonically_increasing_id()
    return raw.select(number.alias("candidate_id"), F.lit(None).cast("timestamp").alias("submitted_at"), *[
        (F.col(f"`{header}`") if header in found else F.lit(None).cast("string")).alias(name) for header, name in FORM_HEADERS.items()])
