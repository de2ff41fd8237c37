"""Readers of the input tables, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw application-form export: every form field is text, exactly as typed.
APPLICANTS = _schema(
    ("candidate_id", L), ("submitted_at", TS), ("full_name", S), ("email", S), ("whatsapp", S),
    ("birth_date", S), ("desired_position", S), ("experience", S), ("education", S), ("major", S),
    ("skills", S), ("expected_salary", S), ("address", S), ("status", S),
)

# Rows of bulk-import files; a header a file lacked is null in all its rows.
INTAKE_ROWS = _schema(
    ("upload_id", L), ("row_no", I), ("uploaded_at", TS), ("full_name", S), ("name", S),
    ("email", S), ("phone", S), ("desired_position", S), ("position", S), ("skills", S),
    ("address", S), ("status", S), ("experience", S), ("education", S), ("major", S), ("salary", S),
)

JOB_POSTINGS = _schema(
    ("job_id", S), ("title", S), ("description", S), ("required_skills", ARR),
    ("preferred_skills", ARR), ("keywords", ARR), ("min_experience", I), ("max_experience", I),
    ("preferred_education", S), ("salary_min", L), ("salary_max", L),
)

JOB_EDITS = _schema(
    ("edit_id", L), ("edited_at", TS), ("job_id", S), ("title", S), ("description", S),
    ("required_text", S), ("preferred_text", S), ("min_experience", I), ("max_experience", I),
    ("preferred_education", S), ("salary_min", L), ("salary_max", L),
)

SKILL_ALIASES = _schema(("skill", S), ("alias", S), ("position", I))

SHORTLIST_REQUESTS = _schema(
    ("request_id", L), ("requested_at", TS), ("job_id", S), ("top_k", I),
    ("w_skills", D), ("w_content", D), ("w_collaborative", D), ("w_feature", D),
)

PROFILE_LOOKUPS = _schema(("lookup_id", L), ("looked_up_at", TS), ("candidate_name", S), ("job_id", S))

SCHEMAS = {
    "applicants": APPLICANTS,
    "intake_rows": INTAKE_ROWS,
    "job_postings": JOB_POSTINGS,
    "job_edits": JOB_EDITS,
    "skill_aliases": SKILL_ALIASES,
    "shortlist_requests": SHORTLIST_REQUESTS,
    "profile_lookups": PROFILE_LOOKUPS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
