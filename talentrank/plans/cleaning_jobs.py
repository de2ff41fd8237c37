"""Jobs over the applicant table alone: scanning, cleaning and feature columns.

Each function takes a session and a data folder and returns a DataFrame.
All of them are single projections over the applicants (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.config import DEFAULT_AS_OF
from talentrank.functions.dates import candidate_age as age_expr
from talentrank.functions.numbers import experience_years as years_expr
from talentrank.functions.numbers import normalize_salary as salary_expr
from talentrank.functions.numbers import salary_label as label_expr
from talentrank.functions.skills import parse_skills as skills_expr
from talentrank.functions.text import normalize_text as norm_expr
from talentrank.operators import cleaning
from talentrank.plans import inputs
from talentrank.session import stored
from talentrank.sources.form_csv import read_form_csv


def scan_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw candidate table: null tokens become nulls, whatsapp becomes phone."""
    return inputs.applicants(spark, data_dir)


def parse_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's skills cell as an ordered array and its size."""
    skills = skills_expr(F.col("skills"))
    return inputs.applicants(spark, data_dir).select(
        "candidate_id", skills.alias("skills_list"), F.size(skills).cast("int").alias("skills_count")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching form of each applicant's skills, position and major."""
    return inputs.applicants(spark, data_dir).select(
        "candidate_id",
        norm_expr(F.col("skills")).alias("skills_norm"),
        norm_expr(F.col("desired_position")).alias("position_norm"),
        norm_expr(F.col("major")).alias("major_norm"),
    )


def experience_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of experience stated in each applicant's free text."""
    return inputs.applicants(spark, data_dir).select(
        "candidate_id", years_expr(F.col("experience")).alias("experience_years")
    )


def candidate_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age from the birth date in any of four layouts, clamped to working age."""
    return inputs.applicants(spark, data_dir).select(
        "candidate_id", age_expr(F.col("birth_date"), DEFAULT_AS_OF).alias("age")
    )


def normalize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected salary in whole rupiah."""
    return inputs.applicants(spark, data_dir).select(
        "candidate_id", salary_expr(F.col("expected_salary")).alias("expected_salary_normalized")
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant text columns with the scoring defaults filled in."""
    return cleaning.fill_defaults(inputs.applicants(spark, data_dir)).select("candidate_id", *cleaning.TEXT_COLUMNS)


def candidate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills document and combined document of each applicant."""
    return cleaning.candidate_documents(inputs.applicants(spark, data_dir))


def clean_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned candidate table with every derived feature column, stored for later steps."""
    return stored(inputs.candidates(spark, data_dir), "cleaned-candidates")


def salary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short rupiah label of each applicant's normalised salary."""
    salary = salary_expr(F.col("expected_salary"))
    return inputs.applicants(spark, data_dir).select(
        "candidate_id", salary.alias("expected_salary_normalized"), label_expr(salary).alias("label")
    )


def clean_form_export(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Clean a CSV form export, store the cleaned table in the new folder `folder`, and return it."""
    cleaning.clean_candidates(cleaning.scan_candidates(read_form_csv(spark, path))).write.parquet(folder)
    return spark.read.parquet(folder)
