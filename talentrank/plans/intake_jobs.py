"""Bulk import and job-form jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.config import DEFAULT_AS_OF
from talentrank.operators import intake
from talentrank.operators.jobs import job_documents as job_docs
from talentrank.operators.jobs import upsert_jobs as upsert
from talentrank.plans import inputs


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.scan_intake(inputs.table(spark, data_dir, "intake_rows"))


def scan_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candidate-shaped submission per delivered intake row."""
    return _submissions(spark, data_dir)


def validate_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submission's validity and first failing rule."""
    return intake.validate_intake(_submissions(spark, data_dir)).select("upload_id", "row_no", "valid", "reject_reason")


def _accepted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    checked = intake.validate_intake(_submissions(spark, data_dir))
    known = intake.known_email_keys(inputs.table(spark, data_dir, "applicants"))
    return checked, known, intake.reject_duplicate_emails(checked, known)


def reject_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions kept after removing repeated and already known emails."""
    return _accepted(spark, data_dir)[2]


def intake_features(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Candidate feature columns of the accepted submissions, by the import rules."""
    checked, _, kept = _accepted(spark, data_dir)
    rows = checked.join(kept.select(*intake.ROW_KEY), intake.ROW_KEY, "left_semi")
    feats = intake.intake_features(rows, as_of)
    return feats.select(
        "upload_id", "row_no", "skills_list", "skills_count", "skills", "skills_text", "skills_cleaned",
        "combined_text", "experience_years", "expected_salary_normalized", "age",
    )


def intake_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed submissions counted by reason."""
    checked, known, kept = _accepted(spark, data_dir)
    failed = intake.failure_reasons(checked, kept, known)
    return failed.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def job_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's normalised skills query and full-text query."""
    return job_docs(inputs.jobs(spark, data_dir))


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job table after applying every valid job-form edit (latest wins)."""
    return upsert(inputs.jobs(spark, data_dir), inputs.table(spark, data_dir, "job_edits"))
