"""One stored job table that job-form edits change in place.

The table is a folder to which every run appends the rows of the jobs it edits, with their text queries.  A job's
current row is that of its newest edit, so a run costs what its edits cost, a repeated run changes nothing, and
readers never see half a change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.operators.jobs import JOB_COLUMNS, edit_outcomes, edits_as_jobs, job_texts, latest_valid_edits
from talentrank.session import cut_lineage


def create_job_table(postings: DataFrame, folder: str) -> None:
    """Store the postings as a new job table below `folder`."""
    rows = postings.select(*JOB_COLUMNS, F.lit("posting").alias("source"), F.lit(None).cast("bigint").alias("edit_id"),
                           F.lit(None).cast("timestamp").alias("edited_at"))
    rows.withColumns(job_texts()).write.parquet(os.path.join(folder, "jobs"))


def read_job_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every job."""
    rows = spark.read.parquet(os.path.join(folder, "jobs"))
    newest = F.max_by(F.struct(*[c for c in rows.columns if c != "job_id"]), F.struct("edited_at", "edit_id"))
    return rows.groupBy("job_id").agg(newest.alias("row")).select("job_id", "row.*")


def apply_edits(spark: SparkSession, edits: DataFrame, folder: str) -> DataFrame:
    """Apply edits to the stored table in their order of arrival (edit_id); what each one did.

    Later runs go on from the stored table, so edits may come in one run or, in order, in several.
    """
    # Stored first, as the append changes the table that the outcomes are read from.
    outcomes = cut_lineage(edit_outcomes(read_job_table(spark, folder), edits))
    changed = edits_as_jobs(latest_valid_edits(edits)).withColumns(job_texts())
    changed.write.mode("append").parquet(os.path.join(folder, "jobs"))
    return outcomes
