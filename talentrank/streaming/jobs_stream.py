"""Job table maintained from a stream of job-form submissions.

The latest valid edit per job id is kept by a streaming max_by aggregation,
whose state lives in Spark's checkpointed state store: a late edit (older
edited_at, or equal time and smaller edit_id) never wins, and a restart
resumes from the checkpoint without loss.  Each micro-batch writes the
complete table of winning edits as a new version; the job table is the
postings overridden by those edits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.operators.jobs import JOB_COLUMNS, edits_as_jobs
from talentrank.sources.tables import JOB_EDITS
from talentrank.streaming.common import latest_version, read_stream, run_to_end, write_version


def start_job_edits_stream(spark: SparkSession, edits_path: str, folder: str, files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Start the stream; winning edits are written under folder/latest_edits."""
    edits = read_stream(spark, edits_path, JOB_EDITS, files_per_trigger)
    valid = edits.where(
        F.col("job_id").isNotNull() & (F.col("job_id") != "") & F.col("title").isNotNull() & (F.col("title") != "")
    )
    payload = [c for c in JOB_EDITS.fieldNames() if c != "job_id"]
    latest = valid.groupBy("job_id").agg(
        F.max_by(F.struct(*payload), F.struct("edited_at", "edit_id")).alias("e")
    ).select("job_id", "e.*")
    out = os.path.join(folder, "latest_edits")
    writer = (
        latest.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(lambda df, batch_id: write_version(df, out, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def job_table(spark: SparkSession, postings: DataFrame, folder: str) -> DataFrame:
    """Postings with every job that has a winning edit replaced or added."""
    latest = latest_version(spark, os.path.join(folder, "latest_edits"))
    edited_cols = [*JOB_COLUMNS, "source", "edit_id"]
    kept = postings.select(*JOB_COLUMNS, F.lit("posting").alias("source"), F.lit(None).cast("bigint").alias("edit_id"))
    if latest is None:
        return kept
    edited = edits_as_jobs(latest).select(*edited_cols)
    return kept.join(edited.select("job_id"), "job_id", "left_anti").unionByName(edited)


def upsert_jobs_stream(spark: SparkSession, postings: DataFrame, edits_path: str, folder: str) -> DataFrame:
    run_to_end(start_job_edits_stream(spark, edits_path, folder))
    return job_table(spark, postings, folder)
