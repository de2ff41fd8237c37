"""Candidate import over intake rows arriving as a stream.

Each micro-batch records its rows in a delivery log, one folder per batch
(overwritten when a batch is replayed after a restart, so nothing counts
twice), and then re-derives the import from the log: which row wins each
email follows (upload_id, row_no), not arrival order, so a late row can take
an email from a row accepted earlier.  The per-upload counts, the rows added
to the pool and the quarantine are written as a new version per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.operators import intake
from talentrank.sources.tables import INTAKE_ROWS
from talentrank.streaming.common import latest_version, read_stream, run_to_end, write_version


def start_import_stream(spark: SparkSession, intake_path: str, applicants: DataFrame, folder: str,
                        files_per_trigger: int | None = None, available_now: bool = True):
    stream = read_stream(spark, intake_path, INTAKE_ROWS, files_per_trigger)
    log = os.path.join(folder, "delivered")
    known = intake.known_email_keys(applicants)
    start = applicants.agg(F.max("candidate_id")).first()[0] or 0

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))
        delivered = spark.read.schema(INTAKE_ROWS).parquet(os.path.join(log, "batch=*"))
        checked = intake.validate_intake(intake.scan_intake(delivered))
        kept = intake.reject_duplicate_emails(checked, known)
        accepted = checked.join(kept.select(*intake.ROW_KEY), intake.ROW_KEY, "left_semi")
        added = intake.as_candidate_rows(intake.assign_ids(intake.intake_features(accepted), start))
        write_version(intake.import_counts(checked, kept), os.path.join(folder, "counts"), batch_id)
        write_version(added, os.path.join(folder, "pool_additions"), batch_id)
        write_version(intake.failure_reasons(checked, kept, known), os.path.join(folder, "quarantine"), batch_id)

    writer = stream.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint")).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def import_counts(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_version(spark, os.path.join(folder, "counts"))
    if latest is None:
        return spark.createDataFrame([], "upload_id bigint, accepted bigint, failed bigint")
    return latest


def import_candidates_stream(spark: SparkSession, intake_path: str, applicants: DataFrame, folder: str) -> DataFrame:
    run_to_end(start_import_stream(spark, intake_path, applicants, folder))
    return import_counts(spark, folder)
