"""Pairing candidates with jobs and cutting per-group top-k lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentrank.functions.numbers import rank_key

# Jobs are broadcast to the candidate partitions in batches of at most this many.
MAX_JOBS_PER_BATCH = 5_000


def pair_with_jobs(candidates: DataFrame, jobs: DataFrame, max_jobs: int = MAX_JOBS_PER_BATCH) -> DataFrame:
    """Every candidate row paired with every job row.

    The job table is a small dimension; it is broadcast so each candidate
    partition expands in place and candidates never move.  A job table larger
    than `max_jobs` rows is split into hash batches, each broadcast on its own,
    so the broadcast stays bounded whatever the catalogue size.
    """
    n_jobs = jobs.count()
    if n_jobs <= max_jobs:
        return candidates.crossJoin(F.broadcast(jobs))
    batches = math.ceil(n_jobs / max_jobs)
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(batches))
    parts = [candidates.crossJoin(F.broadcast(jobs.where(bucket == b))) for b in range(batches)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k(df: DataFrame, group: list[str], score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by score (rounded to 9 decimals) descending,
    ties to the larger candidate_id.

    The filter on a literal k lets Spark cut each partition to its local top k
    before the shuffle (a partial window group limit), so only k rows per group
    and partition move, and a group as large as the whole pool never lands in
    one task.
    """
    w = Window.partitionBy(*group).orderBy(rank_key(F.col(score)).desc(), F.col("candidate_id").desc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
