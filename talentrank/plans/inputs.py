"""Loading and preparing the input tables of a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from talentrank.config import DEFAULT_AS_OF
from talentrank.operators.cleaning import clean_candidates, scan_candidates
from talentrank.sources.tables import read_table


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition `df` on `key` when its scan has fewer splits than the cluster has cores.

    A large table arrives in many file splits and is left alone; a table held
    in a few large row groups would otherwise run its row-wise parsing in a
    handful of tasks.  Partitioning on the key also co-locates every row of
    one key for the per-key aggregations that follow.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applicants with null tokens as nulls and working column names."""
    return scan_candidates(spread(read_table(spark, data_dir, "applicants"), "candidate_id"))


def candidates(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The cleaned candidate table."""
    return clean_candidates(applicants(spark, data_dir), as_of)


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_postings")


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_aliases")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
