"""Prepares a text corpus for training: quality rules, repeated passages, near-duplicates, benchmark leaks, mixing.

Each stage is a function (spark, docs, data_dir) -> DataFrame over everything
the stage before it kept.  Stages are written as Parquet and read again, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.llm import decontaminate, line_dedup, mixing, quality_rules, simhash_dedup
from talentrank.llm.jobs import table
from talentrank.session import stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; a document with nothing else in it goes."""
    text = F.col("text")
    kept = line_dedup.remove_repeats(docs).where((F.col("removed_words") == 0) | text.rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[F.length(text).cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_one_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the final mix, with the words taken from each and its first place in the mix."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("source mix", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
