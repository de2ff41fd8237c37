"""Runnable corpus jobs: each takes a session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.llm import (
    decontaminate,
    graded_quality,
    html_text,
    language_id,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    ranked_search,
    simhash_dedup,
    warc,
)
from talentrank.session import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder, with the schema of its files."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and verdict of the quality rules for every document."""
    return quality_rules.quality_report(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages cut that occur earlier in the corpus."""
    return line_dedup.remove_repeats(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_words")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items found."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix at the target weights takes."""
    return mixing.mix(table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read every record back, and report its type, payload size and digest."""
    index = warc.write_archives(table(spark, data_dir, "pages"), run_folder(spark, "warc"))
    read = warc.read_records(index, with_payload=False)
    return read.select(warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       warc.page_id(F.col("refers_to")).alias("refers_to"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a network trained on four fifths of them."""
    docs = table(spark, data_dir, "documents")
    return (language_id.predict(docs, language_id.train(docs))
            .select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(table(spark, data_dir, "pages"))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep, learned from the rated ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    rating = labels.select("doc_id", graded_quality.grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return graded_quality.score(docs, graded_quality.train(docs, rating))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every tokenised document in training sequences, with a checksum of its token ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = packing.pieces(table(spark, data_dir, "documents"), vocabulary)
    return packing.place(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for every benchmark item."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
