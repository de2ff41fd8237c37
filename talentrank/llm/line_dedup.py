"""Removal of passages that repeat across (or within) documents, by winnowing over line hashes.

A span is a shortest run of whole lines holding at least `min_words` words.
The smallest line hash of a span is its fingerprint: two documents that share a
passage of `min_words` words share a whole span, and so its fingerprint.  Only
spans whose fingerprint was selected at two or more positions are compared.
Spans are taken forwards from every line and backwards to every line, so the
repeated spans of a passage together reach exactly to both its ends.  The first
occurrence by (doc_id, line) stays; the lines of later ones go.

Everything is a built-in expression.  A passage in a third of all documents
costs one row per occurrence: occurrences meet their first one, not each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentrank.llm.columns import BLANKS, let, n_words
from talentrank.session import cut_lineage, stored

MIN_WORDS = 50
DOC = ["doc_id", "version"]


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: document, position, hash and words before and up to the line."""
    line = F.btrim(F.col("line"), F.lit(BLANKS))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select(*DOC, "pos", F.xxhash64(line).alias("hash"),
                     F.when(line == "", 0).otherwise(F.size(F.split(line, r"[\x20\x09-\x0D]+"))).cast("long").alias("n"))
             .where("n > 0")
             .repartition(*DOC)
             .dropDuplicates([*DOC, "pos"]))
    upto = F.sum("n").over(Window.partitionBy(*DOC).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    return lines.withColumn("after", upto).withColumn("before", F.col("after") - F.col("n"))


def _spans(lines: DataFrame, min_words: int) -> DataFrame:
    """Spans with their content hash and fingerprint (hash and position of the smallest line)."""
    def over(frame, first, last):
        return F.struct(
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
            first.alias("first"), last.alias("last"), F.sum("n").over(frame).alias("words"),
            F.min(F.struct("hash", "pos")).over(frame).alias("mark"))

    ahead = Window.partitionBy(*DOC).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*DOC).orderBy("after").rangeBetween(1 - min_words, 0)
    both = F.array(over(ahead, F.col("pos"), F.max("pos").over(ahead)), over(behind, F.min("pos").over(behind), F.col("pos")))
    return (lines.select(*DOC, both.alias("both"))
            .select(*DOC, F.inline("both"))
            .where(F.col("words") >= min_words)
            .select(*DOC, "content", "first", "last", F.col("mark.hash").alias("mark"), F.col("mark.pos").alias("mark_pos")))


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Spans (doc_id, version, first, last) whose lines occur earlier in the corpus."""
    spans = stored(_spans(_lines(docs), min_words), "line-spans")
    place = F.struct(*DOC, "mark_pos")
    shared = spans.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("mark")
    candidates = spans.join(shared, "mark", "left_semi").select(*DOC, "content", "first", "last")
    start = F.struct(*DOC, "first")
    # Stored first, so that the join deals both sides anew and can split a passage found very often.
    earliest = cut_lineage(candidates.groupBy("content").agg(F.min(start).alias("earliest"), F.max(start).alias("latest"))
                           .where("earliest != latest").select("content", "earliest"))
    return candidates.join(earliest, "content").where(start != F.col("earliest")).select(*DOC, "first", "last")


def _runs(spans: DataFrame) -> DataFrame:
    """One sorted array of disjoint line runs per document."""
    by_start = Window.partitionBy(*DOC).orderBy("first", "last")
    reach = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("fresh", F.when(F.col("first") <= reach, 0).otherwise(1))
            .withColumn("run", F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*DOC, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")))


def _without(runs, lines):
    """`lines` without the runs: the slices between them, in order."""
    gaps = F.transform(runs, lambda run, i: F.slice(
        lines, F.coalesce(F.get(runs, i - 1)["last"], F.lit(-1)) + 2,
        run["first"] - F.coalesce(F.get(runs, i - 1)["last"], F.lit(-1)) - 1))
    return F.concat(F.flatten(gaps), F.slice(lines, F.element_at(runs, -1)["last"] + 2, F.greatest(F.size(lines), F.lit(1))))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with repeated passages cut from `text`, plus `removed_words` (long).

    Lines count as equal when they agree apart from surrounding white space.
    Texts of fewer than `min_words` words, null and empty texts stay as they
    are.  Rows that repeat both doc_id and text are one document and get the
    same text.  A copy of a whole earlier document ends with an empty text.
    A column `removed_words` of `docs` is replaced.
    """
    runs = _runs(repeated_spans(docs.select("doc_id", "text"), min_words))
    text = F.col("doc.text")
    # All columns of `docs` travel in one struct, so that none can clash with those of the runs.
    joined = (docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_version"))
              .join(runs, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_version") == F.col("version")), "left")
              .withColumn("kept", F.when(F.col("runs").isNotNull(),
                                         F.array_join(let(F.split(text, "\n"), lambda x: _without(F.col("runs"), x)), "\n"))))
    removed = F.when(F.col("kept").isNotNull(), n_words(text) - n_words(F.col("kept"))).otherwise(F.lit(0))
    return joined.select(*[(F.coalesce("kept", text) if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed_words"],
                         removed.cast("long").alias("removed_words"))
