"""Quality rules evaluated as a short-circuit cascade.

Each rule is a boolean expression that is true for a text to reject.  A small
sample gives every rule its cost (seconds) and selectivity (share rejected);
the cascade then tries the rules by rejections per second, and a rejected text
never reaches the rules after the one that rejected it.  The order changes the
work, never the verdict: a text is kept when no rule rejects it.

Everything is a built-in expression; there is no Python code on the executors.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentrank.llm.columns import WORD, let, n_words, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words in a repeated window
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_ROWS = 500  # rows that the cost and selectivity estimates read


def n_symbols(text: Column) -> Column:
    """Characters of the text that are one of SYMBOLS."""
    return F.length(F.regexp_replace(text, "[^" + SYMBOLS + "]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that are equal to an earlier line of the text."""
    def repeats(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    return let(F.split(text, "\n"), lambda lines: F.when(repeats(lines) == 0, F.lit(0)).otherwise(
        let(F.filter(lines, lambda line: line.rlike(WORD)), repeats))).cast("long")


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending positions `starts`."""
    steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_starts(hashes: Column) -> Column:
    """Ascending positions of the windows whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(ordered, lambda s: F.sort_array(F.transform(
        F.filter(F.transform(s, lambda x, k: F.struct(
            x["i"].alias("i"),
            (F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
             | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]),
        lambda x: x["i"])))


def repeated_words(tokens: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text, the first occurrence included.

    Windows are compared by a 64-bit hash of their words.  Texts without any
    repeat stop at the distinct count; only the others sort their hashes.
    """
    last = F.size(tokens) - WINDOW
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]))
    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(let(_repeated_starts(h), _covered)))
    return F.when(last < 1, F.lit(0)).otherwise(found).cast("long")


def word_stats(text: Column) -> Column:
    """A struct of n_words, word_chars (code points in words) and n_repeat_words from one split of the text."""
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))


def base_failed(count: Column, repeated: Column) -> Column:
    """The two rules every corpus gets: too few words, or over a fifth of them in repeated windows."""
    return (count < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * count)


def base_rules(text: Column, count: Column) -> dict[str, Column]:
    """The base rules as separate rules over a text and its word count, for use inside a cascade."""
    return {
        "few_words": count < MIN_WORDS,
        "repeated_words": 100 * let(words(text), repeated_words) > MAX_REPEATED_PERCENT * count,
    }


def style_rules(text: Column, count: Column, symbols: Column | None = None, repeats: Column | None = None) -> dict[str, Column]:
    """Rules on symbols, word length, capitals and repeated lines.

    Every limit is relative to the text's own size, so the rules act alike on
    short and long texts.  Counts of symbols and of repeated lines are taken
    from the text unless the caller has them already.
    """
    symbols = n_symbols(text) if symbols is None else symbols
    repeats = duplicate_lines(text) if repeats is None else repeats
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return {
        "symbols": 10 * symbols > 3 * count,
        "word_length": (F.length(text) < 3 * count) | (F.length(text) > 16 * count),
        "capitals": 3 * capitals > F.length(text),
        "duplicate_lines": (repeats > 2) & (10 * repeats > 3 * F.size(F.split(text, "\n"))),
    }


def estimate(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, float]]:
    """(seconds, share rejected) of each rule on the first `sample_rows` rows.

    A limited collect reads only as many partitions as it needs and returns one
    boolean a row.  The time of a trivial rule is taken off every measurement.
    """
    def run(rule: Column) -> tuple[float, float]:
        began = time.perf_counter()
        hits = docs.select(F.coalesce(rule, F.lit(False)).alias("hit")).limit(sample_rows).collect()
        return time.perf_counter() - began, sum(r.hit for r in hits) / max(1, len(hits))

    trivial = F.length(F.col("text")) < 0
    run(trivial)
    idle = run(trivial)[0]
    measured = {name: run(rule) for name, rule in rules.items()}
    return {name: (max(seconds - idle, 0.001), share) for name, (seconds, share) in measured.items()}


def order_rules(estimates: dict[str, tuple[float, float]]) -> list[str]:
    """Rule names by rejections per second, best first; ties go to the cheaper rule, then to the name."""
    return sorted(estimates, key=lambda n: (-estimates[n][1] / estimates[n][0], estimates[n][0], n))


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """The name of the first rule that rejects, or null; later rules are not evaluated for a rejected row."""
    failed = F.lit(None).cast("string")
    for name in reversed(order):
        failed = F.when(rules[name], F.lit(name)).otherwise(failed)
    return failed


def quality_report(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`doc_id`, the five features, base_failed, kept and failed_rule of every document.

    A null or empty text has no words and fails the base rules.  Repeated rows
    are judged one by one.  `failed_rule` is null for kept rows and `base` for
    rows that fail a base rule; those rows skip the cascade.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = order_rules(estimate(docs, style_rules(text, n_words(text)), sample_rows))
    measured = docs.select("doc_id", text.alias("text"), word_stats(text).alias("stats"),
                           n_symbols(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"))
    count, repeated = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    rules = style_rules(F.col("text"), count, F.col("n_symbols"), F.col("n_dup_lines"))
    failed = F.when(base_failed(count, repeated), F.lit("base")).otherwise(cascade(rules, order))
    return (measured
            .select("doc_id", "stats.*", "n_symbols", "n_dup_lines", failed.alias("failed_rule"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    F.coalesce(F.col("failed_rule") == "base", F.lit(False)).alias("base_failed"),
                    F.col("failed_rule").isNull().alias("kept"), "failed_rule"))


def keep_good(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule rejects, unchanged; base and style rules share one cascade."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def rules(count: Column) -> dict[str, Column]:
        return base_rules(text, count) | style_rules(text, count)

    order = order_rules(estimate(docs, rules(n_words(text)), sample_rows))
    return docs.where(let(n_words(text), lambda count: cascade(rules(count), order)).isNull())
