"""Quality scores from graded ratings by ordinal regression with cumulative links.

Grades are ordered: 0, 1, ... up to the best.  One weight per hashed word is
shared by all grades, and ordered thresholds part the score line:
P(grade > k) = sigmoid(score - threshold k).  That gives an expected grade and
the tail probability of reaching any grade, by which texts are selected.

The model is fitted in numpy on a bounded, documented sample of rated texts.
Scoring reads every text whole, in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASHED = 1 << 18
SAMPLE_TEXTS = 3000  # rated texts per grade that the fit reads
DRAWS = 1 << 40  # places in the order in which rated texts are drawn
LEAST_TEXTS = 5  # sampled texts that must share a word before it gets a weight
SURFACE = 8  # features of a text's form, beside its words
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
SPACES = b" \t\n\x0b\f\r"


def features(text: str | None) -> np.ndarray:
    """Distinct hashed words without case and punctuation, and features for marks, capitals and repeats."""
    raw = (text or "").encode()
    marks = len(raw.translate(None, LETTERS + SPACES))
    plain = raw.lower()
    words = plain.translate(None, b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~").split()
    distinct = set(words)
    count = max(1, len(words))
    form = [3 * marks > 2 * count, marks > count, 3 * (len(raw) - len(raw.translate(None, CAPITALS))) > len(raw),
            count < 10, 10 * len(distinct) < 3 * count, 2 * len(distinct) < count, not words]
    hashed = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % (HASHED - SURFACE)
    return np.append(hashed, HASHED - SURFACE + np.flatnonzero(form))


@dataclass
class GradeModel:
    """Weights of the hashed features and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(texts: list[np.ndarray], grades: np.ndarray, rounds: int = 300, rate: float = 0.05, sparsity: float = 1e-3) -> GradeModel:
    """Maximise the likelihood of all grades by accelerated gradient steps over the whole sample.

    Weights whose slope stays under `sparsity` are zero, so that the many words
    that say nothing about quality add no noise to long texts.
    """
    place, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    known = np.bincount(place, minlength=HASHED) >= LEAST_TEXTS
    row, place = row[known[place]], place[known[place]]
    steps = int(grades.max())
    above = grades[:, None] > np.arange(steps)
    share = np.bincount(grades, minlength=steps + 1)
    balance = (len(grades) / (steps + 1) / np.maximum(share, 1))[grades]
    # Thresholds stay in order as a first one and positive gaps.
    at = np.concatenate([np.zeros(HASHED), [-1.0], np.zeros(steps - 1)])
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):
        model = GradeModel(at[:HASHED], np.cumsum(np.append(at[HASHED], np.exp(at[HASHED + 1:]))))
        scores = np.bincount(row, model.weights[place], len(texts))
        # Likelihood of the interval between two thresholds.
        tails = np.hstack([np.ones((len(texts), 1)), model.tails(scores), np.zeros((len(texts), 1))])
        slope = tails * (1 - tails)
        own = np.arange(len(texts))
        chance = np.maximum(tails[own, grades] - tails[own, grades + 1], 1e-9)
        pull = np.zeros_like(tails)
        pull[own, grades] += slope[own, grades] / chance * balance
        pull[own, grades + 1] -= slope[own, grades + 1] / chance * balance
        pull = pull[:, 1:-1] / len(texts)
        cut = -pull.sum(0)
        down = np.empty_like(at)
        down[:HASHED] = np.bincount(place, pull.sum(1)[row], HASHED)
        down[HASHED] = cut.sum()
        down[HASHED + 1:] = cut[::-1].cumsum()[::-1][1:] * np.exp(at[HASHED + 1:])
        # The subgradient of the absolute weights: a zero weight moves only if its slope exceeds `sparsity`.
        free = at[:HASHED] == 0
        down[:HASHED] = np.where(free, np.sign(down[:HASHED]) * np.maximum(np.abs(down[:HASHED]) - sparsity, 0),
                                 down[:HASHED] - sparsity * np.sign(at[:HASHED]))
        before = at[:HASHED].copy()
        first += 0.1 * (down - first)
        second += 0.01 * (down * down - second)
        at += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        at[:HASHED][before * at[:HASHED] < 0] = 0
    return GradeModel(at[:HASHED].astype(np.float32), np.cumsum(np.append(at[HASHED], np.exp(at[HASHED + 1:]))))


def train(docs: DataFrame, ratings: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> GradeModel | None:
    """A model from texts (doc_id, text) and their ratings (doc_id, grade); None without at least two grades.

    Reads up to `sample_texts` texts per grade, those with the smallest id
    hashes.  The sample is drawn from the ratings alone, so only its texts are
    moved.  Rows without a grade or text are left out; repeated ratings are one.
    """
    by_hash = Window.partitionBy("grade").orderBy("draw", "doc_id")
    rated = (ratings.where("grade is not null and doc_id is not null")
             .select("doc_id", F.col("grade").cast("int").alias("grade"), F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS)).alias("draw")).distinct())
    # Twice the wanted share of a grade's draws holds the sample, so one task never ranks a whole grade.  There are few grades.
    share = rated.groupBy("grade").agg((2.0 * DRAWS * sample_texts / F.count("*")).alias("upto"))
    sample = (rated.join(F.broadcast(share), "grade").where("draw < upto").select("doc_id", "grade", "draw")
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_texts).drop("place", "draw"))
    # At most `sample_texts` ids per grade are broadcast.
    drawn = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "grade", "text"))

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.int32) for t in texts])

    rows = drawn.select("doc_id", "grade", hashed("text").alias("at")).toPandas().sort_values(["grade", "doc_id"])
    if rows["grade"].nunique() < 2:
        return None
    return fit([np.asarray(a, np.int64) for a in rows["at"]], rows["grade"].to_numpy(np.int64))


def score(docs: DataFrame, model: GradeModel | None, select_from: int | None = None, least: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, tail_probability and kept of every row.

    The tail probability is that of grade `select_from` (default: the best) or
    better; a text is kept at `least` or more.  Null and empty texts are
    judged by their form alone and are never kept.  Without a model nothing has
    a grade and nothing is kept.
    """
    if model is None:
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("expected_grade"), none.alias("tail_probability"), F.lit(False).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    grade = len(model.thresholds) if select_from is None else select_from

    @F.pandas_udf("expected double, tail double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            tails = own.tails(np.array([own.weights[features(t)].sum() for t in texts], dtype=float))
            yield pd.DataFrame({"expected": tails.sum(1), "tail": tails[:, grade - 1]})

    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return (docs.select("doc_id", has_word.alias("has_word"), judge(F.col("text")).alias("judged"))
            .select("doc_id", F.col("judged.expected").alias("expected_grade"), F.col("judged.tail").alias("tail_probability"),
                    (F.col("has_word") & (F.col("judged.tail") >= least)).alias("kept")))


def grade(quality: Column, toxic: Column) -> Column:
    """Ratings from two yes/no labels: 0 toxic, 1 poor, 2 good; null where a label is missing."""
    return F.when(toxic == 1, F.lit(0)).when(quality == 0, F.lit(1)).when((quality == 1) & (toxic == 0), F.lit(2))
