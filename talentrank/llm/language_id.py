"""Language identification by a small convolutional network over bytes.

A text is cut into windows of WINDOW bytes.  Filters two and four bytes wide
slide over each window, the strongest answer of every filter is kept, and a
softmax layer turns the answers into probabilities; a text gets the mean over
all its windows.  The network is trained in numpy on a bounded sample of
labelled texts and applied to batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
FILTERS = 16
SAMPLE_TEXTS = 400  # labelled texts per language that the training reads
BATCH = 512
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """All bytes of the lower-cased text in rows of WINDOW, the last one filled with spaces."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    rows = max(1, -(-len(raw) // WINDOW))
    out = np.full(rows * WINDOW, 32, np.uint8)
    out[:len(raw)] = raw
    return out.reshape(rows, WINDOW)


class ByteNetwork:
    """Filters of two and four bytes, max pooling, softmax."""

    def __init__(self, classes: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.classes = classes
        self.two = rng.normal(0, 0.3, (2, 256, FILTERS)).astype(np.float32)
        self.four = rng.normal(0, 0.3, (4, 256, FILTERS)).astype(np.float32)
        self.out = rng.normal(0, 0.1, (2 * FILTERS + 1, len(classes))).astype(np.float32)

    def tables(self) -> tuple[np.ndarray, ...]:
        """The filters' answers to every pair of bytes."""
        def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a[:, None] + b[None]).reshape(1 << 16, FILTERS)

        return pair(*self.two), pair(*self.four[:2]), pair(*self.four[2:])

    def answers(self, x: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Answers at every position: of the two-byte and of the four-byte filters."""
        pairs = x[:, :-1].astype(np.intp) << 8 | x[:, 1:]
        two, low, high = tables
        return two.take(pairs, 0), low.take(pairs[:, :-2], 0) + high.take(pairs[:, 2:], 0)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.out[:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def probabilities(self, x: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
        parts = [self._softmax(np.concatenate([a.max(1) for a in self.answers(x[i:i + BATCH], tables)], 1)) for i in range(0, len(x), BATCH)]
        return np.concatenate(parts)

    def fit(self, x: np.ndarray, labels: np.ndarray, rounds: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 6) -> None:
        """Minimise the cross-entropy by Adam."""
        rng = np.random.default_rng(seed)
        weights = [self.two, self.four, self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                own, step = order[at:at + batch], step + 1
                rows, where, pooled = x[own], [], []
                for answer in self.answers(rows, self.tables()):
                    where.append(answer.argmax(1))
                    pooled.append(np.take_along_axis(answer, where[-1][:, None], 1)[:, 0])
                pooled = np.concatenate(pooled, 1)
                error = self._softmax(pooled)
                error[np.arange(len(own)), labels[own]] -= 1
                error /= len(own)
                back = error @ self.out[:-1].T * (pooled > 0)
                slopes = [np.zeros_like(w) for w in weights]
                slopes[2][:-1], slopes[2][-1] = np.maximum(pooled, 0).T @ error, error.sum(0)
                for slope, place, part in zip(slopes, where, np.split(back, 2, 1), strict=False):
                    for j in range(len(slope)):
                        np.add.at(slope[j], (np.take_along_axis(rows, place + j, 1), np.arange(FILTERS)), part)
                for w, s, m, v in zip(weights, slopes, first, second, strict=True):
                    m += 0.1 * (s - m)
                    v += 0.001 * (s * s - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never reads."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """A network fitted on two windows of up to `sample_texts` texts per language; None without labelled text.

    The sample is the texts with the smallest id hashes, so every run draws the same ones.
    """
    # Each drawn window starts at a place given by the id, anywhere in the text.
    def piece(seed: int) -> Column:
        room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
        return F.substring("text", (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), room) + 1).cast("int"), F.lit(WINDOW))

    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = (usable.select("doc_id", "lang", F.array(piece(1), piece(2)).alias("pieces"))
             .withColumn("place", place).where(F.col("place") <= sample_texts).orderBy("lang", "place").collect())
    if not drawn:
        return None
    classes = sorted({r.lang for r in drawn})
    rows = [(windows(p)[0], classes.index(r.lang)) for r in drawn for p in r.pieces]
    network = ByteNetwork(classes)
    network.fit(np.array([x for x, _ in rows]), np.array([y for _, y in rows]))
    return network


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score of every row; `und` with score 0 for a text that is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        tables = own.tables()
        for texts in batches:
            out, held, size = [], [], 0

            def settle() -> None:
                if held:
                    likely = own.probabilities(np.concatenate(held), tables)
                    ends = np.cumsum([len(h) for h in held])
                    means = np.add.reduceat(likely, np.append(0, ends[:-1]), 0) / np.diff(ends, prepend=0)[:, None]
                    out.extend(zip(means.argmax(1), means.max(1), strict=True))
                    held.clear()

            for text in texts:
                held.append(windows(text or ""))
                size += len(held[-1])
                if size >= BATCH:
                    settle()
                    size = 0
            settle()
            yield pd.DataFrame({"lang": [own.classes[k] for k, _ in out], "score": [min(1.0, float(p)) for _, p in out]})

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (docs.select("doc_id", known.alias("known"), guess(F.col("text")).alias("guess"))
            .select("doc_id", F.when(F.col("known"), F.col("guess.lang")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"),
                    F.when(F.col("known"), F.col("guess.score")).otherwise(F.lit(0.0)).alias("score")))
