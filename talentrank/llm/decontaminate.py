"""Search for benchmark passages in documents, tolerant of edited words.

The unit is the word, lower-cased and without punctuation.  A document holds an
item if some stretch of it is within MAX_EDITS of the item's length in word
edits.  The steps for each document:

1. Keep the item-sized windows that share enough word pairs with an item.  Every
   edit destroys at most two pairs, so no true match is lost here.
2. Embed windows and items by a random walk that turns edit distance into
   Hamming distance: at every step a random function of the current word says
   whether to move on.  After an edit the two walks soon meet again.
3. Sample SAMPLED coordinates of the embedding as a hash key.  Each of TABLES
   repetitions uses its own walk and coordinates; together they reach a recall
   of about 99% at the largest distance allowed.
4. Verify every candidate by its exact edit distance.

An item of fewer than MIN_ITEM_WORDS words leaves no room for edits, so it is
looked up as it is.

Benchmarks of any size are searched in blocks of BLOCK_ITEMS items; only one
block at a time is sent to the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.llm.rows import numbered

MAX_EDITS = 0.125  # of an item's words
MIN_ITEM_WORDS = 8
TABLES = 16
SAMPLED = 1
BLOCK_ITEMS = 5_000
WINDOWS = 2048  # embedded at a time
SEED = 20240101
PUNCTUATION = b"!\"'()*,-.:;?[]_`"


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode().translate(None, PUNCTUATION).split()


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(distance, end) of the stretch of `text` closest to `item`, in word edits."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class ItemIndex:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]], tables: int = TABLES, sampled: int = SAMPLED, max_edits: float = MAX_EDITS):
        self.vocabulary: dict[bytes, int] = {}
        self.max_edits = max_edits
        self.items: list[tuple[int, np.ndarray]] = []
        self.short: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(lambda: defaultdict(list))  # by length and words
        for item_id, text in items:
            words = tokens(text)
            if 0 < len(words) < MIN_ITEM_WORDS:
                self.short[len(words)][tuple(words)].append(item_id)
            elif words:
                self.items.append((item_id, np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words])))
        if not self.items:
            return
        lengths = np.array([len(ids) for _, ids in self.items])
        edits = (max_edits * lengths).astype(int)
        # Edits spare at least `need` word pairs of an item within `reach` words.
        self.lengths, self.need, self.reach = lengths, np.maximum(1, lengths - 1 - 2 * edits), lengths + edits
        posted = np.unique(np.concatenate([np.stack([ids[:-1] << 32 | ids[1:], np.full(len(ids) - 1, k)], axis=1)
                                           for k, (_, ids) in enumerate(self.items)]), axis=0)
        self.pairs, self.first = np.unique(posted[:, 0], return_index=True)
        self.holders, self.many = posted[:, 1], np.diff(self.first, append=len(posted))
        rng = np.random.default_rng(SEED)
        steps = int(1.5 * lengths.max()) + 1
        self.factors = rng.integers(1, 2**62, (steps, tables, 1)) | 1
        self.places = rng.random((sampled, tables, 1))
        keys = self._keys(np.concatenate([ids for _, ids in self.items]), lengths.cumsum() - lengths, lengths).T
        self.order = keys.ravel().argsort(kind="stable")
        self.keys = keys.ravel()[self.order]
        self.tables = tables

    def _keys(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One key per table and window: sampled coordinates of the embedded words ids[start:start+length]."""
        ids = np.append(ids, 0)
        wanted = (self.places * 1.5 * lengths).astype(int)  # sampled x tables x windows
        at = np.broadcast_to(starts, wanted.shape[1:])
        ends = starts + lengths
        walk = []
        for factor in self.factors[:wanted.max(initial=0) + 1]:
            word = np.where(at < ends, ids[np.minimum(at, len(ids) - 1)], 0)
            walk.append(word)
            at = at + (word * factor >> 40 & 1)
        keys = lengths * 1_000_003 + np.arange(wanted.shape[1])[:, None]
        for coordinate in np.take_along_axis(np.array(walk), wanted, axis=0):
            keys = (keys ^ keys >> 29) * 0x1B873593CC9E2D51 + coordinate
        return keys

    def _windows(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Word ids, and the windows (starts, lengths) that share enough word pairs with an item of their length."""
        words = tokens(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pair = ids[at] << 32 | ids[at + 1]
        known = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        hit = self.pairs[known] == pair
        at, known = at[hit], known[hit]
        if len(at) < self.need.min():
            return None
        # Every holder of every pair, by item and then by place in the text.
        many = self.many[known]
        item = self.holders[np.repeat(self.first[known] - many.cumsum() + many, many) + np.arange(many.sum())]
        order = item.argsort(kind="stable")
        item, at = item[order], np.repeat(at, many)[order]
        last = np.arange(len(item)) + self.need[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        inside = inside[(item[last] == item[inside]) & (at[last] - at[inside] < self.reach[item[inside]])]
        if not len(inside):
            return None
        last = inside + self.need[item[inside]] - 1
        low, high = np.maximum(0, at[last] + 2 - self.reach[item[inside]]), at[inside]
        span = high - low + 1
        starts = np.repeat(low - span.cumsum() + span, span) + np.arange(span.sum())
        windows = np.unique(starts << 32 | np.repeat(self.lengths[item[inside]], span))
        # The walk needs an id for every word: it would never move on from a 0.
        unknown = np.flatnonzero(ids == 0)
        ids[unknown] = [-1 - crc32(words[i]) for i in unknown]
        return ids, windows >> 32, windows & 0xFFFFFFFF

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, distance, first word) of every item that the text holds."""
        return sorted([*self._find_short(text), *self._find_long(text)], key=lambda hit: (hit[0] is None, hit[0] or 0))

    def _find_short(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        words = tokens(text) if self.short else []
        for length, known in self.short.items():
            first: dict[tuple[bytes, ...], int] = {}
            for at, own in enumerate(zip(*(words[i:] for i in range(length)), strict=False)):
                if own in known:
                    first.setdefault(own, at)
            yield from ((item_id, 0, at) for own, at in first.items() for item_id in known[own])

    def _find_long(self, text: str | None) -> list[tuple[int, int, int]]:
        if not self.items or (windows := self._windows(text)) is None:
            return []
        ids, starts, lengths = windows
        met: dict[int, set[int]] = defaultdict(set)
        for at in range(0, len(starts), WINDOWS):
            own = starts[at:at + WINDOWS]
            keys = self._keys(ids, own, lengths[at:at + WINDOWS])
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            for table, window in zip(*np.nonzero(high > low), strict=True):
                for k in self.order[low[table, window]:high[table, window]]:
                    met[int(k) // self.tables].add(int(own[window]))
        found = {}
        for k, near in met.items():
            item_id, item = self.items[k]
            slack, done = int(self.max_edits * len(item)), -1
            for start in sorted(near):
                if start > done:  # one alignment covers all the windows that begin within an item's length
                    done, first = start + len(item), max(0, start - slack)
                    distance, end = edit_distance(item, ids[first:done + len(item) + slack])
                    if distance <= slack and (item_id not in found or distance < found[item_id][0]):
                        found[item_id] = (distance, max(0, first + end - len(item)))
        return [(item_id, *where) for item_id, where in found.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(doc_id, item_id, distance, first_word) for every benchmark item that a document holds.

    A null or empty text holds nothing, and no text holds a null or empty item.
    Items of fewer than MIN_ITEM_WORDS words are found word for word, with
    distance 0; leave them out of `benchmark` if they are common phrases.
    Repeated items and repeated rows are each reported.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = max(1, -(-items.count() // block_items))
    context = docs.sparkSession.sparkContext

    def search(rows: list) -> DataFrame:
        index = context.broadcast([(r.item_id, r.text) for r in rows])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = ItemIndex(index.value, max_edits=max_edits)
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"], strict=True) for hit in own.find(text)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "distance", "first_word"]).astype({"doc_id": "Int64", "item_id": "Int64"})

        return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, item_id long, distance long, first_word long")

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [search(items.where(block == b).collect()) for b in range(blocks)])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds a benchmark passage: doc_id, the item ids in order, and the smallest distance."""
    return (find_passages(docs, benchmark).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.min("distance").alias("distance")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark passage, unchanged; every row is judged by its own text."""
    rows = numbered(docs)
    found = find_passages(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(found, "row", "left_anti").select("doc.*")
