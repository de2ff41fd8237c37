"""Packing of tokenised documents into sequences of one length, with as little room left over as possible.

A document is its tokens and an end token; only one that is longer than a
sequence is cut.  Only the counts of piece lengths decide the plan, and there
are no more lengths than places in a sequence, so the plan is as small for a
huge corpus as for a small one:

1. Starting from the longest length, look up the gap that a piece leaves in an
   index of the sums of one, two or three available lengths.  A combination that
   fills the gap exactly is used as often as its lengths last.
2. Pieces left over go by best fit: the longest piece that fits, until nothing
   fits or the rest of the gap has an exact combination after all.

Spark then numbers the pieces of each length and gives every one the place that
the plan has for its number.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentrank.llm.rows import numbered

CAPACITY = 2048  # tokens of a sequence
END = 0  # id of the token after every document
BUCKET_PIECES = 50_000  # of one length, numbered together
OUTPUT_TOKENS = 4_000_000  # that a task holds before it hands them on
CHUNK = 1_000_000  # characters tokenised at a time
#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Token ids of texts under a byte-level BPE vocabulary in the `tokenizers` JSON format, special tokens read as text.

    `tiktoken` gives the same ids from the same vocabulary several times faster.
    It can't split very long runs of white space; those texts go to `tokenizers`.
    """

    def __init__(self, spec: str):
        import tiktoken
        from tokenizers import Tokenizer

        # The format writes a byte as the character of its number if that is printable, else as one from 256 up.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = sorted(set(range(256)) - set(plain))
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        parts = json.loads(spec)
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(byte[c] for c in word): i for word, i in parts["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(spec)
        self.whole.encode_special_tokens = True
        self.blank_run = re.compile(r"\s{1000}")
        self.word_gap = re.compile(r"(?<=\w) (?=\w)")

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers, none for a null or empty one."""
        text, parts, at = text or "", [], 0
        while at < len(text):
            # A token never reaches over a space between two words from its left.
            gap = self.word_gap.search(text, at + CHUNK) if len(text) > at + CHUNK else None
            end = gap.start() if gap else len(text)
            part = text[at:end]
            ids = self.whole.encode(part, add_special_tokens=False).ids if self.blank_run.search(part) else self.fast.encode_ordinary(part)
            parts.append(np.array(ids, "<u4"))
            at = end
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    return Encoder(spec)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian unsigned 32-bit integers) of the pieces of every document.

    `tokenizer` is the path of a vocabulary file that this process can read; the tasks get its content.  A null or
    empty text is its end token alone.  A document longer than `capacity` is cut into pieces of that length, the first
    of which may be shorter.  Repeated documents are packed each time.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(spec.value).ids
        rows: list[tuple] = []
        held = 0
        frame = lambda: pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text), np.uint32(END))
                first = len(ids) if len(ids) <= capacity else len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                held += len(ids)
                if held > OUTPUT_TOKENS:
                    yield frame()
                    rows, held = [], 0
        yield frame()

    # Ids travel as text, since pandas would turn those of a batch with a null into doubles.
    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id string, piece int, start long, length long, ids binary").withColumn("doc_id", F.col("doc_id").cast("long"))


class Lengths:
    """Available lengths with their counts, and an index from a gap to one, two or three of them that fill it."""

    def __init__(self, counts: dict[int, int], capacity: int, most: int = 3):
        self.left, self.capacity, self.most = Counter(counts), capacity, most
        self.index: dict[int, tuple[int, ...] | None] = {}
        # One bit per available length, and the same bits in reverse order: shifted by a sum, they meet at its pairs.
        self.bits = self.mirror = 0
        for length in counts:
            self._switch(length)

    def _switch(self, length: int) -> None:
        self.bits ^= 1 << length
        self.mirror ^= 1 << self.capacity - length

    def take(self, length: int, times: int = 1) -> None:
        self.left[length] -= times
        if not self.left[length]:
            self._switch(length)

    def put_back(self, length: int) -> None:
        if not self.left[length]:
            self._switch(length)
        self.left[length] += 1

    def longest(self, upto: int) -> int:
        """The longest available length of at most `upto`; 0 if there is none."""
        return max((self.bits & (2 << max(upto, 0)) - 1).bit_length() - 1, 0)

    def _pair(self, total: int, spared: int = 0) -> tuple[int, ...]:
        """Two available lengths with this sum, the longer one as long as can be, without one piece of length `spared`."""
        both = self.bits & self.mirror >> self.capacity - total
        while both:
            a = both.bit_length() - 1
            b = total - a
            if all(self.left[n] >= (a == n) + (b == n) + (spared == n) for n in (a, b)):
                return a, b
            both ^= 1 << a
        return ()

    def _search(self, gap: int) -> tuple[int, ...] | None:
        if self.left[gap]:
            return (gap,)
        if self.most > 1 and (pair := self._pair(gap)):
            return pair
        a = self.longest(gap - 2) if self.most > 2 else 0
        while a and 3 * a >= gap:
            if pair := self._pair(gap - a, a):
                return a, *pair
            a = self.longest(a - 1)
        return None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """Available lengths that fill the gap exactly, or None, which is kept since counts fall."""
        known = self.index.get(gap, ())
        if known == () or known and any(self.left[n] < known.count(n) for n in known):
            known = self.index[gap] = self._search(gap)
        return known


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times): sequences of these lengths, and how many of them, that use up all counted pieces.

    Among few pieces, exact triples can use up the short ones that others need.  So plans with smaller combinations
    are drawn up too, and the one with the fewest sequences counts.
    """
    return min((fill(Lengths(counts, capacity, most)) for most in (3, 2, 1)), key=lambda made: sum(times for _, times in made))


def fill(lengths: Lengths) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as in `plan`: first those that a combination fills exactly, then the best fit of the rest."""
    capacity, made = lengths.capacity, []

    def add(own: list[int]) -> None:
        # As many equal sequences as the counts allow.  The pieces of the first are taken already.
        uses = Counter(own)
        more = min(lengths.left[n] // k for n, k in uses.items())
        for n, k in uses.items():
            if more:
                lengths.take(n, k * more)
        made.append((tuple(own), 1 + more))

    first = lengths.longest(capacity)
    while first:
        lengths.take(first)
        rest = lengths.filling(capacity - first) if first < capacity else ()
        if rest is None:  # left for the best fit below
            lengths.put_back(first)
            first = lengths.longest(first - 1)
            continue
        for n in rest:
            lengths.take(n)
        add([first, *rest])
        first = lengths.longest(first)
    while first := lengths.longest(capacity):
        lengths.take(first)
        own, gap = [first], capacity - first
        while gap and (rest := lengths.filling(gap) or (lengths.longest(gap),)) != (0,):
            for n in rest:
                lengths.take(n)
            own += rest
            gap -= sum(rest)
        add(own)
    return made


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with the sequence_id and offset of every row, for rows with a `length` from 1 to `capacity`.

    A sequence's pieces follow each other from offset 0 without a gap.  Other columns are kept as they are, but for
    those named sequence_id and offset, which are replaced.  Any two rows may be equal.
    """
    rows = numbered(pieces.drop("sequence_id", "offset"))
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in rows.groupBy("doc.length").agg(F.count("*").alias("n")).collect()}
    # Every place of a sequence takes a run of the numbers of its length: (length, first number, first sequence, offset).
    slots, used, sequence = [], Counter(), 0
    for lengths, times in plan(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    shared = spark.sparkContext.broadcast(np.array(slots, np.int64).reshape(-1, 4))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        known = shared.value
        key = lambda length, number: (length << 48) + number
        at = np.searchsorted(key(known[:, 0], known[:, 1]), key(length.to_numpy(), number.to_numpy()), "right") - 1
        return pd.DataFrame({"sequence_id": known[at, 2] + number.to_numpy() - known[at, 1], "offset": known[at, 3]})

    # Pieces of one length are numbered in buckets, each after the last number of the one before.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) + sum(counts.values()) // BUCKET_PIECES
    dealt = rows.select("*", F.col("doc.length").alias("length"), F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n")).select(
        "length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1
    found = dealt.withColumn("own", own).join(starts, ["length", "bucket"]).select("doc", find("length", F.col("start") + F.col("own")).alias("at"))
    return found.select("doc.*", "at.*")


def sequences(placed: DataFrame) -> DataFrame:
    """sequence_id and ids of every sequence, from placed `pieces`; a sequence has no more tokens than its capacity."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))), lambda p: p["ids"])
    return placed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))
