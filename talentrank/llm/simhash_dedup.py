"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within RADIUS bits of each other are linked.  The bits are dealt
to seven groups numbered by the non-zero vectors of three bits; mask v keeps
the groups whose number has an odd overlap with v.  Any two differing bits
leave some mask untouched, so every pair within the radius shares a masked value
in some table: the search has no false negatives.

Fingerprints that share a masked value with another one are then linked
exactly: two values differ in at most two bits if and only if some value is
within one bit of both.  Each candidate names the values one bit away, and
at most 65 fingerprints can meet at one value, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentrank.llm.components import connected_components
from talentrank.llm.rows import numbered
from talentrank.session import cut_lineage

SHINGLE = 3
SEED = 42
RADIUS = 2
BITS = 64
CHUNK = 1 << 15  # hashes counted at a time, so that a very long text needs little memory
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def masks() -> list[int]:
    """The 2^(RADIUS+1) - 1 bit masks, as signed 64-bit integers."""
    tables = range(1, 2 ** (RADIUS + 1))
    group = [1 + i % len(tables) for i in range(BITS)]
    return [_signed(sum(1 << i for i in range(BITS) if (group[i] & v).bit_count() % 2)) for v in tables]


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a text without words.

    A-Z are lower-cased.  Shingles are `shingle` words joined by spaces,
    repeats included; a shorter text is one shingle.  A bit is set when over
    half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, CHUNK):
        part = np.fromiter(hashes, np.dtype("<u8"), min(CHUNK, total - at))
        places = part.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        counts += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int((2 * counts > total).dot(1 << np.arange(BITS, dtype=np.uint64)).astype(np.int64))


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Column of `simhash` values."""
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return run(text)


def links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within RADIUS bits, from a table of distinct values `fingerprint`."""
    value = F.col("fingerprint")
    tables = F.array(*[F.struct(F.lit(m).alias("mask"), value.bitwiseAND(F.lit(m)).alias("masked")) for m in masks()])
    keyed = distinct.select("fingerprint", F.inline(tables))
    full = (keyed.groupBy("mask", "masked").agg(F.min(value).alias("a"), F.max(value).alias("b"))
            .where("a != b").select("mask", "masked"))
    # Bits outside the masks of the shared tables are the only ones in which a partner can differ.
    free = keyed.join(full, ["mask", "masked"], "left_semi").groupBy("fingerprint").agg(F.bitwise_not(F.bit_and("mask")).alias("free"))
    bits = F.filter(F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)]), lambda bit: F.col("free").bitwiseAND(bit) != 0)
    near = F.concat(F.array(value), F.transform(bits, lambda bit: value.bitwiseXOR(bit)))
    return (free.select("fingerprint", F.explode(near).alias("near"))
            .groupBy("near").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
            .select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of `docs`.

    component_id is the smallest doc_id reachable over links, the row's own
    included.  Null and empty texts have fingerprint 0 and are linked like any
    other.  Repeated rows each get their row; a null doc_id never names a
    component unless no member has an id.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("fingerprint")))
    placed = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row of each group, unchanged: the one with the smallest doc_id, null last, and one of them if rows repeat it."""
    rows = numbered(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    kept = near_duplicates(rows.select(place.alias("doc_id"), "doc.text"), shingle).where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
