"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i belongs to the source whose share of the
unit interval holds the i-th golden-ratio point, so every stretch of the mix has
nearly the target shares, not only the whole.  A source's documents lie end to
end in a shuffled order, and again from the first when all are used, up to its
target to the word.  That run of words is cut into equal blocks, one for each of
the source's slots, so every use of a document has its place in the mix.  A
source too small for a slot of its own shares one.

The number of slots is fixed, so the schedule stays small however large the
corpus is.  Positions come from two levels of running sums: over the hash ranges
of a source, then inside each range.  A source holding a third of all rows is
therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentrank.llm.columns import n_words
from talentrank.llm.rows import numbered
from talentrank.session import cut_lineage

BLOCKS = 1 << 17
RANGES = 12  # bits of the hash that name a range of the shuffled order
MAX_REPEATS = 3
GOLDEN = 0.6180339887498949
SEED = 11


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size, weight and target (double) from rows of (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, ...; they share
    the total size by weight.  A target stops at `max_repeats` times its
    source's size and the excess goes to the others by weight.  One row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    # A source stops at its cap if the cap per weight is at most the level the rest would reach without it.
    earlier = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    capped = F.col("capped")
    rest = F.sum("source_size").over(everything) - F.sum(F.when(capped, F.col("cap")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(capped, 0).otherwise(F.col("weight"))).over(everything)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("cap", max_repeats * F.col("source_size"))
            .withColumn("capped", F.col("cap") * weights <= left * F.col("weight"))
            .withColumn("target", F.when(capped, F.col("cap")).otherwise(
                rest * F.col("weight") / F.greatest(open_weight, F.lit(1))).cast("double"))
            .select("source", "source_size", "weight", "target"))


def schedule(targets: DataFrame, blocks: int) -> DataFrame:
    """(slot, source_no, turn, turns): the slots of every source, how many it had before each, and how many it has."""
    rows = targets.orderBy("source_no").collect()
    total = sum(r.target for r in rows) or 1.0
    bounds, reached = [], 0.0
    for r in rows[:-1]:
        reached += r.target / total
        bounds.append(reached)
    golden = lambda n: (n + 0.5) * F.lit(GOLDEN) % 1
    source_no = F.lit(0) if not bounds else F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("point")))
    own = (targets.sparkSession.range(blocks).withColumn("point", golden(F.col("id")))
           .select(F.col("id").alias("slot"), source_no.alias("source_no")))
    shared = targets.join(own, "source_no", "left_anti").select(F.floor(golden(F.col("source_no")) * blocks).alias("slot"), "source_no")
    source = Window.partitionBy("source_no")
    return (own.unionByName(shared).withColumn("turn", F.row_number().over(source.orderBy("slot")) - 1)
            .withColumn("turns", F.count("*").over(source)))


# The pieces of a document in its source's blocks.  Word x of the source's run is in block x * turns div quota; the run
# passes the document once in every source_size words, and a document may reach over several blocks.
PIECES = f"""
flatten(transform(
  filter(transform(sequence(0, {MAX_REPEATS - 1}), pass -> pass * source_size + start), x -> size > 0 and x < quota),
  x -> transform(
    sequence(x * turns div quota, (least(x + size, quota) - 1) * turns div quota),
    turn -> named_struct(
      'turn', turn,
      'position', greatest(x, (turn * quota + turns - 1) div turns),
      'from_word', greatest(x, (turn * quota + turns - 1) div turns) - x,
      'to_word', least(x + size, quota, ((turn + 1) * quota + turns - 1) div turns) - x))))
"""


def mix(docs: DataFrame, blocks: int = BLOCKS, seed: int = SEED) -> DataFrame:
    """doc_id, source, size, source_size, target, taken and first_slot of every row of `docs`.

    size counts words (null text: 0).  taken is how many words of the document
    the mix has, repeats counted, and at most three times its size.  first_slot
    is where the document first appears in the mix, null if it doesn't.  Empty
    documents take nothing.  Null is a source of its own.  The same rows give the
    same mix in every run.
    """
    return _mix(docs, F.monotonically_increasing_id(), blocks, seed).drop("row")


def _placed(docs: DataFrame, row: Column, blocks: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Every row of `docs` with its `pieces` in the blocks of its source, and the slots of the blocks."""
    sizes = cut_lineage(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"),
                                    F.xxhash64(F.lit(seed), "doc_id").alias("place"), row.alias("row")))
    targets = cut_lineage(source_targets(sizes).withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = cut_lineage(schedule(targets, min(blocks, total)))

    known = F.broadcast(targets.join(slots.where("turn = 0").select("source_no", "turns"), "source_no")
                        .withColumn("quota", F.round("target").cast("long")).withColumnRenamed("source", "_source"))
    placed = (sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("range", F.shiftright("place", 64 - RANGES)))
    ranges = placed.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("source_no", "range", F.coalesce(before, F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("source_no", "range").orderBy("place", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    laid = (placed.withColumn("upto", F.sum("size").over(inside)).join(starts, ["source_no", "range"])
            .withColumn("start", F.col("range_start") + F.col("upto") - F.col("size")))

    return laid.withColumn("pieces", F.expr(PIECES)), F.broadcast(slots.select("source_no", "turn", "slot"))


def _mix(docs: DataFrame, row: Column, blocks: int = BLOCKS, seed: int = SEED) -> DataFrame:
    """The result of `mix` with the `row` that tells the rows of `docs` apart."""
    laid, slots = _placed(docs, row, blocks, seed)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda words, piece: words + piece["to_word"] - piece["from_word"])
    return (laid.withColumn("taken", taken).withColumn("turn", F.get("pieces", F.lit(0))["turn"])
            .join(slots.withColumnRenamed("slot", "first_slot"), ["source_no", "turn"], "left")
            .select("row", "doc_id", "source", "size", "source_size", "target", "taken", "first_slot"))


def mix_order(docs: DataFrame, blocks: int = BLOCKS, seed: int = SEED) -> DataFrame:
    """The mix as a sequence: doc_id, source, slot, position, from_word and to_word of every piece of a document in it.

    Sorted by slot, source and position, the pieces are the mix; from_word (included) and to_word (left out) count the
    document's words from 0, position those of the source's run.  The pieces of a document add up to what `mix` takes of it.
    """
    laid, slots = _placed(docs, F.monotonically_increasing_id(), blocks, seed)
    pieces = laid.select("doc_id", "source", "source_no", F.inline("pieces")).where("from_word < to_word")
    return pieces.join(slots, ["source_no", "turn"]).select("doc_id", "source", "slot", "position", "from_word", "to_word")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with their size, source_size, target, taken words and first_slot, for writing in slot order.

    These five columns replace any of the same name in `docs`.
    """
    rows = numbered(docs)
    chosen = _mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), F.col("row")).where("taken > 0").drop("doc_id", "source")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in chosen.columns or c == "row"]
    return rows.join(chosen, "row").select(*kept, *[c for c in chosen.columns if c != "row"])
