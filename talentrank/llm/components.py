"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node around it.

    The large star moves the neighbours above a node, the small star those
    below it.  Minima combine before the shuffle and meet the edges in a join,
    so a node with very many neighbours is never gathered in one place.
    """
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))  # a > b
    around = down.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other"))) if large else down
    least = around.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("least"))
    # Stored first, so that the join can split the edges of a node with very many neighbours.
    moved = around.join(cut_lineage(least) if large else least, "node")
    if large:
        out = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        out = (moved.where("other != least").select(F.col("other").alias("a"), F.col("least").alias("b"))
               .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node it reaches.

    `a` and `b` are any one ordered type.  Links to itself and repeated links
    are harmless; nodes without a link to another node have no row.  The rounds
    needed grow with the logarithm of the longest chain.  Every round is
    checkpointed in the shared folder, so a lost executor costs one round.
    """
    current = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        current = cut_lineage(_star(_star(current, large=True), large=False))
