"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_minimum(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours (all larger ones, or the smaller ones and itself) to the least of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("m"))
    linked = pairs.join(least, F.col("u") == F.col("node"))
    if keep_larger:
        return linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select(F.col("node").alias("u"), F.col("m").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(own)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per node that has an edge to another node.

    ``component`` is the least node of the connected group. The edges are rewritten by
    alternating star steps (each node's neighbours are linked to the least of them) until
    every group is a star around its least node, which takes about log(n) rounds. Each
    round is one aggregation and one join on narrow rows, checkpointed to the shared
    folder. Null ends and edges from a node to itself are ignored.
    """
    current = (
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"), left, right)
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .select("u", "v").distinct().checkpoint()
    )
    state = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both, keep_larger=True).where("u != v").distinct()
        current = _toward_minimum(large, keep_larger=False).where("u != v").distinct().checkpoint()
        # The same edges again mean that only stars are left.
        new_state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new_state == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = new_state
