"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang each node's neighbours (or only the smaller ones) and the node on the smallest of them."""
    if smaller_only:
        near = edges
    else:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = near.join(least, "a")
    if smaller_only:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    else:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column edge table that is not the smallest of
    its component; the component is named by its smallest node.

    Alternating large-star and small-star steps reach stars in few rounds whatever the shape,
    and a node with very many neighbours is only ever reduced to a minimum. Self-loops, repeated
    and null edges are ignored. Each round is checkpointed, so lost executors cost one round.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = edges.where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = _star(_star(edges, smaller_only=False), smaller_only=True).checkpoint()
