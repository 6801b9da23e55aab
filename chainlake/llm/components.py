"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.tables import saved


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """One star step: tie neighbours to the smallest node around each centre.

    ``upward`` moves the larger neighbours of every node; otherwise every node
    and its smaller neighbours move.  Both keep the components as they are.
    """
    if upward:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(smallest, "a")
    if upward:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    The component is its smallest node.  Star contraction halves distances in
    each pass, so the passes grow with the logarithm of the longest path and
    no component is ever gathered in one task.  An edge from a node to itself
    and edges with nulls are ignored.
    """
    current = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct())

    def state(df: DataFrame):
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(current)
    while before[0]:
        current = saved(_to_smallest(_to_smallest(current, True), False))
        after = state(current)
        if after == before:
            break
        before = after
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
