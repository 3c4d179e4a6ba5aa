"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.runtime import materialize


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """For every node ``u`` of the pairs ``(u, v)``: its neighbours ``v``, and itself, with the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return pairs.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for all nodes of ``edges`` (``a``, ``b``).

    Repeats two steps until nothing changes: neighbours larger than a node move to its
    smallest neighbour, then smaller ones do. Each step keeps the components, never
    adds edges and needs a number of rounds that grows with the logarithm of the size.
    Every round is stored in the shared folder. Nodes without an edge to another node
    are not in the result.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moved = _hang_on_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        hung = _hang_on_smallest(moved)
        edges = materialize(
            hung.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(hung.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        )
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
