"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.session import stage

MAX_ROUNDS = 60


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link; ``component`` is its smallest reachable node.

    Each round points nodes at the smallest node near them: first the larger neighbours of
    every node, then the smaller ones. The number of rounds grows with the logarithm of the
    component size. Links are stored between rounds and never leave the executors; the
    small tables of minima are stored too, so that Spark can split the join at a node with
    very many links. Links of a node to itself and links with a null end are ignored.
    """
    edges = stage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    mark = _mark(edges)
    for _ in range(MAX_ROUNDS):
        if not mark[0]:
            break
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "near")
        least = stage(both.groupBy("node").agg(F.min("near").alias("near"))
                      .select("node", F.least("node", "near").alias("to")), "minima")
        large = stage(edges.join(least, edges["low"] == least["node"]).select("high", F.col("to").alias("low")).distinct(),
                      "links")
        lowest = stage(large.groupBy("high").agg(F.min("low").alias("to")), "minima")
        small = large.join(lowest, "high").select(F.col("low").alias("high"), F.col("to").alias("low"))
        edges = stage(small.where(F.col("high") != F.col("low")).union(lowest).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    low = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(low)


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
