"""Connected components over an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Join each node's neighbours with the smallest node in sight, itself included."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round links larger neighbours, then smaller ones, to the smallest node
    in sight; the number of rounds grows with the logarithm of the longest
    chain. Every round is cut with ``checkpoint()``, so a lost executor never
    replays earlier rounds.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    signature = None
    while True:
        large = _to_smallest(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _to_smallest(large.where("a <> b"))
        small = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(near.select("a", F.col("low").alias("b")))
        edges = small.where("a <> b").distinct().checkpoint()
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if seen == signature:
            break
        signature = seen
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
