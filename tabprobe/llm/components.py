"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprobe.session import materialize


def _low_neighbour(edges: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest ``b`` it is linked to."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of a link ``a``-``b``.

    Alternates two rewirings until nothing changes: link every larger neighbour
    of a node to the node's smallest neighbour, then link every smaller one so.
    Rounds grow with the logarithm of the graph's size. Only minima are gathered
    per node, so a node with very many links needs no large group, and each
    round is stored, so a lost executor costs one round at most. Links with a
    null end are ignored.
    """
    edges = materialize(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        large = (
            both.join(_low_neighbour(both), "a")
            .filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        small = large.join(_low_neighbour(large), "a")
        edges = materialize(
            small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", "low"))
            .distinct()
        )
