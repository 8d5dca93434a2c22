"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: ``(node, component)``.

    ``edges`` has two columns ``a`` and ``b``, both bigint or both string; self loops, repeats and
    either direction are allowed. Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which need O(log^2 n) rounds and keep the
    number of edges from growing. Each round is written as a table, so that the
    lineage stays short and a lost executor costs one round at most. A hub's
    edges are only joined to its single minimum, which adaptive execution can
    split over tasks.
    """
    edges = materialize(_down(edges), "edges")
    seen = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _down(edges: DataFrame) -> DataFrame:
    """Every edge once, from its larger to its smaller node."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _down(moved.union(least.select("a", F.col("m").alias("b"))))
