"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("root"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (every edge has a > b)."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(lowest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(lowest.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Root of each linked node: ``(node, root)`` with the smallest node as root.

    ``edges`` holds two columns of one orderable type.  Loops, repeated edges
    and edges with a null end are ignored; nodes without an edge don't appear.
    Alternating large-star and small-star steps turn every component into a
    star around its smallest node in a logarithmic number of rounds and never
    add edges.  Each round ends in a checkpoint, so a lost executor costs one
    round at most.
    """
    checkpoint_root(edges.sparkSession)
    left, right = edges.columns
    links = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        before = now
