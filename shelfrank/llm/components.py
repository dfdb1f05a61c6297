"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.runtime import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (a, b)`` to the smallest node it can reach.

    Returns ``node, root`` with one row per node that has an edge to another node;
    the root itself has none. A large-star step links each node's larger neighbours
    to the smallest one it knows, a small-star step does so for its smaller ones.
    Both are joins and partial aggregates, so a node with very many neighbours is
    split like any skewed join key. The number of steps grows with the logarithm of
    the longest path; each step's edges are checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.unionByName(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
