"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it can reach.

    Alternating star contractions: each round links the larger neighbours of a
    node, then the smaller ones, to the smallest of its neighbourhood, until
    every component is a star around its smallest node.  The number of rounds
    grows with the logarithm of the component's size, no task holds a
    component, and hubs are combined before the shuffle.

    Returns (node, component); nodes without links are absent.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(lowest.select("a", F.col("low").alias("b")))
        after = stored(small.distinct(), "links")
        change = edges.groupBy().agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
        if change.first() == after.groupBy().agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first():
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
