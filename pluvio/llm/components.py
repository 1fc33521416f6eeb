"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``node``, ``component``.

    ``edges`` has integer columns ``a`` and ``b``; loops and repeats are harmless. Each
    round hangs a node's larger neighbours on its smallest one, then its smaller ones, until
    every component is a star around its smallest node. That takes a number of rounds that
    grows with the logarithm of the size. A node's neighbours are only ever aggregated or
    joined, never gathered.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    while True:
        near = _both_ways(edges)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("m").alias("b")).where("a <> b").distinct().checkpoint())
        # Stars are left when no node has two smaller neighbours and no centre hangs on another.
        centres = small.select(F.col("b").alias("a")).distinct()
        done = (small.groupBy("a").count().where("count > 1").isEmpty() and small.join(centres, "a", "left_semi").isEmpty())
        if done:
            break
        edges = small
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centres.select(F.col("a").alias("node"), F.col("a").alias("component")))
