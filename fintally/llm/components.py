"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component's name is its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number of
    rounds grows with the logarithm of the longest path and no step gathers a
    node's neighbours in one place.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = reliable_checkpoint(edges.filter("a != b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = reliable_checkpoint(linked.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
