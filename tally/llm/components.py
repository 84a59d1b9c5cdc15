"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b``; the smallest node names a component.

    Every round first links each node's larger neighbours, then its smaller
    ones, to the smallest node around it. Each step keeps the components and
    makes no more edges than there were, and after a few rounds every node
    points straight to its component's smallest.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(low, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
                                             .alias("a"), F.col("least").alias("b")).filter("a > b").distinct())
        edges = stored(small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
