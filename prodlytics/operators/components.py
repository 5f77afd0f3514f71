"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.sources.sinks import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its least node.

    Alternates two steps until the links no longer change: every node links its larger
    neighbours to its least neighbour, then its smaller ones. Each step shrinks the distance to
    the least node, also in long chains, and needs only minima and joins.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        large = (both.join(least, "high").filter("low > high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        nearest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(nearest, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionAll(nearest.select("high", F.col("least").alias("low"))).distinct())
        edges = materialize(spark, small, "component_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
