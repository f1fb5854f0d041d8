"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.workspace import materialize


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def least_members(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: each linked node but the least of its component, and that least one.

    Every round links the larger neighbours of each node to its least neighbour, then
    the smaller ones, until only stars are left.  A round is two aggregations and joins
    over the links, written before the next, so no component is ever held in one task.
    """
    links = materialize(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")) \
            .withColumn("least", F.least("node", "least"))
        larger = both.filter("root > node").join(least, "node") \
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root > least") \
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = materialize(smaller.union(least).distinct(), "links")
    return links
