"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the least node of its component.

    Returns ``node``, ``component``.  Each round hands labels over edges, to the node
    and to the node its label names, and then follows labels one step further, so that
    the rounds grow with the logarithm of a component's length.  Every round's labels
    are written to the shared folder, which cuts the lineage.
    """
    both = materialize(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .filter("a <> b").distinct(), "component-edges")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("component"),
                                 F.lit(True).alias("moved")), "component-labels")
    while not labels.filter("moved").isEmpty():
        seen = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("offered")))
        offers = labels.join(seen, F.col("node") == F.col("a")).select(
            "node", "component", F.least("offered", "component").alias("offered"))
        best = (offers.select("node", "offered")
                .union(offers.select(F.col("component").alias("node"), "offered"))
                .groupBy("node").agg(F.min("offered").alias("offered")))
        hooked = materialize(labels.select("node", "component").join(best, "node"),
                             "component-offers")
        onward = hooked.select(F.col("node").alias("at"), F.col("offered").alias("next"))
        labels = materialize(
            hooked.join(onward, F.col("offered") == F.col("at"))
            .select("node", F.col("next"), (F.col("next") != F.col("component")).alias("moved"))
            .withColumnRenamed("next", "component"), "component-labels")
    return labels.select("node", "component")
