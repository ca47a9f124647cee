"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.select("src", "dst").union(edges.select(F.col("dst"), F.col("src"))).toDF("src", "dst")
    least = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (src, dst); a component is named by its smallest node.

    Every step shuffles at most the number of links, and steps grow with the logarithm of the
    longest path.  Each step's links are written to the shared folder, so a lost executor costs no
    more than that step.
    """
    edges = materialize(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    seen = None
    while True:
        # Links of stars no longer change: their number and their sum tell.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select("dst", "dst").distinct())
