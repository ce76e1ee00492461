"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenceline.session import checkpoint_root


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    Each round hangs larger neighbours, then smaller ones, under the smallest
    neighbour of a node, so chains shorten by a constant factor a round. A node's
    smallest neighbour is a partial aggregate: a node with very many links never
    gathers them in one task. Rounds end in ``checkpoint()``, which keeps the plan
    short and survives lost executors. No links give an empty result.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).where("u > v").distinct().checkpoint()
