"""Connected components of links between rows, as Spark joins that double their reach each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns a, b): the smallest node it can reach.

    Each round links every node to the smallest neighbour of its neighbours
    (the alternating star method), so the number of rounds grows with the
    logarithm of the longest path. Minima are combined before they are
    shuffled, and each round is written out, so lost executors cost little.
    Links of a row to itself and links with a null are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = stored(edges.where("high != low").distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        # Larger neighbours of a node link to the smallest in its neighbourhood.
        lowest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lowest"))
        wide = edges.join(lowest, "low", "left").select("high", F.coalesce("lowest", "low").alias("low")).distinct()
        wide = stored(wide, "links")
        # Smaller neighbours, and the node itself, link to the smallest of them.
        lowest = wide.groupBy("high").agg(F.min("low").alias("lowest"))
        others = wide.join(lowest, "high").where("low != lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        edges = stored(lowest.select("high", F.col("lowest").alias("low")).union(others).distinct(), "links")
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
