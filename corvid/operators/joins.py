"""Joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Left join that adds ``value`` from ``lookup`` by exact ``key`` equality.

    Every row of ``df`` is kept exactly once: the lookup is reduced to one value
    per key first (the smallest, if a key repeats). Spark broadcasts the lookup
    when its measured size allows and shuffles both sides otherwise.
    """
    one_per_key = lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))
    return df.join(one_per_key, on=key, how="left")
