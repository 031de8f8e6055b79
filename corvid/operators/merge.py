"""Latest record per key, and upserts of deliveries into a stored table.

A delivery replaces an earlier delivery of the same key when its order value
(for flights, the delivery file name, which sorts by delivery month) is
greater. Rows equal in key and order value are copies, so any one of them
stands for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.versions import latest_version, write_version


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``, all columns unchanged.

    Rows are counted by key alone first. The only row of a key is its latest and passes
    as it is, so whole rows are sorted and merged only for keys that have several.
    ``max_by`` combines partially inside each task, so a key that holds a large
    share of the rows still reaches the shuffle as one row per task.
    """
    cols = df.columns
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), F.count(order_col).alias("_ordered"))
    # max_by passes over rows without an order value, so a key's only row is merged too if it has none.
    several = counts.where("_rows > 1 or _ordered = 0")
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    merged = df.join(several, same_key, "left_semi").groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    return df.join(several, same_key, "left_anti").union(merged.select("_r.*"))


def merge_latest(current: DataFrame | None, delivered: DataFrame, key: str, order_col: str) -> DataFrame:
    """The table after applying ``delivered`` to ``current`` (both with the same columns)."""
    combined = delivered if current is None else current.unionByName(delivered)
    return latest_per_key(combined, key, order_col)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest finished version of a table written by :func:`upsert`, or None."""
    latest = latest_version(spark, table_dir)
    return spark.read.parquet(latest[1]) if latest else None


def changed_rows(current: DataFrame, delivered: DataFrame, key: str, order_col: str) -> DataFrame:
    """Delivered rows that would change ``current``: a new key, or a greater order value.

    Only the key and order columns of the current table are read, so checking a
    small delivery against a large table costs a scan of two columns.
    """
    cur = current.select(F.col(key), F.col(order_col).alias("_current_order"))
    joined = delivered.join(cur, on=key, how="left")
    return joined.where(
        F.col("_current_order").isNull() | (F.col(order_col) > F.col("_current_order"))
    ).drop("_current_order")


def upsert(spark: SparkSession, table_dir: str, delivered: DataFrame, key: str, order_col: str) -> DataFrame:
    """Merge ``delivered`` into the table stored under ``table_dir`` and return the new table.

    Each merge that changes something writes a new version next to the old one
    and records it when it is complete, so a reader never sees a half-written
    table and a failed merge leaves the previous version in place. A delivery
    that changes nothing (for example one that was already merged) writes
    nothing and returns the current version.
    """
    latest = latest_version(spark, table_dir)
    current = spark.read.parquet(latest[1]) if latest else None
    if current is not None:
        delivered = delivered.select(*current.columns)
        if changed_rows(current, delivered, key, order_col).isEmpty():
            return current
    merged = merge_latest(current, delivered, key, order_col)
    return spark.read.parquet(write_version(merged, table_dir, latest[0] + 1 if latest else 0))
