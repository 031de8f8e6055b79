"""A keyed result table kept as a log of per-micro-batch changes.

A streaming aggregation in update mode emits, for each micro-batch, the full
current value of every key that changed. Each batch's rows are written to
``<table>/batch_id=<n>``, overwriting that folder, so replaying a batch after
a failure is harmless. The current table is the row with the highest batch id
per key, which the reader computes with one grouped ``max_by``. Snapshots of
the current table keep reads from growing with the length of the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.versions import latest_version, write_version


def changelog_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return write


def read_changelog_table(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, the row from the latest batch that changed it.

    Starts from the newest snapshot (see :func:`compact_changelog`) and adds
    only the batches written after it, so the work of a read does not grow with
    the number of batches already compacted.
    """
    snapshot = latest_version(spark, f"{table_dir}/_snapshots")
    log = spark.read.parquet(table_dir)
    if snapshot:
        upto, path = snapshot
        base = spark.read.parquet(path).withColumn("batch_id", F.lit(upto))
        log = base.unionByName(log.where(F.col("batch_id") > upto).select(*base.columns))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, "_v.*")


def compact_changelog(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> int | None:
    """Write the current table as a snapshot if batches have arrived since the
    last one; returns the batch id that the newest snapshot covers.

    Snapshots are written next to the batches and nothing is deleted; later
    reads start from the newest finished snapshot.
    """
    newest = spark.read.parquet(table_dir).agg(F.max("batch_id")).first()[0]
    snapshot = latest_version(spark, f"{table_dir}/_snapshots")
    if newest is None or (snapshot and snapshot[0] >= newest):
        return snapshot[0] if snapshot else None
    write_version(read_changelog_table(spark, table_dir, keys), f"{table_dir}/_snapshots", newest)
    return newest
