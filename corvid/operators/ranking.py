"""Top-k, rows at the maximum, and positions or ranks over a global order.

Top-k uses ``orderBy().limit(k)``, which Spark plans as a per-task top-k
followed by a merge of k rows per task (no global sort). Positions over a
whole table use a range-partitioned sort and per-partition offsets instead of
a window without ``partitionBy`` (which would pull every row into one task).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import default_parallelism, ensure_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total), numbered 1..k in ``rank_name``."""
    head = df.orderBy(*order).limit(k)
    # The window spans at most k rows: the limit above bounds it.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the column's maximum (all ties kept)."""
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    position_name: str = "position",
    rank_by: Sequence[str] | None = None,
    rank_name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (and optionally a rank with ties).

    ``order`` must be a total order. For a rank, ``rank_by`` names the columns
    of the leading entries of ``order``; ``rank`` is 1 + the number of rows
    ordered strictly before the first row that ties with this one on them.

    The rows are range-partitioned on the whole order (so a value shared by
    many rows is spread over several partitions), sorted within partitions and
    checkpointed to the shared checkpoint folder, which fixes the partition
    boundaries. The driver turns the row count of each partition into offsets,
    and a position is the partition's offset plus the row's index within it
    (both carried by ``monotonically_increasing_id``). The rank of a value is
    its smallest position, joined back with NULL equal to NULL. No task holds
    more than its range.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = num_partitions or default_parallelism(df.sparkSession)
    fixed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    counts = fixed.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    by_pid = {r["pid"]: r["n"] for r in counts}
    offsets, running = [], 0
    for pid in range(fixed.rdd.getNumPartitions()):
        offsets.append(running)
        running += by_pid.get(pid, 0)
    rid = F.monotonically_increasing_id()
    local = rid.bitwiseAND(F.lit((1 << 33) - 1))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.shiftright(rid, 33).cast("int") + 1)
    placed = fixed.withColumn(position_name, offset + local + 1)
    if not rank_by:
        return placed
    ties = [f"_tie{i}" for i in range(len(rank_by))]
    firsts = placed.groupBy(*[F.col(c).alias(t) for c, t in zip(rank_by, ties)]).agg(F.min(position_name).cast("int").alias(rank_name))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(t)) for c, t in zip(rank_by, ties)])
    return placed.join(firsts, same).drop(*ties)
