"""Consistent hashing of rows to shards with bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash values, and a
row belongs to the owner of the first point clockwise of its own hash. A shard
that is full passes rows on clockwise to the next shard with room, so no shard
exceeds its bound, whatever the keys.

All rows between two points see the same shards in the same order, so the
overflow is settled on counts per arc alone; every row then finds its shard and
its place there from its rank within the arc.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ring cells; a virtual node sits at the end of a cell. Counts per cell are all that the driver sees.
RING_CELLS = 1 << 16
VIRTUAL_NODES = 100


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, in ring order; a node's place depends on its shard alone."""
    owners: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            cell = zlib.crc32(f"shard {shard} node {node}".encode()) % cells
            owners.setdefault(cell, shard)
    return sorted(owners.items())


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """The most rows that each shard takes. Without slack they add up to ``rows`` and differ by one at most."""
    if slack:
        return [int(rows / shards * (1 + slack)) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def settle(counts: dict[int, int], owners: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(cell, first, last, shard, slot)``: ranks first to last of a cell take slots from ``slot`` in a shard.

    First every cell gives its own shard as many rows as fit there, in ring
    order; what is left goes on to the next shard clockwise, and so on.
    """
    room, used = list(room), [0] * len(room)
    nodes = [cell for cell, _ in owners]
    path = {}
    at = 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at] < cell:
            at += 1
        path[cell] = at % len(nodes)
    runs, placed = [], defaultdict(int)
    waiting = {cell: n for cell, n in sorted(counts.items()) if n}
    seen = {cell: {owners[at][1]} for cell, at in path.items()}
    while waiting:
        for cell in list(waiting):
            shard = owners[path[cell]][1]
            take = min(waiting[cell], room[shard])
            if take:
                runs.append((cell, placed[cell], placed[cell] + take - 1, shard, used[shard]))
                placed[cell] += take
                used[shard] += take
                room[shard] -= take
                waiting[cell] -= take
            if not waiting[cell]:
                del waiting[cell]
                continue
            if len(seen[cell]) == len(room):
                raise ValueError("the shards have less room than there are rows")
            while owners[path[cell]][1] in seen[cell]:
                path[cell] = (path[cell] + 1) % len(owners)
            seen[cell].add(owners[path[cell]][1])
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place in the shard, gapless from 0).

    Keys may repeat or be null; such rows count one by one. An empty table
    gives an empty result. The driver handles one count per ring cell, at most
    65,536 however many rows there are.
    """
    rows = rows.drop("shard", "slot", "_cell", "_rank")
    hashed = F.xxhash64(F.col(key), F.lit("ring"))
    rows = rows.withColumn("_cell", F.pmod(hashed, F.lit(RING_CELLS)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}
    runs = settle(counts, ring_owners(shards), capacities(sum(counts.values()), shards, slack))
    spark = rows.sparkSession
    plan = spark.createDataFrame(runs, "_cell int, _first long, _last long, shard int, _slot long")
    plan = plan.groupBy("_cell").agg(F.sort_array(F.collect_list(F.struct("_first", "_last", "shard", "_slot"))).alias("_runs"))
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy(key)) - F.lit(1))
    run = F.filter("_runs", lambda r: F.col("_rank") <= r["_last"])[0]
    placed = ranked.join(F.broadcast(plan), "_cell").withColumn("_run", run)
    return placed.select(
        *[c for c in rows.columns if c != "_cell"],
        F.col("_run.shard").alias("shard"),
        (F.col("_run._slot") + F.col("_rank") - F.col("_run._first")).alias("slot"),
    )
