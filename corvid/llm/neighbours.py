"""Approximate nearest neighbours by shifted Hilbert curves.

Every vector gets a place on several Hilbert curves, each through its own
shifted grid over its own projection. The curves are cut into cells of equal
numbers of rows, and a query is compared with the rows in the cells around its own on
any curve. How many cells that takes is measured: a bounded sample of vectors
is compared with all rows, and the window is as wide as their true neighbours need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from corvid.llm.storage import stored
from corvid.llm.vectors import by_length, matrix, top_candidates, usable_vectors

CURVES = 3
#: Dimensions of each projection and bits per dimension of its grid.
GRID_DIMENSIONS, GRID_BITS = 4, 12
#: Vectors that the grids and cell bounds are fitted on, at most (about).
SAMPLE_VECTORS = 20_000
#: Sampled vectors whose true neighbours set the window's width, at most (about).
PROBES = 200
LEAST_CELLS = 16
#: Rows, and queries, that are compared in one task.
BLOCK = 16_384


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer ``points`` (rows) below two to the ``bits``."""
    axes = points.T.astype(np.int64).copy()
    step = 1 << (bits - 1)
    while step > 1:
        below = step - 1
        for axis in axes:
            high = (axis & step) != 0
            swap = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swap)
            axis ^= swap if axis is not axes[0] else 0
        step >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros(axes.shape[1], dtype=np.int64)
    step = 1 << (bits - 1)
    while step > 1:
        flip ^= np.where(axes[-1] & step, step - 1, 0)
        step >>= 1
    axes ^= flip
    keys = np.zeros(axes.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


@dataclass
class Curves:
    """The curves' projections and grids, and the key at which each cell of a curve begins."""

    projections: np.ndarray
    origins: np.ndarray
    scales: np.ndarray
    bounds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, seed: int = 11) -> "Curves":
        random = np.random.default_rng(seed)
        projections = random.normal(size=(CURVES, sample.shape[1], GRID_DIMENSIONS))
        placed = np.einsum("nd,cdg->cng", sample, projections)
        spread = placed.std(axis=1) + 1e-12
        shift = random.uniform(-0.5, 0.5, spread.shape)
        found = cls(projections, placed.mean(axis=1) + (shift - 3.5) * spread, spread * 7, np.zeros((CURVES, 0), np.int64))
        keys = np.sort(found.keys(sample), axis=0)
        found.bounds = keys[(np.arange(1, cells) * len(keys)) // cells].T
        return found

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        grid = 1 << GRID_BITS
        placed = (np.einsum("nd,cdg->cng", vectors, self.projections) - self.origins[:, None]) / self.scales[:, None]
        points = np.clip(placed * grid, 0, grid - 1).astype(np.int64)
        return np.stack([hilbert_keys(p, GRID_BITS) for p in points], axis=1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every vector (rows) on every curve (columns)."""
        keys = self.keys(vectors)
        return np.stack([np.searchsorted(b, k, side="right") for b, k in zip(self.bounds, keys.T)], axis=1)


def _placed(rows: DataFrame, curves: Curves) -> DataFrame:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cells=list(curves.cells(matrix(batch["embedding"])).astype(np.int32)))

    return rows.mapInPandas(place, StructType([*rows.schema, StructField("cells", ArrayType(IntegerType()))]))


def _window(rows: DataFrame, probes: pd.DataFrame, k: int, recall: float) -> int:
    """Cells to either side that hold ``recall`` of the true neighbours of ``probes`` on their nearest curve."""
    vectors, ids, cells = matrix(probes["embedding"]), probes["vec_id"].to_numpy(), np.stack(probes["cells"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = batch["vec_id"].to_numpy()
                query, row, score = top_candidates(vectors, matrix(batch["embedding"]), found, k, ids[:, None] != found)
                apart = np.abs(cells[query] - np.stack(batch["cells"])[row]).min(axis=1)
                yield pd.DataFrame({"query": query, "vec_id": found[row], "score": score, "apart": apart})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = rows.mapInPandas(compare, "query long, vec_id long, score double, apart long")
    apart = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("apart").toPandas()["apart"]
    return int(np.quantile(apart, recall, method="higher")) if len(apart) else 0


def nearest(table: DataFrame, is_query: str, k: int = 20, recall: float = 0.98) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows found with the largest inner product for every query.

    ``table`` has vec_id and embedding; ``is_query`` is an SQL condition on its
    rows. A query is not its own neighbour; ties go to the smaller vec_id. A
    vec_id that is repeated counts once, with the smallest of its vectors.
    Vectors of different lengths are not compared, those without a direction take no part, and a query with fewer than ``k``
    other rows in reach gets them all. ``recall`` is the share of true
    neighbours that the window is measured to hold.
    """
    rows = usable_vectors(table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    found = [_nearest(some, is_query, k, recall) for some in by_length(rows)]
    return reduce(DataFrame.union, found) if found else table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def _nearest(rows: DataFrame, is_query: str, k: int, recall: float) -> DataFrame:
    """``nearest`` among ``rows``, which have vectors of one length and are not empty."""
    total = rows.count()
    share = int(1_000_000 * min(1.0, SAMPLE_VECTORS / max(1, total)))
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) < share).toPandas()
    if sample.empty:
        sample = rows.limit(1).toPandas()
    cells = max(LEAST_CELLS, min(total // BLOCK, SAMPLE_VECTORS // 10))
    curves = Curves.fit(matrix(sample["embedding"]), cells)
    rows = stored(_placed(rows, curves), "curve-cells")
    probes = sample.sample(min(PROBES, len(sample)), random_state=11)
    probes["cells"] = list(curves.cells(matrix(probes["embedding"])))
    reach = _window(rows, probes, k, recall)

    places = F.posexplode("cells").alias("curve", "cell")
    seen = F.explode(F.sequence(F.greatest(F.lit(0), F.col("own") - reach), F.least(F.lit(cells - 1), F.col("own") + reach))).alias("cell")
    asked = rows.where(is_query).select("vec_id", "embedding", "cells", F.posexplode("cells").alias("curve", "own"))
    asked = asked.select("vec_id", "embedding", "cells", "curve", seen)
    held = rows.select("vec_id", "embedding", "cells", places)
    # Crowded cells are compared block by block: rows meet every block of queries, and queries every block of rows.
    blocks = held.groupBy("curve", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks"))
    query_blocks = asked.groupBy("curve", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))
    blocks = F.broadcast(blocks.join(query_blocks, ["curve", "cell"]))
    held, asked = held.join(blocks, ["curve", "cell"]), asked.join(blocks, ["curve", "cell"])
    block = F.xxhash64("vec_id", F.lit("block"))
    every_query = F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block")
    every_row = F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)).alias("row_block")
    held = held.select("*", F.pmod(block, "row_blocks").cast("int").alias("row_block"), every_query)
    asked = asked.select("*", F.pmod(block, "query_blocks").cast("int").alias("query_block"), every_row)
    # Both sides come from the same table; new names for one keep their columns apart.
    asked = asked.toDF(*asked.columns)

    def compare(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        ids = rows["vec_id"].to_numpy()
        if len(ids) and len(queries):
            vectors, row_cells = matrix(rows["embedding"]), np.stack(rows["cells"])
            for first in range(0, len(queries), 512):
                some = queries.iloc[first : first + 512]
                own_ids, own_cells = some["vec_id"].to_numpy(), np.stack(some["cells"])
                allowed = own_ids[:, None] != ids
                for curve in range(key[0]):
                    # Pairs that an earlier curve brings together are compared there.
                    allowed &= np.abs(own_cells[:, None, curve] - row_cells[:, curve]) > reach
                query, row, score = top_candidates(matrix(some["embedding"]), vectors, ids, k, allowed)
                parts.append(pd.DataFrame({"query_id": own_ids[query], "vec_id": ids[row], "score": score}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    by = ["curve", "cell", "query_block", "row_block"]
    pairs = asked.groupBy(*by).cogroup(held.groupBy(*by)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
