"""Stored vectors as bytes, and scores between blocks of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows of ``table`` whose vector has a direction.

    Left out are vectors that are null, empty, zero or hold a null or non-finite component.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(finite & F.exists(values, lambda x: x != 0))


def by_length(rows: DataFrame, vector: str = "embedding") -> list[DataFrame]:
    """``rows`` as one table per length of vector, as only equally long ones compare.

    A vector that is the only one of its length has none to compare with and is left out.
    """
    length = F.size(vector)
    lengths = rows.groupBy(length.alias("length")).agg(F.count("*").alias("n")).where("n > 1").orderBy("length").collect()
    return [rows.where(length == r["length"]) for r in lengths]


def matrix(vectors: pd.Series) -> np.ndarray:
    """A column of array vectors as rows of doubles."""
    return np.stack(vectors.to_list()).astype(np.float64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, each summed in the same order wherever the rows stand."""
    return (a * b).sum(axis=1)


def top_candidates(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, score)`` of the ``k`` best allowed rows of every query, ties to the smaller id.

    ``allowed`` (queries by rows) marks the pairs to consider.
    """
    rough = np.where(allowed, queries @ rows.T, -np.inf)
    kth = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(queries), -np.inf)
    margin = 1e-9 * (1 + np.abs(np.where(np.isfinite(kth), kth, 0)))
    query, row = np.nonzero((rough >= (kth - margin)[:, None]) & allowed)
    score = np.concatenate([exact_products(queries[query[i : i + 65536]], rows[row[i : i + 65536]]) for i in range(0, len(query), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], score[place < k]
