"""Seeded samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.hashing import key_uniform


def sample_about(df: DataFrame, target_rows: int, seed: int) -> DataFrame:
    """Bernoulli sample keeping each row with probability min(1, target / rows).

    The row count is one aggregate; the sample itself is a per-task filter with
    no shuffle, so its size is about ``target_rows`` and varies by a few percent.
    """
    rows = df.count()
    fraction = 1.0 if rows <= target_rows else target_rows / rows
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def key_split(df: DataFrame, key: str, seed: int, test_fraction: float, name: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its key and the seed.

    All rows with the same key land in the same set, and neither partitioning
    nor row order changes the assignment (unlike ``randomSplit``).
    """
    return df.withColumn(
        name, F.when(key_uniform(F.col(key), seed) < test_fraction, "test").otherwise("train")
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep the rows whose key hashes below ``fraction``: repeatable under any
    partitioning, and all rows of a key are kept or dropped together."""
    return df.where(key_uniform(F.col(key), seed) < fraction)
