"""Partitioning-independent pseudo-random numbers derived from a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key's text.

    The first 32 bits of ``md5('<seed>:<key>')`` divided by 2^32. Unlike
    ``rand(seed)`` it does not change when the data is repartitioned or
    reordered, and every row with the same key gets the same number.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
