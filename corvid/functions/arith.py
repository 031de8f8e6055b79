"""Integer arithmetic helpers with SQL semantics made explicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_even(c: Column | str) -> Column:
    """True when the integer is divisible by two (a native boolean expression, no UDF)."""
    return F.pmod(_col(c), F.lit(2)) == 0


def floor_div(a: Column | str, b: int) -> Column:
    """Floor of a / b, rounding toward minus infinity (-5 / 60 gives -1)."""
    return F.floor(_col(a) / F.lit(b))
