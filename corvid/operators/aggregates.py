"""Aggregates that users write in Python, run at the scale of the built-in ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

State = Sequence[float]


def user_aggregate(
    df: DataFrame,
    key: str,
    column: str,
    partial: Callable[[pd.Series], State],
    merge: Callable[[State, State], State],
    finish: Callable[[State], float | None],
    name: str,
) -> DataFrame:
    """``key, name``: a user-defined aggregate of ``column`` per value of ``key``.

    ``partial`` turns some of a group's values into a state (a few numbers),
    ``merge`` joins two states and ``finish`` gives the result. States are merged
    within each task before they are shuffled, so a group that holds a large share of the
    rows reaches its final task as one state per input split. A null key is a
    group of its own.
    """
    key_field = df.schema[key]

    def reduce_split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            for value, rows in batch.groupby(key, dropna=False)[column]:
                value = None if pd.isna(value) else value
                state = partial(rows)
                states[value] = merge(states[value], state) if value in states else state
        yield pd.DataFrame({key: list(states), "state": [[float(x) for x in s] for s in states.values()]})

    def combine(value: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [value[0]], name: [finish(reduce(merge, rows["state"]))]})

    states = df.select(key, column).mapInPandas(
        reduce_split, StructType([key_field, StructField("state", ArrayType(DoubleType()))])
    )
    return states.groupBy(key).applyInPandas(combine, StructType([key_field, StructField(name, DoubleType())]))
