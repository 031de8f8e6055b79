"""Stacking tables and user-defined row expansion."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def union_all(frames: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Stack tables and keep duplicates.

    By position (the default) columns take the first table's names. Where the
    tables hold a column in different types and one of them is text, all become
    text, so no value is lost; other types widen as in any union. With
    ``by_name`` columns are matched by name and missing ones are NULL.
    """
    if not frames:
        raise ValueError("nothing to stack")
    first = frames[0]
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    kinds = [{f.schema[i].dataType for f in frames} for i in range(len(first.columns))]
    as_text = [len(k) > 1 and StringType() in k for k in kinds]
    aligned = [
        f.select(*[
            (F.col(f"`{c}`").cast("string") if text else F.col(f"`{c}`")).alias(name)
            for c, text, name in zip(f.columns, as_text, first.columns)
        ])
        for f in frames
    ]
    return reduce(lambda a, b: a.union(b), aligned)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply a user function that turns a batch of rows into zero or more rows each.

    Runs inside the tasks through Arrow batches (``mapInPandas``), without a
    shuffle. Prefer ``explode`` of a built-in array expression where one exists.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(apply, schema)


def group_expander(step: Callable[[Any, Row | None], tuple[Any, Iterable[tuple]]], schema: StructType | str):
    """A table function that turns the ordered rows of each group into any number of rows.

    ``step`` gets its own state (None at first) and the next row of the group,
    or None after the last one, and returns the new state and the rows to put
    out. A group is read as a stream, so only the state is held in memory.

    Call the result on ``df.asTable().partitionBy(...).orderBy(...)``, or register
    it with ``spark.udtf.register`` and call it from SQL on a
    ``TABLE(...) PARTITION BY ... ORDER BY ...`` argument.
    """

    class Expander:
        def __init__(self) -> None:
            self.state = None

        def eval(self, row: Row) -> Iterator[tuple]:
            self.state, found = step(self.state, row)
            yield from found

        def terminate(self) -> Iterator[tuple]:
            yield from step(self.state, None)[1]

    return F.udtf(Expander, returnType=schema)
