"""Fitted cleaning steps: imputers and column filters learned on one table and
applied to any table with the same columns.

Each ``fit`` is one aggregation whose result is bounded by the number of
columns (a mean or a fill value per column), so only that reaches the driver;
each ``transform`` is a single lazy projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, DoubleType, StringType

from corvid.operators.profile import INTEGRAL_TYPES, is_numeric_type


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


@dataclass
class MeanImputerModel:
    """Column -> fill value. Integer columns get the mean truncated toward zero."""

    values: dict[str, float | int | None] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in df.schema.fields}
        exprs = []
        for c in df.columns:
            v = self.values.get(c)
            if c in self.values and v is not None:
                exprs.append(F.coalesce(F.col(c), F.lit(v).cast(types[c])).alias(c))
            else:
                exprs.append(F.col(c))
        return df.select(*exprs)


class MeanImputer:
    """Fill NULLs in numeric columns with the mean of their non-NULL, non-NaN values."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> MeanImputerModel:
        if not self.columns:
            return MeanImputerModel({})
        types = {f.name: f.dataType for f in df.schema.fields}
        aggs = []
        for c in self.columns:
            v = F.col(c).cast("double")
            if isinstance(types[c], (FloatType, DoubleType)):
                v = F.when(~F.isnan(F.col(c)), v)
            aggs.append(F.avg(v).alias(c))
        row = df.agg(*aggs).first()
        values: dict[str, float | int | None] = {}
        for c in self.columns:
            m = row[c]
            if m is None:
                values[c] = None
            elif isinstance(types[c], INTEGRAL_TYPES):
                values[c] = int(m)  # int() truncates toward zero
            else:
                values[c] = float(m)
        return MeanImputerModel(values)


@dataclass
class CategoryImputerModel:
    values: dict[str, str | None] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[
            F.coalesce(F.col(c), F.lit(self.values[c])).alias(c)
            if self.values.get(c) is not None else F.col(c)
            for c in df.columns
        ])


class CategoryImputer:
    """Fill NULL text with a value chosen by frequency.

    ``strategy='rarest'`` picks the least frequent non-NULL value,
    ``'most_frequent'`` the most frequent; ties go to the smallest value in binary
    order. The fit unpivots the text columns to (column, value), counts each pair
    with partial aggregation, and keeps one winner per column.
    """

    def __init__(self, columns: Sequence[str], strategy: str = "rarest"):
        if strategy not in ("rarest", "most_frequent"):
            raise ValueError(strategy)
        self.columns = list(columns)
        self.strategy = strategy

    def fit(self, df: DataFrame) -> CategoryImputerModel:
        if not self.columns:
            return CategoryImputerModel({})
        pairs = df.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in self.columns
            ])).alias("p")
        ).select("p.*").where(F.col("value").isNotNull())
        counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        rank_key = F.col("n") if self.strategy == "rarest" else -F.col("n")
        winners = counts.groupBy("column").agg(
            F.min_by(F.col("value"), F.struct(rank_key, F.col("value"))).alias("fill")
        ).collect()
        values = {c: None for c in self.columns}
        values.update({r["column"]: r["fill"] for r in winners})
        return CategoryImputerModel(values)


def null_tokens(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ("NA", "NULL", "None")) -> DataFrame:
    """Turn text values that equal one of ``tokens`` exactly into NULL (other text is kept)."""
    cols = set(columns)
    return df.select(*[
        F.when(~F.col(c).isin(list(tokens)), F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])
