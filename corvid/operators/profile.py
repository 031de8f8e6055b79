"""Per-column profiles computed in a single aggregation over the table.

Each profile is one ``agg`` whose width grows with the number of columns but
whose number of passes over the data does not; the one-row result is turned
into one row per column with ``unpivot``. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)
FRACTIONAL_TYPES = (FloatType, DoubleType, DecimalType)

# Substrings that mark a text value as missing. They are matched anywhere in the
# text and case-sensitively, so codes such as 'BNA' also count as missing.
MISSING_TOKENS = ("NA", "NULL", "None")


def is_numeric_type(dt: DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES + FRACTIONAL_TYPES)


def missing_expr(c: str, dt: DataType, tokens: Sequence[str] = MISSING_TOKENS, match: str = "contains") -> Column:
    """True when a value is missing: NULL; for text also '' or a missing token; for floats NaN."""
    col = F.col(c)
    cond = col.isNull()
    if isinstance(dt, StringType):
        cond = cond | (col == "")
        for tok in tokens:
            cond = cond | (col.contains(tok) if match == "contains" else (col == tok))
    elif isinstance(dt, (FloatType, DoubleType)):
        cond = cond | F.isnan(col)
    return cond


def _per_column(one_row: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """One row per column from a one-row frame whose columns ``names`` are same-typed structs."""
    return one_row.unpivot(list(id_cols), list(names), "column", "_v").select(
        *id_cols, "column", "_v.*"
    )


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None, match: str = "contains") -> DataFrame:
    """``column, missing, share`` for every column, in one pass."""
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [
        F.struct(F.count_if(missing_expr(c, types[c], match=match)).alias("missing")).alias(c)
        for c in cols
    ]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return _per_column(one, cols, ["_rows"]).select(
        "column", "missing", F.try_divide("missing", "_rows").alias("share")
    )


def sparse_columns(
    df: DataFrame, threshold: float = 0.2, columns: Sequence[str] | None = None, match: str = "contains"
) -> DataFrame:
    """``column, missing, dropped`` where dropped means missing > threshold x rows."""
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [
        F.struct(F.count_if(missing_expr(c, types[c], match=match)).alias("missing")).alias(c)
        for c in cols
    ]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return _per_column(one, cols, ["_rows"]).select(
        "column", "missing", (F.col("missing") > F.lit(threshold) * F.col("_rows")).alias("dropped")
    )


def null_triage(
    df: DataFrame, drop_share: float = 0.5, warn_share: float = 0.3, columns: Sequence[str] | None = None
) -> DataFrame:
    """True-NULL counts with a verdict per column, plus the rows left after filtering.

    verdict: 'drop' when share > drop_share, 'warn' when share > warn_share,
    'filter' when any NULL, else 'keep'. ``remaining_rows`` counts rows with no
    NULL in any column that is not dropped.

    Two global aggregations, each one pass with no shuffle of rows: the
    per-column NULL counts (one number per column reaches the driver), then the
    count of rows complete in every kept column.
    """
    spark = df.sparkSession
    cols = list(columns or df.columns)
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    ).first()
    rows = int(one["rows"])
    nulls = [int(one[f"n{i}"]) for i in range(len(cols))]
    kept = [c for c, n in zip(cols, nulls) if rows == 0 or not n / rows > drop_share]
    complete = F.lit(True)
    for c in kept:
        complete = complete & F.col(c).isNotNull()
    remaining = int(df.agg(F.count_if(complete)).first()[0])
    out = []
    for c, n in zip(cols, nulls):
        share = n / rows if rows else None
        if share is not None and share > drop_share:
            verdict = "drop"
        elif share is not None and share > warn_share:
            verdict = "warn"
        elif n > 0:
            verdict = "filter"
        else:
            verdict = "keep"
        out.append((c, n, share, verdict, remaining))
    return spark.createDataFrame(
        out, "column string, nulls bigint, share double, verdict string, remaining_rows bigint"
    )


def _as_text(c: str, dt: DataType) -> Column:
    """A value as text for distinct counting; -0.0 is folded into 0.0 as Spark's grouping does."""
    col = F.col(c)
    if isinstance(dt, (FloatType, DoubleType)):
        col = col + F.lit(0.0)
    return col.cast("string")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, distinct_values, rows`` with NULL counted as one value when present.

    Text compares exactly; NaN is one value. Every row is unpivoted to
    (column, value) pairs, which partial aggregation reduces to the distinct
    pairs of each task before the shuffle; a second small aggregation counts
    them per column. Every row has one value per column, so a column's values add
    up to the row count. An empty table gives no rows.
    """
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), _as_text(c, types[c]).alias("value")) for c in cols
        ])).alias("p")
    ).select("p.*")
    distinct = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = distinct.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("rows")
    )
    return per_col.select("column", F.col("distinct_values").cast("bigint").alias("distinct_values"), "rows")


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, distinct_values, constant``: constant means exactly one value, NULL included."""
    return distinct_counts(df, columns).select(
        "column", "distinct_values", (F.col("distinct_values") == 1).alias("constant")
    )


def identifier_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, distinct_values, dropped``: dropped when distinct equals the row count or 1."""
    return distinct_counts(df, columns).select(
        "column",
        "distinct_values",
        ((F.col("distinct_values") == F.col("rows")) | (F.col("distinct_values") == 1)).alias("dropped"),
    )


def column_roles(df: DataFrame, keys: Sequence[str] = ()) -> list[tuple[str, str, int]]:
    """(column, role, position) from the schema: 'key', 'numeric' or 'category'."""
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        if f.name in keys:
            role = "key"
        elif is_numeric_type(f.dataType):
            role = "numeric"
        else:
            role = "category"
        out.append((f.name, role, i))
    return out
