"""Profiling and cleaning queries over the cast flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import profile, stats
from corvid.operators.cleaning import CategoryImputer, MeanImputer, numeric_columns, text_columns
from corvid.operators.preparation import TablePreparer, nonzero_entries
from corvid.plans.flights import CAST_FLIGHTS_SQL, TARGET, cast_flight_table
from corvid.sources.flights import FLIGHT_DROP_LIST, FLIGHT_KEYS


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: values that are NULL, NaN, empty or contain NA, NULL or None."""
    return profile.missing_profile(cast_flight_table(spark, tables_dir))


def drop_sparse_columns(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir).drop(*FLIGHT_DROP_LIST)
    return profile.sparse_columns(flights, threshold)


def null_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_triage(cast_flight_table(spark, tables_dir))


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir).drop(*FLIGHT_DROP_LIST)
    return profile.constant_columns(flights)


def drop_identifier_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.identifier_columns(cast_flight_table(spark, tables_dir))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric NULLs filled with the column mean (truncated for integer columns)."""
    flights = cast_flight_table(spark, tables_dir)
    model = MeanImputer(numeric_columns(flights, exclude=["flight_id"])).fit(flights)
    return model.transform(flights)


def impute_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text NULLs filled with the column's rarest value (ties: smallest)."""
    flights = cast_flight_table(spark, tables_dir)
    model = CategoryImputer(text_columns(flights), "rarest").fit(flights)
    return model.transform(flights)


def drop_uncorrelated(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir).drop(*FLIGHT_DROP_LIST)
    cols = numeric_columns(flights, exclude=["flight_id", TARGET])
    corr = stats.correlation_with_target(flights, TARGET, cols)
    return corr.select(
        "column",
        "correlation",
        F.coalesce(F.abs("correlation") < threshold, F.lit(False)).alias("dropped"),
    )


def flight_preparer(handle_unseen: str = "error") -> TablePreparer:
    """The preparation used by the delay model: drop list, 20% missing rule, rarest fill.

    ``handle_unseen='keep'`` lets rows with categories not seen when fitting be
    encoded (as all zeros), for a preparation fitted on a subset of the rows.
    """
    return TablePreparer(
        target=TARGET,
        keys=FLIGHT_KEYS,
        drop=FLIGHT_DROP_LIST,
        missing_threshold=0.2,
        corr_threshold=0.05,
        category_strategy="rarest",
        handle_unseen=handle_unseen,
    )


def prepare_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the whole preparation on the cast flights and apply it: kept columns,
    NULLs filled, plus the non-zero entries and width of the feature vector.

    Numeric columns that hardly correlate with the arrival delay are dropped
    from the table after encoding; the feature vector still holds them.
    """
    flights = cast_flight_table(spark, tables_dir)
    prepared = flight_preparer().fit(flights)
    weak = {r["column"] for r in prepared.correlation_report(flights).where("dropped").collect()}
    out = prepared.transform(flights)
    return out.select(
        *[c for c in prepared.kept if c not in weak],
        F.lit(prepared.width).alias("n_features"),
        nonzero_entries("features").alias("features"),
    )


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index and one-hot encode every text column of the prepared table and
    assemble numeric then encoded columns: key, label and the feature vector's
    non-zero entries per record."""
    flights = cast_flight_table(spark, tables_dir)
    prepared = flight_preparer().fit(flights)
    out = prepared.transform(flights)
    return out.select(
        "flight_id",
        "source_file",
        F.col(TARGET).alias("label"),
        F.lit(prepared.width).alias("n_features"),
        nonzero_entries("features").alias("features"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Built from the column lists, one SELECT per column joined with UNION ALL.

def _cast_types() -> dict[str, str]:
    from corvid.sources.flights import FLIGHT_NUMERIC_CASTS, FLIGHT_SCHEMA

    types = {f.name: f.dataType.simpleString() for f in FLIGHT_SCHEMA.fields}
    types.update(FLIGHT_NUMERIC_CASTS)
    return types


_TYPES = _cast_types()
_COLUMNS = list(_TYPES)
_KEPT = [c for c in _COLUMNS if c not in FLIGHT_DROP_LIST]
_CAST = f"({CAST_FLIGHTS_SQL}) f"


def _missing_sql(c: str) -> str:
    t = _TYPES[c]
    if t == "string":
        return f"{c} IS NULL OR {c} = '' OR contains({c}, 'NA') OR contains({c}, 'NULL') OR contains({c}, 'None')"
    if t == "double":
        return f"{c} IS NULL OR isnan({c})"
    return f"{c} IS NULL"


MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {_missing_sql(c)}) AS missing,
       count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS share FROM {_CAST}"""
    for c in _COLUMNS
)

DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {_missing_sql(c)}) AS missing,
       count(*) FILTER (WHERE {_missing_sql(c)}) > 0.2 * count(*) AS dropped FROM {_CAST}"""
    for c in _KEPT
)

_DISTINCT = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) AS n FROM {_CAST}"""
    for c in _COLUMNS
)

DROP_CONSTANT_COLUMNS_SQL = f"""
SELECT "column", distinct_values, distinct_values = 1 AS constant FROM ({_DISTINCT}) d
WHERE "column" IN ({", ".join(f"'{c}'" for c in _KEPT)})
"""

DROP_IDENTIFIER_COLUMNS_SQL = f"""
SELECT "column", distinct_values, distinct_values = n OR distinct_values = 1 AS dropped FROM ({_DISTINCT}) d
"""

_NULLS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS n FROM {_CAST}"""
    for c in _COLUMNS
)

_COMPLETE = " AND ".join(
    f"""({c} IS NOT NULL OR (SELECT nulls / n > 0.5 FROM c WHERE "column" = '{c}'))""" for c in _COLUMNS
)

NULL_TRIAGE_SQL = f"""
WITH c AS ({_NULLS}),
r AS (SELECT count(*) AS remaining FROM {_CAST} WHERE {_COMPLETE})
SELECT "column", nulls, nulls / n AS share,
       CASE WHEN nulls / n > 0.5 THEN 'drop' WHEN nulls / n > 0.3 THEN 'warn'
            WHEN nulls > 0 THEN 'filter' ELSE 'keep' END AS verdict,
       (SELECT remaining FROM r) AS remaining_rows
FROM c
"""

_NUMERIC_KEPT = [c for c in _KEPT if _TYPES[c] in ("int", "bigint", "double") and c not in ("flight_id", TARGET)]

DROP_UNCORRELATED_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", corr_ AS correlation, coalesce(abs(corr_) < 0.05, false) AS dropped FROM (
       SELECT CASE WHEN regr_count({TARGET}, {c}) >= 2 AND regr_sxx({TARGET}, {c}) * regr_syy({TARGET}, {c}) > 0
              THEN regr_sxy({TARGET}, {c}) / sqrt(regr_sxx({TARGET}, {c}) * regr_syy({TARGET}, {c})) END AS corr_
       FROM {_CAST}) t"""
    for c in _NUMERIC_KEPT
)


def _fill_mean(c: str) -> str:
    mean = f"(SELECT avg({c}) FROM {_CAST})" if _TYPES[c] == "double" else f"(SELECT CAST(trunc(avg({c})) AS INTEGER) FROM {_CAST})"
    return f"coalesce({c}, {mean}) AS {c}"


IMPUTE_MEAN_SQL = "SELECT " + ", ".join(
    _fill_mean(c) if _TYPES[c] in ("int", "double") and c != "flight_id" else c for c in _COLUMNS
) + f" FROM {_CAST}"


def _fill_rarest(c: str) -> str:
    rarest = (
        f"(SELECT {c} FROM {_CAST} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*), {c} LIMIT 1)"
    )
    return f"coalesce({c}, {rarest}) AS {c}"


IMPUTE_CATEGORY_SQL = "SELECT " + ", ".join(
    _fill_rarest(c) if _TYPES[c] == "string" else c for c in _COLUMNS
) + f" FROM {_CAST}"
