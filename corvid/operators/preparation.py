"""The whole preparation of a raw table for regression, as one fit and one transform.

Fit, in order: drop the named columns; drop constant columns (one distinct
value, NULL included) and sparse columns (more than ``missing_threshold`` of
values missing by the text-aware missing rule); learn numeric means and text
fill values; fit string indexers and one-hot encoders for every text column;
report each numeric feature's correlation with the target. The correlation
filter is reported, and applied to the assembled features only when
``select_before_encode`` is set.

Every fit step is a single aggregation whose result is bounded by the number
of columns or categories. Transform is one lazy projection plus the encoders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from corvid.operators import profile, stats
from corvid.operators.cleaning import (
    CategoryImputerModel,
    MeanImputerModel,
    numeric_columns,
    text_columns,
)
from corvid.operators.profile import INTEGRAL_TYPES
from corvid.operators.features import FeatureEncoder, FeatureEncoderModel


@dataclass
class PreparedTable:
    keys: list[str]
    target: str
    kept: list[str]
    dropped_constant: list[str]
    dropped_sparse: list[str]
    numeric_features: list[str]
    category_features: list[str]
    means: MeanImputerModel
    fills: CategoryImputerModel
    encoder: FeatureEncoderModel
    width: int
    correlations: list[tuple[str, float | None, bool]] = field(default_factory=list)
    corr_threshold: float = 0.05

    def clean(self, df: DataFrame) -> DataFrame:
        """Kept columns with NULLs filled (no encoding)."""
        return self.fills.transform(self.means.transform(df.select(*self.kept)))

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        return self.encoder.transform(self.clean(df))

    def correlation_report(self, df: DataFrame) -> DataFrame:
        """``column, correlation, dropped`` of each numeric feature with the target
        on the cleaned ``df`` (lazy; the filter is reported, not applied)."""
        corr = stats.correlation_with_target(self.clean(df), self.target, self.numeric_features)
        return corr.select(
            "column",
            "correlation",
            F.coalesce(F.abs("correlation") < self.corr_threshold, F.lit(False)).alias("dropped"),
        )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value, n``: how often each value (as text, NULL kept) occurs in each column.

    Each row is unpivoted into one (column, value) pair per column and the pairs
    are counted with map-side combining, so the shuffle carries distinct pairs,
    not rows. Doubles are written so that -0.0 and 0.0 are one value and NaN is 'NaN'.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), profile._as_text(c, types[c]).alias("value")) for c in columns
        ])).alias("p")
    ).select("p.*")
    return pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


class TablePreparer:
    """Learn the preparation from one table, in two passes over it.

    Numeric columns: one global aggregation gives rows, NULLs, NaNs, bounds
    (a column is constant when its bounds agree and it has no NULL, or when it
    is all NULL) and means. Text columns: one count of (column, value) pairs
    gives distinct values, missing counts (the missing rule is applied to
    distinct values, not to rows), the fill value of each column and the
    frequency order of its categories after filling. The second pass is a
    single shuffle whose size is the number of distinct text values; only
    per-column results and category labels reach the driver.
    """

    def __init__(
        self,
        target: str,
        keys: Sequence[str] = (),
        drop: Sequence[str] = (),
        missing_threshold: float = 0.2,
        corr_threshold: float = 0.05,
        category_strategy: str = "rarest",
        missing_match: str = "contains",
        select_before_encode: bool = False,
        handle_unseen: str = "error",
    ):
        self.target = target
        self.keys = list(keys)
        self.drop = list(drop)
        self.missing_threshold = missing_threshold
        self.corr_threshold = corr_threshold
        self.category_strategy = category_strategy
        self.missing_match = missing_match
        self.select_before_encode = select_before_encode
        self.handle_unseen = handle_unseen

    def fit(self, df: DataFrame) -> PreparedTable:
        base = df.drop(*self.drop)
        types = {f.name: f.dataType for f in base.schema.fields}
        candidates = [c for c in base.columns if c not in self.keys]
        texts = [c for c in candidates if isinstance(types[c], StringType)]
        counts = value_counts(base, texts).persist()
        try:
            return self._fit_from_counts(base, types, candidates, counts)
        finally:
            counts.unpersist()

    def _numeric_profile(self, base: DataFrame, types, columns: list[str]) -> dict[str, dict]:
        """Rows, NULLs, NaNs, bounds and mean of each numeric column in one aggregation."""
        if not columns:
            return {}
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(columns):
            x = F.col(c)
            is_float = isinstance(types[c], (DoubleType, FloatType))
            value = F.when(~F.isnan(x), x) if is_float else x
            aggs += [
                F.count_if(x.isNull()).alias(f"nulls{i}"),
                (F.count_if(F.isnan(x)) if is_float else F.lit(0)).alias(f"nans{i}"),
                F.min(x).alias(f"min{i}"),
                F.max(x).alias(f"max{i}"),
                F.avg(value.cast("double")).alias(f"mean{i}"),
            ]
        row = base.agg(*aggs).first()
        out = {}
        for i, c in enumerate(columns):
            nulls, rows = int(row[f"nulls{i}"]), int(row["_rows"])
            lo, hi = row[f"min{i}"], row[f"max{i}"]
            same = lo is not None and (lo == hi or (lo != lo and hi != hi))  # NaN equals NaN here
            out[c] = {
                "rows": rows,
                "nulls": nulls,
                "missing": nulls + int(row[f"nans{i}"]),
                # One distinct value: all NULL, or no NULL and one value (NaN counts as a value).
                "constant": nulls == rows or (nulls == 0 and same),
                "mean": row[f"mean{i}"],
            }
        return out

    def _fit_from_counts(self, base, types, candidates, counts) -> PreparedTable:
        kind = F.col("column")
        v = F.col("value")
        numeric_candidates = [c for c in candidates if profile.is_numeric_type(types[c])]
        stats_of = self._numeric_profile(base, types, numeric_candidates)
        text_missing = v.isNull() | (v == "")
        for tok in profile.MISSING_TOKENS:
            text_missing = text_missing | (v.contains(tok) if self.missing_match == "contains" else (v == tok))
        for r in counts.groupBy("column").agg(
            F.count(F.lit(1)).alias("distinct"),
            F.sum("n").alias("rows"),
            F.sum(F.when(text_missing, F.col("n")).otherwise(0)).alias("missing"),
            F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        ).collect():
            stats_of[r["column"]] = {
                "rows": int(r["rows"]),
                "nulls": int(r["nulls"]),
                "missing": int(r["missing"]),
                "constant": r["distinct"] == 1,
            }
        # Columns of other types (dates, booleans) are kept and not profiled.
        profiled = [c for c in candidates if c in stats_of]
        dropped_constant = [c for c in profiled if stats_of[c]["constant"]]
        dropped_sparse = [
            c for c in profiled
            if c not in dropped_constant and stats_of[c]["missing"] > self.missing_threshold * stats_of[c]["rows"]
        ]
        kept = [c for c in base.columns if c not in dropped_constant and c not in dropped_sparse]
        table = base.select(*kept)
        numeric = numeric_columns(table, exclude=self.keys)
        text = text_columns(table, exclude=self.keys)

        # Means of numeric columns over non-NULL, non-NaN values; integer columns truncate.
        means: dict[str, float | int | None] = {}
        for c in numeric:
            m = stats_of[c]["mean"]
            means[c] = None if m is None else (int(m) if isinstance(types[c], INTEGRAL_TYPES) else float(m))

        # Fill value of each text column, then its categories by frequency after filling.
        fills: dict[str, str | None] = {c: None for c in text}
        labels: list[list[str]] = []
        if text:
            present = counts.where(kind.isin(text) & v.isNotNull())
            rank_key = F.col("n") if self.category_strategy == "rarest" else -F.col("n")
            for r in present.groupBy("column").agg(F.min_by(v, F.struct(rank_key, v)).alias("fill")).collect():
                fills[r["column"]] = r["fill"]
            fill_of = F.element_at(
                F.create_map(*[x for c in text for x in (F.lit(c), F.lit(fills[c]))]), kind
            )
            nulls_of = F.element_at(
                F.create_map(*[x for c in text for x in (F.lit(c), F.lit(int(stats_of[c]["nulls"])))]), kind
            )
            filled = present.withColumn("n", F.col("n") + F.when(v == fill_of, nulls_of).otherwise(0))
            by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in text}
            for r in filled.select("column", "value", "n").collect():
                by_col[r["column"]].append((-int(r["n"]), r["value"]))
            labels = [[val for _, val in sorted(by_col[c], key=lambda t: (t[0], t[1].encode("utf-8")))] for c in text]

        mean_model = MeanImputerModel(means)
        fill_model = CategoryImputerModel(fills)
        features = [c for c in numeric if c != self.target]
        correlations: list[tuple[str, float | None, bool]] = []
        if self.select_before_encode:
            clean = fill_model.transform(mean_model.transform(table))
            for r in stats.correlation_with_target(clean, self.target, features).collect():
                cval = r["correlation"]
                correlations.append((r["column"], cval, cval is not None and abs(cval) < self.corr_threshold))
            low = {c for c, _, d in correlations if d}
            features = [c for c in features if c not in low]
        encoder = FeatureEncoder(features, text, handle_unseen=self.handle_unseen).fit(
            table, labels=labels if text else None
        )
        return PreparedTable(
            keys=self.keys,
            target=self.target,
            kept=kept,
            dropped_constant=dropped_constant,
            dropped_sparse=dropped_sparse,
            numeric_features=features,
            category_features=text,
            means=mean_model,
            fills=fill_model,
            encoder=encoder,
            width=encoder.width,
            correlations=correlations,
            corr_threshold=self.corr_threshold,
        )


def nonzero_entries(vector_col: str) -> F.Column:
    """A vector as array<struct<index int, value double>> of its non-zero entries."""
    parts = F.unwrap_udt(vector_col)
    # A sparse vector (type 0) holds its indices; a dense one has a value for each.
    indices = F.when(parts["type"] == 0, parts["indices"]).otherwise(F.sequence(F.lit(0), F.size(parts["values"]) - 1))
    pairs = F.zip_with(indices, parts["values"], lambda i, x: F.struct(i.alias("index"), x.alias("value")))
    return F.filter(pairs, lambda s: s["value"] != 0)
