"""Histograms, covariance and correlation, approximate quantiles and distinct counts.

Bounds that a histogram needs (minimum and maximum) are scalar subqueries of
the same plan, so the result stays one lazy DataFrame; binning and counting
are ordinary grouped aggregations with partial (map-side) combining, and only
one row per bin is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _bounds(values: DataFrame, c: str) -> Column:
    return values.agg(F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias("b")).scalar()


def histogram_dense(values: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, empty bins kept.

    ``bin = min(floor((x - lo) / w), n - 1)`` with ``w = (hi - lo) / n``, so the
    maximum falls in the last bin. NULL values are skipped. When lo = hi there
    is one bin (bin 0) holding every value; with no values there are no rows.
    Returns ``bin, bin_start, bin_end, count``.
    """
    spark: SparkSession = values.sparkSession
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    b = _bounds(x, "x")
    lo, hi = b.getField("lo"), b.getField("hi")
    width = (hi - lo) / F.lit(float(n_bins))
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width), F.lit(n_bins - 1))
    ).cast("int")
    counts = x.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    bins = bins.where(lo.isNotNull() & ((hi > lo) | (F.col("bin") == 0)))
    # counts has at most n_bins rows, so broadcasting it is bounded by the bin count.
    joined = bins.join(F.broadcast(counts), "bin", "left")
    return joined.select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_start"),
        (lo + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
    ).orderBy("bin")


def histogram_sparse(values: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Occupied bins only, ``bin = floor((x - lo) / w)`` with ``w = (hi - lo) / n``.

    The maximum gets its own bin ``n``. When lo = hi every value is in bin 0 and
    w is taken as 0. Returns ``bin, bin_start, bin_end, count`` ordered by bin.
    """
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    b = _bounds(x, "x")
    lo, hi = b.getField("lo"), b.getField("hi")
    width = F.when(hi == lo, F.lit(0.0)).otherwise((hi - lo) / F.lit(float(n_bins)))
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(F.floor((F.col("x") - lo) / width)).cast("int")
    counts = x.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    start = lo + F.col("bin") * width
    return counts.select(
        "bin", start.alias("bin_start"), (start + width).alias("bin_end"), "count"
    ).orderBy("bin")


def pair_moments(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]) -> list[tuple]:
    """Sample covariance and Pearson correlation of column pairs over the rows
    where both values are non-NULL, for many pairs in two passes.

    The first pass takes the exact mean of every column as a shift that keeps
    the sums well conditioned. The second groups the rows by their NULL pattern
    over ``columns``, combined inside each task before the shuffle, and sums the
    shifted values, squares and cross products, with each column's bounds. A
    pair's statistics add up the patterns in which both columns are present;
    one row per pair reaches the driver. The bounds decide zero variance
    exactly, so a column that is constant on a pair's rows gives a NULL
    correlation.

    Returns ``(a, b, n, covariance, correlation)`` per pair, in the given order.
    Covariance is NULL below two rows; correlation is NULL below two rows or
    when either side is constant.
    """
    cols = list(columns)
    idx = {c: i for i, c in enumerate(cols)}
    xs = [F.col(c).cast("double") for c in cols]
    means = df.agg(*[F.avg(x) for x in xs]).first()
    d = [F.coalesce(x - F.lit(m if m is not None else 0.0), F.lit(0.0)) for x, m in zip(xs, means)]
    needed = sorted({tuple(sorted((idx[a], idx[b]))) for a, b in pairs} | {(i, i) for i in range(len(cols))})
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(d[i]).alias(f"s{i}") for i in range(len(cols))]
    aggs += [F.min(xs[i]).alias(f"lo{i}") for i in range(len(cols))]
    aggs += [F.max(xs[i]).alias(f"hi{i}") for i in range(len(cols))]
    aggs += [F.sum(d[i] * d[j]).alias(f"p{i}_{j}") for i, j in needed]
    patterns = df.groupBy(*[x.isNotNull().alias(f"has{i}") for i, x in enumerate(xs)]).agg(*aggs)

    def of_pair(k: int, i: int, j: int) -> Column:
        cross = f"p{min(i, j)}_{max(i, j)}"
        names = ["n", f"s{i}", f"s{j}", f"p{i}_{i}", f"p{j}_{j}", cross, f"lo{i}", f"hi{i}", f"lo{j}", f"hi{j}"]
        labels = ["n", "si", "sj", "pii", "pjj", "pij", "loi", "hii", "loj", "hij"]
        values = F.struct(F.lit(k).alias("pair"), *[F.col(c).alias(label) for c, label in zip(names, labels)])
        return F.when(F.col(f"has{i}") & F.col(f"has{j}"), values)

    each = F.array_compact(F.array(*[of_pair(k, idx[a], idx[b]) for k, (a, b) in enumerate(pairs)]))
    sums = patterns.select(F.explode(each).alias("p")).select("p.*").groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in ("n", "si", "sj", "pii", "pjj", "pij")],
        *[F.min(c).alias(c) for c in ("loi", "loj")],
        *[F.max(c).alias(c) for c in ("hii", "hij")],
    )
    found = {r["pair"]: r for r in sums.collect()} if pairs else {}
    out = []
    for k, (a, b) in enumerate(pairs):
        r = found.get(k)
        if r is None or r["n"] < 2:
            out.append((a, b, r["n"] if r else 0, None, None))
            continue
        n = r["n"]
        cxy = r["pij"] - r["si"] * r["sj"] / n
        vx = r["pii"] - r["si"] * r["si"] / n
        vy = r["pjj"] - r["sj"] * r["sj"] / n
        constant = r["loi"] == r["hii"] or r["loj"] == r["hij"]
        cov = 0.0 if constant else cxy / (n - 1)
        corr = None if constant or vx <= 0 or vy <= 0 else cxy / math.sqrt(vx * vy)
        out.append((a, b, n, cov, corr))
    return out


def cov_corr_with_target(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """``column, covariance, correlation`` of each column with ``target``, in one pass.

    Sample statistics over the rows where both values are non-NULL. Covariance is
    NULL below two such rows; correlation also when either side is constant on them.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, covariance double, correlation double")
    y, aggs, rows = F.col(target).cast("double"), [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.covar_samp(y, x).alias(f"cov{i}"),
            F.var_samp(F.when(y.isNotNull(), x)).alias(f"vx{i}"),
            F.var_samp(F.when(x.isNotNull(), y)).alias(f"vy{i}"),
        ]
        spread = F.sqrt(f"vx{i}") * F.sqrt(f"vy{i}")
        correlation = F.when(spread > 0, F.col(f"cov{i}") / spread)
        rows.append(F.struct(F.lit(c).alias("column"), F.col(f"cov{i}").alias("covariance"), correlation.alias("correlation")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def correlation_with_target(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """``column, correlation`` with ``target`` for each column."""
    return cov_corr_with_target(df, target, columns).select("column", "correlation")


def pairwise_correlation(df: DataFrame, columns: Sequence[str], flag_above: float = 0.75) -> DataFrame:
    """Every unordered pair (col_a before col_b in ``columns``): correlation and a
    flag when its size exceeds ``flag_above`` (see :func:`pair_moments`)."""
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    rows = pair_moments(df, cols, pairs)
    return df.sparkSession.createDataFrame(
        [(a, b, corr, corr is not None and abs(corr) > flag_above) for a, b, _, _, corr in rows],
        "col_a string, col_b string, correlation double, flagged boolean",
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Per group, approximate quantiles of ``column`` (values present in the group) and the exact count.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot group costs
    no more memory than a cold one; the rank error is at most values / accuracy.
    """
    v = F.col(column)
    q = F.percentile_approx(v, list(probs), accuracy)
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(q.alias("_q"), F.count(v).alias("values"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "values")


def approx_distinct(df: DataFrame, keys: Sequence[str], value: Column, name: str, rsd: float = 0.01) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of the number of distinct ``value``s (relative sd ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))
