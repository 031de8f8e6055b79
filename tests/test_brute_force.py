"""Profiles and encodings of the flight table against plain pandas over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from corvid.plans import flight_prep, flights
from corvid.sources.flights import FLIGHT_DROP_LIST

TOKENS = ("NA", "NULL", "None")


@pytest.fixture(scope="module")
def cast_pdf(spark, sf001):
    return flights.cast_flight_table(spark, sf001).toPandas()


def _missing(series: pd.Series, dtype: str) -> int:
    if dtype == "string":
        return int(sum(v is None or v == "" or any(t in v for t in TOKENS) for v in series))
    if dtype == "double":
        return int(series.isna().sum())  # NULL and NaN both arrive as NaN
    return int(series.isna().sum())


def test_missing_profile_brute_force(spark, sf001, cast_pdf):
    types = dict(flights.cast_flight_table(spark, sf001).dtypes)
    got = {r.column: (r.missing, r.share) for r in flight_prep.missing_profile(spark, sf001).collect()}
    for c in cast_pdf.columns:
        want = _missing(cast_pdf[c], types[c])
        assert got[c][0] == want, c
        assert math.isclose(got[c][1], want / len(cast_pdf))


def test_null_triage_brute_force(spark, sf001, cast_pdf):
    # In pandas a double NULL and NaN look alike; the cast table holds no NaN, so isna() is NULL here.
    rows = {r.column: r for r in flight_prep.null_triage(spark, sf001).collect()}
    n = len(cast_pdf)
    nulls = cast_pdf.isna().sum()
    dropped = [c for c in cast_pdf.columns if nulls[c] / n > 0.5]
    kept = [c for c in cast_pdf.columns if c not in dropped]
    remaining = int(cast_pdf[kept].notna().all(axis=1).sum())
    for c in cast_pdf.columns:
        r = rows[c]
        assert r.nulls == int(nulls[c]) and r.remaining_rows == remaining
        share = nulls[c] / n
        want = "drop" if share > 0.5 else "warn" if share > 0.3 else "filter" if nulls[c] > 0 else "keep"
        assert r.verdict == want


def test_distinct_counts_brute_force(spark, sf001, cast_pdf):
    got = {r.column: r.distinct_values for r in flight_prep.drop_identifier_columns(spark, sf001).collect()}
    for c in cast_pdf.columns:
        s = cast_pdf[c]
        want = s.dropna().nunique() + int(s.isna().any())
        assert got[c] == want, c
    const = {r.column: r.constant for r in flight_prep.drop_constant_columns(spark, sf001).collect()}
    assert set(const) == set(cast_pdf.columns) - set(FLIGHT_DROP_LIST)


def test_drop_uncorrelated_brute_force(spark, sf001, cast_pdf):
    got = {r.column: r for r in flight_prep.drop_uncorrelated(spark, sf001).collect()}
    y = cast_pdf["ArrDelay"].astype(float)
    for c, r in got.items():
        x = cast_pdf[c].astype(float)
        both = x.notna() & y.notna()
        xs, ys = x[both], y[both]
        if len(xs) < 2 or xs.std() == 0 or ys.std() == 0:
            assert r.correlation is None and r.dropped is False
        else:
            want = float(np.corrcoef(xs, ys)[0, 1])
            assert math.isclose(r.correlation, want, rel_tol=1e-6, abs_tol=1e-9)
            assert r.dropped == (abs(want) < 0.05)


def test_pairwise_corr_brute_force(spark, sf001, cast_pdf):
    rows = flights.pairwise_corr(spark, sf001).collect()
    assert len(rows) == 91
    for r in rows[:20]:
        a, b = cast_pdf[r.col_a].astype(float), cast_pdf[r.col_b].astype(float)
        both = a.notna() & b.notna()
        if a[both].std() == 0 or b[both].std() == 0:
            assert r.correlation is None and r.flagged is False
        else:
            assert math.isclose(r.correlation, float(np.corrcoef(a[both], b[both])[0, 1]), rel_tol=1e-6, abs_tol=1e-9)


def test_impute_mean_brute_force(spark, sf001, cast_pdf):
    out = flight_prep.impute_mean(spark, sf001).toPandas()
    for c in ["ArrDelay", "DepDelay", "Distance", "CRSElapsedTime"]:
        mean = cast_pdf[c].astype(float).mean()
        fill = int(mean) if c == "Distance" else mean
        filled = out.loc[cast_pdf[c].isna().to_numpy(), c]
        assert len(filled) > 0 and all(math.isclose(v, fill) for v in filled)


def test_impute_category_brute_force(spark, sf001, cast_pdf):
    out = flight_prep.impute_category(spark, sf001).toPandas()
    for c in ["Origin", "Dest", "TailNum"]:
        counts = cast_pdf[c].dropna().value_counts()
        rarest = min(counts.index[counts == counts.min()], key=lambda v: v.encode("utf-8"))
        filled = out.loc[cast_pdf[c].isna().to_numpy(), c]
        assert all(v == rarest for v in filled), c


def test_encode_features_rebuilds_values(spark, sf001):
    from corvid.plans.flight_prep import flight_preparer

    df = flights.cast_flight_table(spark, sf001)
    prepared = flight_preparer().fit(df)
    clean = prepared.clean(df).toPandas().set_index("flight_id")
    enc = flight_prep.encode_features(spark, sf001).limit(300).collect()
    labels = [list(m.labels) for m in prepared.encoder.indexer]
    numeric = prepared.numeric_features
    for r in enc:
        dense = np.zeros(r.n_features)
        for e in r.features:
            dense[e["index"]] = e["value"]
        row = clean.loc[r.flight_id]
        row = row.iloc[0] if isinstance(row, pd.DataFrame) else row
        assert np.allclose(dense[: len(numeric)], [float(row[c]) for c in numeric])
        start = len(numeric)
        for c, lab in zip(prepared.category_features, labels):
            block = dense[start: start + len(lab) - 1]
            pos = lab.index(row[c])
            assert block.sum() == (1.0 if pos < len(lab) - 1 else 0.0)
            if pos < len(lab) - 1:
                assert block[pos] == 1.0
            start += len(lab) - 1


def test_select_by_type(spark, sf001):
    roles = {r.column: (r.role, r.position) for r in flights.select_by_type(spark, sf001).collect()}
    assert roles["flight_id"] == ("key", 1) and roles["source_file"][0] == "key"
    assert roles["DepTime"][0] == "numeric" and roles["Distance"][0] == "numeric"
    assert roles["Origin"][0] == "category" and len(roles) == 31
