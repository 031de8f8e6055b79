"""Laws of the queries whose results SQL does not state exactly."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from corvid.plans import contacts, flight_prep, flights, times


def test_train_test_split_by_key(spark, sf001):
    a = flights.train_test_split(spark, sf001)
    per_key = a.groupBy("flight_id").agg(F.count_distinct("split").alias("n"), F.first("split").alias("s"))
    assert per_key.where("n > 1").count() == 0
    share = per_key.where("s = 'test'").count() / per_key.count()
    assert abs(share - 0.3) < 0.02
    again = flights.train_test_split(spark, sf001).repartition(5)
    assert a.exceptAll(again).count() == 0


def test_quantiles_are_present_values_with_small_rank_error(spark, sf001):
    q = {(r.Year, r.Month): r for r in flights.approx_delay_quantiles(spark, sf001).collect()}
    pdf = flights.cast_flight_table(spark, sf001).select("Year", "Month", "ArrDelay").toPandas().dropna()
    for (y, m), grp in pdf.groupby(["Year", "Month"]):
        vals = sorted(grp.ArrDelay)
        row = q[(y, m)]
        assert row["values"] == len(vals)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(vals) + 1


def test_missing_profile_and_flags(spark, sf001):
    miss = {r.column: r for r in flight_prep.missing_profile(spark, sf001).collect()}
    assert len(miss) == 31 and miss["flight_id"].missing == 0
    assert miss["TailNum"].share > 0.2
    sparse = {r.column: r.dropped for r in flight_prep.drop_sparse_columns(spark, sf001).collect()}
    assert "ArrTime" not in sparse and sparse["TailNum"] and not sparse["Year"]
    corr = {r.column: r for r in flight_prep.drop_uncorrelated(spark, sf001).collect()}
    assert not corr["DepDelay"].dropped and "ArrDelay" not in corr and "flight_id" not in corr


def test_impute_keeps_rows_and_fills(spark, sf001):
    out = flight_prep.impute_mean(spark, sf001)
    assert out.count() == 22473 or out.count() == spark.read.parquet(f"{sf001}/flights.parquet").count()
    assert out.where(F.col("ArrDelay").isNull() | F.col("Distance").isNull()).count() == 0
    cat = flight_prep.impute_category(spark, sf001)
    assert cat.where(F.col("Origin").isNull()).count() == 0
    assert dict(cat.dtypes) == dict(out.dtypes)


def test_contacts_normalize(spark):
    # Made-up contact with a decomposed accent and a German sharp s.
    df = spark.createDataFrame(
        [(1, "Jose\u0301", "Straße", "3", "DE", " 612 345\t678 ", "+49 (x)"), (2, "a", "b", None, None, None, None)],
        "id long, name string, surname string, age string, country string, local_phone string, phone_code string",
    )
    rows = {r.id: r for r in contacts.normalize_contacts(df).collect()}
    assert rows[1].name == "JOSE\u0301" and rows[1].surname == "STRASSE" and rows[1].phone_number == "49612345678"
    assert rows[2].phone_number == ""


def test_days_since(spark, sf001):
    rows = times.days_before_end_of_data(spark, sf001).collect()
    for r in rows:
        if r.date is not None:
            assert r.days == (r.as_of - r.date).days


def test_parse_timestamp_pattern_agrees_with_iso(spark, sf001):
    a = {r.text_id: r.ts for r in times.parse_timestamp(spark, sf001).collect()}
    b = {r.text_id: r.ts for r in times.parse_timestamp_pattern(spark, sf001).collect()}
    both = [k for k in a if a[k] is not None and b.get(k) is not None]
    assert both and all(a[k] == b[k] for k in both)
