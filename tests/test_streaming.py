"""Streaming jobs over files written here: restart without double counting,
late lines within the allowance, and final results equal to the batch answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corvid.plans.books import word_counts
from corvid.plans.flights import cast_flights, monthly_delay_summary
from corvid.sources.flights import FLIGHT_SCHEMA
from corvid.sources.tables import SCHEMAS
from corvid.streaming import hourly_page_stream, monthly_summary_stream, word_count_stream


def _write(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[:key]))


def test_word_count_stream_restarts_without_double_counting(spark, tmp_path):
    # Made-up lines; the last one repeats the first.
    lines = ["a b  a", "", "B a\tc", "c c c", "a b  a"]
    rows = [(i + 1, 1, i + 1, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, SCHEMAS["book_lines"])
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    _write(df.where("line_id <= 2"), f"{src}/c0")
    word_count_stream(spark, src + "/*", table, ckpt)
    _write(df.where("line_id > 2 AND line_id <= 4"), f"{src}/c1")
    word_count_stream(spark, src + "/*", table, ckpt)
    word_count_stream(spark, src + "/*", table, ckpt)  # nothing new: no change
    _write(df.where("line_id > 4"), f"{src}/c2")
    got = word_count_stream(spark, src + "/*", table, ckpt)
    assert _rows(got, 1) == _rows(word_counts(df), 1)


def test_monthly_summary_stream_matches_batch(spark, tmp_path, sf0001):
    flights = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{sf0001}/flights.parquet")
    files = [r[0] for r in flights.select("source_file").distinct().orderBy("source_file").collect()]
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    half = len(files) // 2
    for k, chunk in enumerate([files[:half], files[half:]]):
        _write(flights.where(F.col("source_file").isin(chunk)), f"{src}/c{k}")
        got = monthly_summary_stream(spark, src + "/*", table, ckpt, files_per_batch=1)
    want = monthly_delay_summary(cast_flights(flights))
    a, b = _rows(got, 2), _rows(want, 2)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[4] == y[4]
        for u, v in zip(x[2:4], y[2:4]):
            assert (u is None and v is None) or abs(u - v) < 1e-9


def test_monthly_summary_state_does_not_grow_with_shuffle_partitions(spark, tmp_path, sf0001):
    flights = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{sf0001}/flights.parquet")
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    _write(flights, f"{src}/c0")
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        monthly_summary_stream(spark, src + "/*", table, ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    partitions = [p for p in (tmp_path / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()]
    assert 1 <= len(partitions) <= 4


def test_changelog_snapshots_keep_the_table(spark, tmp_path):
    from corvid.streaming.changelog import changelog_writer, compact_changelog, read_changelog_table

    table = str(tmp_path / "log")
    write = changelog_writer(table)
    # Batches of changed rows: key k gets a new value in some batches.
    for b in range(6):
        write(spark.createDataFrame([(b % 3, b * 10), (9, b)], "k long, v long"), b)
    before = sorted(tuple(r) for r in read_changelog_table(spark, table, ["k"]).collect())
    assert compact_changelog(spark, table, ["k"]) == 5
    write(spark.createDataFrame([(1, 999)], "k long, v long"), 6)
    after = sorted(tuple(r) for r in read_changelog_table(spark, table, ["k"]).collect())
    assert before == [(0, 30), (1, 40), (2, 50), (9, 5)]
    assert after == [(0, 30), (1, 999), (2, 50), (9, 5)]
    assert compact_changelog(spark, table, ["k"]) == 6


def test_unfinished_versions_are_neither_read_nor_in_the_way(spark, tmp_path):
    from corvid.operators import merge
    from corvid.streaming.changelog import changelog_writer, compact_changelog, read_changelog_table

    rows = spark.createDataFrame([(1, "a", "f1"), (2, "b", "f1"), (3, "c", "f1")], "k long, v string, file string")
    table = str(tmp_path / "table")
    merge.upsert(spark, table, rows, "k", "file")
    # What a merge leaves behind when it stops before it is complete.
    rows.where("k = 1").write.parquet(f"{table}/_data/v1-stopped")
    assert merge.read_current(spark, table).count() == 3
    later = spark.createDataFrame([(1, "A", "f2")], rows.schema)
    assert sorted(r.v for r in merge.upsert(spark, table, later, "k", "file").collect()) == ["A", "b", "c"]

    log = str(tmp_path / "log")
    changelog_writer(log)(spark.createDataFrame([(1, 10)], "k long, v long"), 0)
    spark.createDataFrame([(1, -1)], "k long, v long").write.parquet(f"{log}/_snapshots/_data/v0-stopped")
    assert [tuple(r) for r in read_changelog_table(spark, log, ["k"]).collect()] == [(1, 10)]
    assert compact_changelog(spark, log, ["k"]) == 0
    assert [tuple(r) for r in read_changelog_table(spark, log, ["k"]).collect()] == [(1, 10)]
