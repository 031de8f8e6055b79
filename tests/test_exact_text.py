"""Awkward text and numbers, made up for these tests, with the rows they must give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corvid.functions.casts import int_from_text, integer_or_null, number_or_null
from corvid.functions.time import parse_by_pattern, parse_date_strict, parse_timestamp_text
from corvid.operators.ranking import with_positions
from corvid.operators.stats import pair_moments

# Line breaks, carriage returns, quotes, spaces, an empty string, a null and an all-null column.
ROWS = [(1, "two\nlines", None), (2, "carriage\rreturn", None), (3, 'a "quote", a comma', None), (4, "  spaces ", None), (5, "", None), (6, None, None)]
SCHEMA = "id long, v string, nothing string"


def test_a_trailing_line_break_is_not_part_of_a_number_or_time(spark):
    row = spark.range(1).select(
        number_or_null(F.lit("12\n")), integer_or_null(F.lit("12\n")), int_from_text(F.lit("12\n")),
        parse_timestamp_text(F.lit("2007-01-02 03:04:05.678\n")), parse_date_strict(F.lit("2007-01-02\n")),
    ).first()
    assert list(row) == [None] * 5


def test_times_by_pattern(spark):
    cases = [
        ("2007-02-28 01:02:03.004", "yyyy-MM-dd HH:mm:ss.SSS", dt.datetime(2007, 2, 28, 1, 2, 3, 4000)),
        ("2007-02-28T01:02:03.004", "yyyy-MM-dd'T'HH:mm:ss.SSS", dt.datetime(2007, 2, 28, 1, 2, 3, 4000)),
        ("28/02/2007", "dd/MM/yyyy", dt.datetime(2007, 2, 28)),
        ("2007-02-30", "yyyy-MM-dd", None),
        ("2007-02-28\n", "yyyy-MM-dd", None),
        ("2007-2-28", "yyyy-MM-dd", None),
        ("2007-02-28 24:00", "yyyy-MM-dd HH:mm", None),
        ("2007-02-28 10:00:60", "yyyy-MM-dd HH:mm:ss", None),
        (None, "yyyy-MM-dd", None),
    ]
    for text, pattern, expected in cases:
        assert spark.range(1).select(parse_by_pattern(F.lit(text).cast("string"), pattern)).first()[0] == expected, text
    for pattern in ("HH:mm", "yyyy-MM-dd X"):
        with pytest.raises(ValueError):
            parse_by_pattern("c", pattern)


def test_ranks_of_large_integers_nulls_and_nan(spark):
    big = 9007199254740992
    df = spark.createDataFrame([(1, big), (2, big + 1), (3, None), (4, None), (5, big)], "id long, v long")
    found = with_positions(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], rank_by=["v"], num_partitions=3)
    assert {r.id: (r.position, r["rank"]) for r in found.collect()} == {2: (1, 1), 1: (2, 2), 5: (3, 2), 3: (4, 4), 4: (5, 4)}
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 1.0), (4, float("nan"))], "id long, v double")
    found = with_positions(df, [F.col("v").asc_nulls_last(), F.col("id").asc()], rank_by=["v"], num_partitions=3)
    assert {r.id: r["rank"] for r in found.collect()} == {3: 1, 1: 2, 4: 2, 2: 4}


def test_correlation_after_many_leading_nulls(spark):
    rows = spark.range(0, 3000, 1, 1).select(
        F.when(F.col("id") >= 1000, F.lit(1e9) + F.col("id") / 1000).alias("a"), (F.col("id") * 2.0).alias("b")
    )
    ((_, _, n, _, correlation),) = pair_moments(rows, ["a", "b"], [("a", "b")])
    assert n == 2000 and correlation == pytest.approx(1.0, abs=1e-6)
