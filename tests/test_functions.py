"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corvid.functions.casts import int_from_text, integer_or_null, number_or_null
from corvid.functions.hashing import key_uniform
from corvid.functions.text import first_field, space_tokens, whitespace_tokens
from corvid.functions.time import parse_date_strict, parse_timestamp_text


def test_number_or_null_accepts_plain_decimals_only(spark):
    texts = ["12", "  -3 ", "12.00", "1e2", ".5", "NA", "", None, "NaN", "inf", "1.5d", "12a", "+4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_or_null("t")).collect()]
    assert got == [12.0, -3.0, 12.0, 100.0, 0.5, None, None, None, None, None, None, None, 4.0]


def test_int_from_text_drops_decimal_tail(spark):
    texts = ["123.0", "  1441", "123.7", "-5.", "NA", "", None, "1e2", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(int_from_text("t")).collect()]
    assert got == [123, 1441, 123, -5, None, None, None, None, None]


def test_integer_or_null_rejects_fractions(spark):
    df = spark.createDataFrame([(t,) for t in [" 43", "n/a", "", "12.00", "-7", None]], "t string")
    assert [r[0] for r in df.select(integer_or_null("t")).collect()] == [43, None, None, None, -7, None]


def test_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("\tx\ty  z",)], "v string")
    rows = df.select(space_tokens("v"), whitespace_tokens("v"), first_field("v")).collect()
    assert rows[0][0] == ["a", "", "b", ""] and rows[0][1] == ["a", "b"] and rows[0][2] == "a"
    assert rows[1][0] == [""] and rows[1][1] == []
    assert rows[2][0] == ["\tx\ty", "", "z"] and rows[2][1] == ["x", "y", "z"]


def test_timestamp_parsing_is_strict(spark):
    texts = [
        ("2007-04-20T21:01:07.834", "20-04-2007 21:01:07.834"),
        ("2007-02-30 10:00:00.000", "30-02-2007 10:00:00.000"),
        ("2007-04-20 24:00:00.000", "2007-04-20 21:01:07.834"),
        (None, None),
        ("garbage", "20-4-2007 21:01:07.834"),
    ]
    df = spark.createDataFrame(texts, "iso string, dayfirst string")
    rows = df.select(parse_timestamp_text("iso", "iso"), parse_timestamp_text("dayfirst", "day_first")).collect()
    assert rows[0][0] == dt.datetime(2007, 4, 20, 21, 1, 7, 834000) == rows[0][1]
    assert [tuple(r) for r in rows[1:]] == [(None, None)] * 4


def test_dates_do_not_roll_over(spark):
    df = spark.createDataFrame([("2007-02-30",), ("2008-02-29",), ("2007",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_date_strict("d")).collect()]
    assert got == [None, dt.date(2008, 2, 29), None, None]


def test_key_uniform_is_stable_under_repartitioning(spark):
    df = spark.range(5000).withColumn("u", key_uniform(F.col("id"), 8))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(7).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())
    share = sum(v < 0.3 for v in a.values()) / len(a)
    assert abs(share - 0.3) < 0.03


def test_numbers_are_read_alike_however_they_are_written(spark):
    texts = ["12", " 12 ", "+12", "012", "12.0", "-0", "0", "-7", "\t12", "12d", "2147483648", "1e1", "NA", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ints = [r[0] for r in df.select(int_from_text("t")).collect()]
    assert ints == [12, 12, 12, 12, 12, 0, 0, -7, None, None, None, None, None, None, None]
    doubles = [r[0] for r in df.select(number_or_null("t")).collect()]
    assert [None if d is None else str(d) for d in doubles] == [
        "12.0", "12.0", "12.0", "12.0", "12.0", "-0.0", "0.0", "-7.0", None, None, "2147483648.0", "10.0", None, None, None
    ]


def test_text_without_a_number_is_never_cast(spark, monkeypatch):
    df = spark.createDataFrame([(t,) for t in ["NA", "", "12.00", "7", "-3", None]], "t string")
    # A plain cast stops the query at text that it can't read; try_cast hides the same costly error.
    column = type(F.col("t"))
    monkeypatch.setattr(column, "try_cast", column.cast)
    found = [tuple(r) for r in df.select(int_from_text("t", "bigint"), number_or_null("t")).collect()]
    assert found == [(None, None), (None, None), (12, 12.0), (7, 7.0), (-3, -3.0), (None, None)]
