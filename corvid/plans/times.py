"""Timestamp and date parsing over ``time_texts``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.time import days_between, parse_by_pattern, parse_date_strict, parse_timestamp_text
from corvid.sources.tables import read_table


def time_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "time_texts")


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO text with milliseconds (space or 'T' before the time) as a wall-clock timestamp."""
    return time_texts(spark, tables_dir).select("text_id", parse_timestamp_text("iso_text", "iso").alias("ts"))


def parse_timestamp_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first text 'dd-MM-yyyy HH:mm:ss.SSS' as a wall-clock timestamp."""
    return time_texts(spark, tables_dir).select(
        "text_id", parse_timestamp_text("day_first_text", "day_first").alias("ts")
    )


#: Where records keep their time, in order of preference.
TIME_ENTRIES = (
    ("iso_text", "yyyy-MM-dd HH:mm:ss.SSS"),
    ("iso_text", "yyyy-MM-dd'T'HH:mm:ss.SSS"),
    ("day_first_text", "dd-MM-yyyy HH:mm:ss.SSS"),
    ("date_text", "yyyy-MM-dd"),
)


def text_times_by_patterns(
    spark: SparkSession, tables_dir: str, entries: Sequence[tuple[str, str]] = TIME_ENTRIES
) -> DataFrame:
    """One timestamp per record, by the first (column, pattern) of ``entries`` that fits, and that entry's number."""
    times = [parse_by_pattern(column, pattern) for column, pattern in entries]
    fits = [F.when(t.isNotNull(), F.lit(i)) for i, t in enumerate(times, 1)]
    first = [F.coalesce(*x, F.lit(None)) for x in (times, fits)]
    return time_texts(spark, tables_dir).select("text_id", first[0].alias("ts"), first[1].cast("int").alias("entry"))


def days_since(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each date text parsed strictly, and the whole days from it to ``as_of`` (today by default)."""
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    d = parse_date_strict("date_text")
    return time_texts(spark, tables_dir).select(
        "text_id", d.alias("date"), ref.alias("as_of"), days_between(ref, d).alias("days")
    )


# First day after the span of the flight and time data (2005-2008).
END_OF_DATA = dt.date(2009, 1, 1)


def days_before_end_of_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each date to the first day after the data's span (2009-01-01)."""
    return days_since(spark, tables_dir, END_OF_DATA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

PARSE_TIMESTAMP_SQL = r"""
SELECT text_id,
       CASE WHEN regexp_full_match(iso_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(replace(iso_text, 'T', ' '), '%Y-%m-%d %H:%M:%S.%g') END AS ts
FROM time_texts
"""

PARSE_TIMESTAMP_PATTERN_SQL = r"""
SELECT text_id,
       CASE WHEN regexp_full_match(day_first_text, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(day_first_text, '%d-%m-%Y %H:%M:%S.%g') END AS ts
FROM time_texts
"""

DAYS_BEFORE_END_OF_DATA_SQL = r"""
SELECT text_id, d AS "date", DATE '2009-01-01' AS as_of, CAST(date_diff('day', d, DATE '2009-01-01') AS INTEGER) AS days
FROM (SELECT text_id,
             CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
                  THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS d
      FROM time_texts) t
"""
