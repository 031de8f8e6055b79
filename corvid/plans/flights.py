"""Flight-record queries: loading and casting, summaries, statistics, ranking,
delivery bookkeeping and record merging.

All inputs come from the ``flights`` table, the stack of delivered monthly
flight files. Numbers that arrive as text are read with the cast rule of
:func:`cast_flights`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.arith import floor_div, is_even
from corvid.functions.casts import cast_columns, integer_or_null, number_or_null
from corvid.functions.hashing import key_uniform
from corvid.operators import merge, stats
from corvid.operators.ranking import top_k, with_positions
from corvid.operators.sets import union_all
from corvid.session import new_work_dir
from corvid.sources.flights import FLIGHT_NUMERIC_CASTS, FLIGHT_SCHEMA, sort_out_deliveries
from corvid.sources.sinks import write_json_partitioned, write_parquet
from corvid.sources.tables import read_table

# Numeric flight columns used for covariance and correlation, in report order.
FLIGHT_NUMERIC_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "Cancelled", "Diverted",
]
TARGET = "ArrDelay"


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def cast_flights(df: DataFrame) -> DataFrame:
    """DepTime, CRSElapsedTime, ArrDelay, DepDelay as double and Distance as int.

    Text is trimmed of spaces; text that is then not a number (NA, empty, junk)
    becomes NULL; an integer column drops a decimal tail ('123.0' is 123).
    Every other column is unchanged.
    """
    return cast_columns(df, FLIGHT_NUMERIC_CASTS)


def cast_flight_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_flights(raw_flights(spark, tables_dir))


def flight_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record, typed by the cast rule, all 31 columns in order."""
    return cast_flight_table(spark, tables_dir)


def typed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivered records with the columns that jobs compute with as numbers; all other text is kept as it is."""
    casts = {**dict.fromkeys(["DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "ArrDelay", "DepDelay"], "double"), "Distance": "int"}
    return cast_columns(deliveries, casts)


def quarantine_deliveries(spark: SparkSession, delivery_dir: str, out_dir: str) -> DataFrame:
    """Load deliveries into typed records and keep their broken lines apart.

    Writes the tables ``records``, ``broken`` (source_file, line, fields) and
    ``report`` (source_file, records, broken) to the new folder ``out_dir``, and
    returns the broken lines.
    """
    found = sort_out_deliveries(spark, delivery_dir)
    typed_deliveries(found.records).write.parquet(f"{out_dir}/records")
    found.broken.write.parquet(f"{out_dir}/broken")
    records, broken = spark.read.parquet(f"{out_dir}/records"), spark.read.parquet(f"{out_dir}/broken")
    parts = [t.select("source_file", F.lit(kind).alias("kind")) for t, kind in ((records, "records"), (broken, "broken"))]
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("records", "broken")]
    parts[0].union(parts[1]).groupBy("source_file").agg(*counts).write.parquet(f"{out_dir}/report")
    return broken


def stacked_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Extracts of flights whose columns may be numbers in one and text in another, as one table typed like flights."""
    return union_all(extracts).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA])


def monthly_delay_summary(flights: DataFrame) -> DataFrame:
    """Per (Year, Month): mean arrival and departure delay and total distance, ordered."""
    return (
        flights.groupBy("Year", "Month")
        .agg(
            F.avg("ArrDelay").alias("avg_arr_delay"),
            F.avg("DepDelay").alias("avg_dep_delay"),
            F.sum("Distance").cast("bigint").alias("sum_distance"),
        )
        .orderBy("Year", "Month")
    )


def export_monthly_summary(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Write the monthly summary as JSON lines, one folder per Year (failing if
    ``out_dir`` exists), and return the rows read back from it."""
    summary = monthly_delay_summary(flights)
    # The summary has one row per month, so one file per Year folder is cheap.
    write_json_partitioned(summary, out_dir, ["Year"], mode="errorifexists", cluster=True)
    back = spark.read.schema(
        "avg_arr_delay double, avg_dep_delay double, sum_distance bigint, Month int, Year int"
    ).json(out_dir)
    return back.select("Year", "Month", "avg_arr_delay", "avg_dep_delay", "sum_distance").orderBy("Year", "Month")


def monthly_delay_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "monthly_summary")
    return export_monthly_summary(spark, cast_flight_table(spark, tables_dir), out_dir)


def arr_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of arrival delay, empty bins kept."""
    flights = cast_flight_table(spark, tables_dir)
    return stats.histogram_dense(flights, TARGET, 30)


def target_cov_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance and correlation of each numeric column with ArrDelay."""
    flights = cast_flight_table(spark, tables_dir)
    return stats.cov_corr_with_target(flights, TARGET, FLIGHT_NUMERIC_COLUMNS)


def pairwise_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every pair of numeric columns, flagged above 0.75 in size."""
    flights = cast_flight_table(spark, tables_dir)
    return stats.pairwise_correlation(flights, FLIGHT_NUMERIC_COLUMNS, 0.75)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 8, test_fraction: float = 0.3) -> DataFrame:
    """'train' or 'test' per record from a hash of flight_id and the seed."""
    flights = raw_flights(spark, tables_dir).select("flight_id", "source_file")
    u = key_uniform(F.col("flight_id"), seed)
    return flights.select(
        "flight_id", "source_file", F.when(u < test_fraction, "test").otherwise("train").alias("split")
    )


def flights_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per flight_id, upserted into a fresh stored table."""
    delivered = raw_flights(spark, tables_dir)
    table_dir = new_work_dir(spark, "flights_current")
    return merge.upsert(spark, table_dir, delivered, "flight_id", "source_file")


def conditional_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DepDelay as a number: integer text kept, anything else replaced by the mean of the integers."""
    flights = raw_flights(spark, tables_dir)
    dep = integer_or_null("DepDelay", "bigint").cast("double")
    mean = flights.agg(F.avg(dep)).scalar()
    return flights.select("flight_id", "source_file", F.coalesce(dep, mean).alias("dep_delay"))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a value in ArrDelay, DepDelay, Distance, Origin and Dest after the cast."""
    flights = cast_flight_table(spark, tables_dir)
    cond = F.lit(True)
    for c in ["ArrDelay", "DepDelay", "Distance", "Origin", "Dest"]:
        cond = cond & F.col(c).isNotNull()
    return flights.where(cond)


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = raw_flights(spark, tables_dir)
    return flights.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Cancelled") == 1).alias("cancelled_rows")
    )


def global_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir)
    return flights.agg(F.sum(F.col("Distance").cast("bigint")).alias("total_distance"))


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir)
    return flights.agg(F.avg(TARGET).alias("mean_arr_delay"), F.count(TARGET).alias("values"))


def min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir)
    return flights.agg(F.min("DepDelay").alias("min_dep_delay"), F.max("DepDelay").alias("max_dep_delay"))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = raw_flights(spark, tables_dir)
    return flights.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("item_count"))


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records by flight_id then source_file, numbered 1..n."""
    flights = raw_flights(spark, tables_dir)
    return top_k(flights, [F.col("flight_id").asc(), F.col("source_file").asc()], n, "position")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_flights(spark, tables_dir).select("Origin").distinct()


def filter_compare(spark: SparkSession, tables_dir: str, min_delay: float = 15.0) -> DataFrame:
    """Records that departed at least ``min_delay`` minutes late."""
    flights = raw_flights(spark, tables_dir)
    dep = number_or_null("DepDelay")
    return flights.select("flight_id", "source_file", dep.alias("dep_delay")).where(
        F.col("dep_delay") >= min_delay
    )


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each cast column of the stored table by its type: key, numeric or category."""
    from corvid.operators.profile import column_roles

    flights = cast_flight_table(spark, tables_dir)
    rows = column_roles(flights, keys=("flight_id", "source_file"))
    return spark.createDataFrame(rows, "column string, role string, position int")


def route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir)
    return (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(TARGET).alias("avg_arr_delay"),
            F.avg("DepDelay").alias("avg_dep_delay"),
            F.sum(F.col("Distance").cast("bigint")).alias("total_distance"),
        )
    )


def carrier_delay_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers by mean arrival delay, worst first; tied means share a rank."""
    flights = cast_flight_table(spark, tables_dir)
    per_carrier = (
        flights.where(F.col(TARGET).isNotNull())
        .groupBy("UniqueCarrier")
        .agg(F.avg(TARGET).alias("avg_arr_delay"), F.count(F.lit(1)).alias("flights"))
    )
    ranked = with_positions(
        per_carrier,
        [F.col("avg_arr_delay").desc(), F.col("UniqueCarrier").asc()],
        rank_by=["avg_arr_delay"],
    )
    return ranked.select("UniqueCarrier", "avg_arr_delay", "flights", "rank")


def integer_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = raw_flights(spark, tables_dir)
    dep = number_or_null("DepDelay")
    fn = F.col("FlightNum")
    return flights.select(
        "flight_id",
        "source_file",
        (fn.cast("bigint") * 2).alias("doubled"),
        F.pmod(fn, F.lit(7)).cast("int").alias("mod7"),
        floor_div(fn, 2).cast("bigint").alias("half"),
        F.abs(dep).alias("abs_dep_delay"),
        floor_div(dep, 60).cast("bigint").alias("floor_dep_hours"),
    )


def is_even_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = raw_flights(spark, tables_dir)
    return flights.select("flight_id", "source_file", "FlightNum", is_even("FlightNum").alias("is_even"))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = cast_flight_table(spark, tables_dir)
    return stats.approx_quantiles(
        flights, ["Year", "Month"], TARGET, [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy=10000
    )


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = raw_flights(spark, tables_dir).where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    return stats.approx_distinct(flights, ["UniqueCarrier"], F.struct("Origin", "Dest"), "approx_routes", 0.01)


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: records, late records, exact repeats and re-delivered flights.

    A flight is re-delivered in a file when it also appears in a file with a
    smaller name. Each flight has exactly one first file, so the re-delivered
    count of a file is its distinct flights minus the flights first seen in it;
    this needs two grouped aggregations and a join of per-file rows, never a
    join of records.
    """
    flights = raw_flights(spark, tables_dir)
    ym = F.regexp_extract("source_file", r"(\d{4})_(\d{2})", 1).cast("int") * 100 + F.regexp_extract(
        "source_file", r"(\d{4})_(\d{2})", 2
    ).cast("int")
    per_file = flights.withColumn("_ym", ym).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("Year") * 100 + F.col("Month") < F.col("_ym")).alias("late"),
        F.count_distinct("flight_id").alias("_flights"),
    )
    first_files = (
        flights.groupBy("flight_id").agg(F.min("source_file").alias("source_file"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("_first"))
    )
    # Both sides have one row per delivery file.
    joined = per_file.join(first_files, "source_file", "left")
    return joined.select(
        "source_file",
        "records",
        "late",
        (F.col("records") - F.col("_flights")).alias("repeats"),
        (F.col("_flights") - F.coalesce(F.col("_first"), F.lit(0))).alias("redelivered"),
    )


def parquet_round_trip(spark: SparkSession, tables_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write every record as Parquet to a fresh folder (by default failing if the
    path exists; ``mode='overwrite'`` replaces it) and return the rows read back."""
    flights = raw_flights(spark, tables_dir)
    out = new_work_dir(spark, "flights_parquet")
    write_parquet(flights, out, mode=mode)
    return spark.read.schema(FLIGHT_SCHEMA).parquet(out)



def carrier_monthly_on_time(spark: SparkSession, tables_dir: str, on_time_minutes: float = 15.0) -> DataFrame:
    """Per carrier, year and month: arrivals with a delay value, the share within
    ``on_time_minutes`` of schedule, and the mean arrival delay."""
    flights = cast_flight_table(spark, tables_dir).where(F.col(TARGET).isNotNull())
    return flights.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("arrivals"),
        (F.count_if(F.col(TARGET) <= on_time_minutes) / F.count(F.lit(1))).alias("on_time_share"),
        F.avg(TARGET).alias("avg_arr_delay"),
    )


def route_delay_ranking(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each origin airport, its ``k`` destinations with the highest mean
    arrival delay (ties: destination ascending), ranked 1..k.

    Routes are aggregated first, so each origin's window holds at most one row
    per destination however busy the origin is.
    """
    from pyspark.sql import Window

    routes = (
        cast_flight_table(spark, tables_dir)
        .where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col(TARGET).isNotNull())
        .groupBy("Origin", "Dest")
        .agg(F.avg(TARGET).alias("avg_arr_delay"), F.count(F.lit(1)).alias("flights"))
    )
    w = Window.partitionBy("Origin").orderBy(F.col("avg_arr_delay").desc(), F.col("Dest").asc())
    return routes.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each states the result of the query of the same name; tests compare them.

# The cast rule in SQL: plain decimal text to double, integer text (decimal tail dropped) to int.
_DOUBLE = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
_INT = "TRY_CAST(NULLIF(regexp_extract(trim({c}), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER)"

CAST_FLIGHTS_SQL = (
    "SELECT flight_id, Year, Month, DayofMonth, DayOfWeek, "
    + _DOUBLE.format(c="DepTime") + " AS DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum, "
    "TailNum, ActualElapsedTime, " + _DOUBLE.format(c="CRSElapsedTime") + " AS CRSElapsedTime, AirTime, "
    + _DOUBLE.format(c="ArrDelay") + " AS ArrDelay, " + _DOUBLE.format(c="DepDelay") + " AS DepDelay, "
    "Origin, Dest, " + _INT.format(c="Distance") + " AS Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, "
    "Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, source_file FROM flights"
)

FLIGHT_FILES_LOAD_SQL = CAST_FLIGHTS_SQL

MONTHLY_DELAY_SUMMARY_SQL = f"""
SELECT Year, Month, avg(ArrDelay) AS avg_arr_delay, avg(DepDelay) AS avg_dep_delay,
       CAST(sum(Distance) AS BIGINT) AS sum_distance
FROM ({CAST_FLIGHTS_SQL}) f GROUP BY Year, Month ORDER BY Year, Month
"""

COUNT_ROWS_SQL = "SELECT count(*) AS rows, count(*) FILTER (WHERE Cancelled = 1) AS cancelled_rows FROM flights"

GLOBAL_SUM_SQL = f"SELECT CAST(sum(Distance) AS BIGINT) AS total_distance FROM ({CAST_FLIGHTS_SQL}) f"

GLOBAL_MEAN_SQL = f"SELECT avg(ArrDelay) AS mean_arr_delay, count(ArrDelay) AS \"values\" FROM ({CAST_FLIGHTS_SQL}) f"

MIN_MAX_SQL = f"SELECT min(DepDelay) AS min_dep_delay, max(DepDelay) AS max_dep_delay FROM ({CAST_FLIGHTS_SQL}) f"

GROUP_COUNT_SQL = "SELECT UniqueCarrier, count(*) AS item_count FROM flights GROUP BY UniqueCarrier"

DISTINCT_VALUES_SQL = "SELECT DISTINCT Origin FROM flights"

FILTER_COMPARE_SQL = f"""
SELECT flight_id, source_file, DepDelay AS dep_delay FROM ({CAST_FLIGHTS_SQL}) f WHERE DepDelay >= 15
"""

IS_EVEN_FLAG_SQL = "SELECT flight_id, source_file, FlightNum, FlightNum % 2 = 0 AS is_even FROM flights"

INTEGER_ARITHMETIC_SQL = f"""
SELECT flight_id, source_file, CAST(FlightNum AS BIGINT) * 2 AS doubled, CAST(FlightNum % 7 AS INTEGER) AS mod7,
       CAST(floor(FlightNum / 2) AS BIGINT) AS half, abs(DepDelay) AS abs_dep_delay,
       CAST(floor(DepDelay / 60) AS BIGINT) AS floor_dep_hours
FROM ({CAST_FLIGHTS_SQL}) f
"""

FILTER_NOT_NULL_SQL = f"""
SELECT * FROM ({CAST_FLIGHTS_SQL}) f
WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
"""

ROUTE_DELAY_STATS_SQL = f"""
SELECT Origin, Dest, count(*) AS flights, avg(ArrDelay) AS avg_arr_delay, avg(DepDelay) AS avg_dep_delay,
       CAST(sum(Distance) AS BIGINT) AS total_distance
FROM ({CAST_FLIGHTS_SQL}) f WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest
"""

CARRIER_DELAY_RANKING_SQL = f"""
SELECT UniqueCarrier, avg_arr_delay, flights, CAST(rank() OVER (ORDER BY avg_arr_delay DESC) AS INTEGER) AS rank
FROM (SELECT UniqueCarrier, avg(ArrDelay) AS avg_arr_delay, count(*) AS flights
      FROM ({CAST_FLIGHTS_SQL}) f WHERE ArrDelay IS NOT NULL GROUP BY UniqueCarrier) c
"""

LIMIT_ROWS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY flight_id, source_file) AS INTEGER) AS position
FROM flights ORDER BY flight_id, source_file LIMIT 10
"""

LATE_DELIVERY_REPORT_SQL = """
WITH f AS (SELECT *, CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 1) AS INTEGER) * 100
                     + CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 2) AS INTEGER) AS ym FROM flights),
     ids AS (SELECT DISTINCT flight_id, source_file FROM flights),
     redelivered AS (
       SELECT a.source_file, count(*) AS n FROM ids a
       WHERE EXISTS (SELECT 1 FROM ids b WHERE b.flight_id = a.flight_id AND b.source_file < a.source_file)
       GROUP BY a.source_file)
SELECT f.source_file, count(*) AS records, count(*) FILTER (WHERE Year * 100 + Month < ym) AS late,
       count(*) - count(DISTINCT flight_id) AS repeats, coalesce(max(r.n), 0) AS redelivered
FROM f LEFT JOIN redelivered r ON r.source_file = f.source_file GROUP BY f.source_file
"""

ARR_DELAY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT ArrDelay AS x FROM ({CAST_FLIGHTS_SQL}) f WHERE ArrDelay IS NOT NULL),
     b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
     c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 30.0)) AS INTEGER), 29) END AS bin,
                  count(*) AS n
           FROM v, b GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, lo + r.bin * ((hi - lo) / 30.0) AS bin_start,
       lo + (r.bin + 1) * ((hi - lo) / 30.0) AS bin_end, coalesce(c.n, 0) AS count
FROM b, (SELECT range AS bin FROM range(30)) r LEFT JOIN c ON c.bin = r.bin
WHERE lo IS NOT NULL AND (hi > lo OR r.bin = 0)
"""

TARGET_COV_CORR_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column",
       CASE WHEN regr_count(ArrDelay, {c}) >= 2 THEN regr_sxy(ArrDelay, {c}) / (regr_count(ArrDelay, {c}) - 1) END AS covariance,
       CASE WHEN regr_count(ArrDelay, {c}) >= 2 AND regr_sxx(ArrDelay, {c}) * regr_syy(ArrDelay, {c}) > 0
            THEN regr_sxy(ArrDelay, {c}) / sqrt(regr_sxx(ArrDelay, {c}) * regr_syy(ArrDelay, {c})) END AS correlation
     FROM ({CAST_FLIGHTS_SQL}) f"""
    for c in FLIGHT_NUMERIC_COLUMNS
)

CONDITIONAL_FILL_SQL = """
WITH d AS (SELECT flight_id, source_file,
                  CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(DepDelay) AS BIGINT) AS DOUBLE) END AS v
           FROM flights)
SELECT flight_id, source_file, coalesce(v, (SELECT avg(v) FROM d)) AS dep_delay FROM d
"""

FLIGHTS_LATEST_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY source_file DESC) AS rn FROM flights) t
WHERE rn = 1
"""

# A Parquet round trip returns every record unchanged.
PARQUET_ROUND_TRIP_SQL = "SELECT * FROM flights"

CARRIER_MONTHLY_ON_TIME_SQL = f"""
SELECT UniqueCarrier, Year, Month, count(*) AS arrivals,
       count(*) FILTER (WHERE ArrDelay <= 15) / count(*) AS on_time_share, avg(ArrDelay) AS avg_arr_delay
FROM ({CAST_FLIGHTS_SQL}) f WHERE ArrDelay IS NOT NULL GROUP BY UniqueCarrier, Year, Month
"""

ROUTE_DELAY_RANKING_SQL = f"""
SELECT * FROM (
  SELECT Origin, Dest, avg_arr_delay, flights,
         CAST(row_number() OVER (PARTITION BY Origin ORDER BY avg_arr_delay DESC, Dest) AS INTEGER) AS rank
  FROM (SELECT Origin, Dest, avg(ArrDelay) AS avg_arr_delay, count(*) AS flights
        FROM ({CAST_FLIGHTS_SQL}) f
        WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND ArrDelay IS NOT NULL GROUP BY Origin, Dest) r) t
WHERE rank <= 5
"""

PAIRWISE_CORR_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, r AS correlation, coalesce(abs(r) > 0.75, false) AS flagged FROM (
       SELECT CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0
              THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r
       FROM ({CAST_FLIGHTS_SQL}) f) t"""
    for i, a in enumerate(FLIGHT_NUMERIC_COLUMNS) for b in FLIGHT_NUMERIC_COLUMNS[i + 1:]
)

TRAIN_TEST_SPLIT_SQL = """
SELECT flight_id, source_file,
       CASE WHEN CAST(('0x' || substr(md5('8:' || CAST(flight_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.3
            THEN 'test' ELSE 'train' END AS split
FROM flights
"""

SELECT_BY_TYPE_SQL = """
SELECT column_name AS "column",
       CASE WHEN column_name IN ('flight_id', 'source_file') THEN 'key'
            WHEN column_name IN ('DepTime', 'CRSElapsedTime', 'ArrDelay', 'DepDelay', 'Distance') THEN 'numeric'
            WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE', 'SMALLINT', 'TINYINT', 'FLOAT') THEN 'numeric'
            ELSE 'category' END AS role,
       CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns WHERE table_name = 'flights'
"""
