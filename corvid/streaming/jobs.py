"""The streaming jobs: monthly flight summary, hourly page requests and word count.

Each ``*_stream`` function runs the job over the files present in
``source_dir`` (``availableNow``: all of them, in one micro-batch
unless ``files_per_batch`` says otherwise), stops, and returns the current result table. Calling it again
with the same ``checkpoint_dir`` after more files arrive processes only the
new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvid.plans.books import tokens
from corvid.plans.flights import cast_flights
from corvid.plans.pagecounts import parse_lines
from corvid.sources.flights import FLIGHT_SCHEMA
from corvid.sources.readers import CSV_READ_OPTIONS
from corvid.sources.tables import SCHEMAS
from corvid.streaming.changelog import changelog_writer, compact_changelog, read_changelog_table

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Every micro-batch saves each partition of the state, so the few months of a summary share these.
MONTH_PARTITIONS = 4


def _file_stream(
    spark: SparkSession, source_dir: str, schema: StructType, fmt: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).option("header", True).csv(source_dir)
    if fmt == "parquet":
        return reader.parquet(source_dir)
    raise ValueError(f"unknown stream format {fmt!r}")


def _run(result: DataFrame, table_dir: str, checkpoint_dir: str, name: str, state_partitions: int | None = None) -> None:
    """Run ``result`` over the files present; ``state_partitions`` overrides the session's shuffle partitions."""
    writer = (
        result.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName(name)
    )
    conf = result.sparkSession.conf
    configured = conf.get(SHUFFLE_PARTITIONS)
    # A stream keeps the settings that it was started with.
    conf.set(SHUFFLE_PARTITIONS, state_partitions or configured)
    try:
        query = writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, configured)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def monthly_summary_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    schema: StructType = FLIGHT_SCHEMA,
) -> DataFrame:
    """Per (Year, Month): mean arrival and departure delay and total distance,
    over every delivered flight file seen so far.

    A late record is added to its own month whenever it arrives; nothing is
    dropped as too late, so the state holds one row per month ever seen.
    """
    flights = cast_flights(_file_stream(spark, source_dir, schema, fmt, files_per_batch))
    summary = flights.groupBy("Year", "Month").agg(
        F.sum("ArrDelay").alias("_arr_sum"),
        F.count("ArrDelay").alias("_arr_n"),
        F.sum("DepDelay").alias("_dep_sum"),
        F.count("DepDelay").alias("_dep_n"),
        F.sum(F.col("Distance").cast("bigint")).alias("sum_distance"),
    )
    _run(summary, table_dir, checkpoint_dir, "monthly_summary", MONTH_PARTITIONS)
    compact_changelog(spark, table_dir, ["Year", "Month"])
    table = read_changelog_table(spark, table_dir, ["Year", "Month"])
    return table.select(
        "Year",
        "Month",
        F.try_divide("_arr_sum", "_arr_n").alias("avg_arr_delay"),
        F.try_divide("_dep_sum", "_dep_n").alias("avg_dep_delay"),
        "sum_distance",
    ).orderBy("Year", "Month")


def _utc_instant(ntz):
    """A wall-clock TIMESTAMP_NTZ as the UTC instant with the same fields (session time zone free)."""
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), F.second(ntz), F.lit("UTC")
    )


def hourly_page_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    lateness_hours: int = 48,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per (dump_hour, project): parsed lines, requests and bytes, as lines stream in.

    A line counts toward its own dump hour when it arrives up to
    ``lateness_hours`` after newer lines; the watermark then lets Spark drop the
    state of older hours. Spark discards a row whose event time is at or before
    the watermark, so the delay is the allowance plus one second, which keeps a
    line that is exactly ``lateness_hours`` late.
    """
    lines = _file_stream(spark, source_dir, SCHEMAS["pagecount_lines"], "parquet", files_per_batch)
    pages = parse_lines(lines).withColumn("_event", _utc_instant(F.col("dump_hour")))
    hourly = (
        pages.withWatermark("_event", f"{lateness_hours} hours 1 second")
        .groupBy("_event", "dump_hour", "project")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"),
        )
    )
    _run(hourly, table_dir, checkpoint_dir, "hourly_pages")
    keys = ["_event", "dump_hour", "project"]
    compact_changelog(spark, table_dir, keys)
    return read_changelog_table(spark, table_dir, keys).drop("_event")


def word_count_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running count of every token over the book lines seen so far."""
    lines = _file_stream(spark, source_dir, SCHEMAS["book_lines"], "parquet", files_per_batch)
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    _run(counts, table_dir, checkpoint_dir, "word_count")
    compact_changelog(spark, table_dir, ["word"])
    return read_changelog_table(spark, table_dir, ["word"])


def stream_dirs(root: str, names: Sequence[str] = ("table", "checkpoint")) -> dict[str, str]:
    """Standard sub-folders of one streaming job's working folder."""
    return {n: f"{root.rstrip('/')}/{n}" for n in names}
