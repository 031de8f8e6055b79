"""Delivered flight files.

Every delivery is read with one declared schema (never inferred per file), so
all files stack with the same column types. For CSV deliveries the header line
of each file is checked against the schema and a mismatch fails the read. A
folder with no delivery file is an error, not an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from corvid.functions.casts import cast_columns
from corvid.session import list_files, new_work_dir
from corvid.sources.readers import CSV_READ_OPTIONS
from corvid.sources.schema import flat_schema

# The 29 columns of the monthly flight files plus a record key and the delivery file name.
FLIGHT_SCHEMA = flat_schema(
    "flight_id bigint, Year int, Month int, DayofMonth int, DayOfWeek int, "
    "DepTime string, CRSDepTime int, ArrTime string, CRSArrTime int, "
    "UniqueCarrier string, FlightNum int, TailNum string, ActualElapsedTime string, "
    "CRSElapsedTime string, AirTime string, ArrDelay string, DepDelay string, "
    "Origin string, Dest string, Distance string, TaxiIn string, TaxiOut string, "
    "Cancelled int, CancellationCode string, Diverted int, CarrierDelay string, "
    "WeatherDelay string, NASDelay string, SecurityDelay string, "
    "LateAircraftDelay string, source_file string"
)

# Columns whose text the flight jobs read as numbers.
FLIGHT_NUMERIC_CASTS = {
    "DepTime": "double",
    "CRSElapsedTime": "double",
    "ArrDelay": "double",
    "DepDelay": "double",
    "Distance": "int",
}

# Columns the delay model never uses (known only after the flight, or constant by design).
FLIGHT_DROP_LIST = [
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "TaxiIn",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Record key and delivery file: used to split and trace rows, never as features.
FLIGHT_KEYS = ["flight_id", "source_file"]


# The columns that deliveries hold: all but the record key and the file name.
DELIVERY_SCHEMA = StructType([f for f in FLIGHT_SCHEMA if f.name not in FLIGHT_KEYS])

# What tells one scheduled flight from another in a delivery.
FLIGHT_IDENTITY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]


class NoInputFilesError(FileNotFoundError):
    """Raised when a delivery folder holds no input file."""


def _has_input(spark: SparkSession, path: str, glob: str) -> bool:
    return list_files(spark, path, glob, recursive=False).limit(1).count() > 0


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema])


def _typed(records: DataFrame, schema: StructType) -> DataFrame:
    return cast_columns(records, {f.name: f.dataType.simpleString() for f in schema})


def _csv_reader(spark: SparkSession, glob: str) -> DataFrameReader:
    # With column pruning a line of the wrong length would go unnoticed.
    options = {**CSV_READ_OPTIONS, "header": True, "enforceSchema": False, "pathGlobFilter": glob, "columnPruning": False}
    return spark.read.options(**options)


def load_flight_files(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    file_glob: str | None = None,
    schema: StructType = FLIGHT_SCHEMA,
) -> DataFrame:
    """Read every delivered flight file in ``path`` with one declared schema.

    ``fmt='csv'`` reads header CSV files (bzip2 or plain, chosen by ``file_glob``,
    default ``*.bz2``) and rejects a file whose header names differ from the
    schema. Their numbers are read as text and cast by the lenient rule, so ``NA``
    is null and ``12.0`` is 12; a line with another number of fields fails the
    read. ``fmt='parquet'`` reads Parquet deliveries with the same schema.
    Raises :class:`NoInputFilesError` when nothing matches.
    """
    if fmt == "csv":
        glob = file_glob or "*.bz2"
        if not _has_input(spark, path, glob):
            raise NoInputFilesError(f"no delivered flight file matching {glob} in {path}")
        return _typed(_csv_reader(spark, glob).schema(_as_text(schema)).option("mode", "FAILFAST").csv(path), schema)
    if fmt == "parquet":
        glob = file_glob or "*"
        if not _has_input(spark, path, glob):
            raise NoInputFilesError(f"no delivered flight file in {path}")
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown delivery format {fmt!r}")


def load_flight_deliveries(spark: SparkSession, path: str, file_glob: str = "*.bz2") -> DataFrame:
    """Deliveries as the carrier sends them: the 29 flight columns, with ``source_file`` from the file's name.

    Raises :class:`NoInputFilesError` when no file matches; a file whose header
    differs from the 29 columns fails the read.
    """
    deliveries = load_flight_files(spark, path, "csv", file_glob, DELIVERY_SCHEMA)
    return deliveries.select("*", F.col("_metadata.file_name").alias("source_file"))


@dataclass(frozen=True)
class SortedDeliveries:
    """``records`` are the whole ones, typed; ``broken`` has a row per broken line: source_file, line, fields."""

    records: DataFrame
    broken: DataFrame


def sort_out_deliveries(spark: SparkSession, path: str, file_glob: str = "*.bz2") -> SortedDeliveries:
    """Deliveries that may hold broken lines, set apart from the whole records.

    A line is broken if it hasn't exactly the 29 fields. Commas, quotes and line breaks inside
    a quoted value don't end a field, so each file is read by one task. No value
    makes a record broken. A file whose header differs fails the read.
    """
    if not _has_input(spark, path, file_glob):
        raise NoInputFilesError(f"no delivered flight file matching {file_glob} in {path}")
    schema = _as_text(DELIVERY_SCHEMA).add("_line", "string")
    reader = _csv_reader(spark, file_glob).option("columnNameOfCorruptRecord", "_line").option("multiLine", True)
    lines = reader.schema(schema).csv(path).select("*", F.col("_metadata.file_name").alias("source_file"))
    # Kept once in parsed form, as the compressed files are slow to read and both results need them.
    parsed = new_work_dir(spark, "parsed-deliveries")
    lines.write.parquet(parsed)
    lines = spark.read.schema(lines.schema).parquet(parsed)
    records = _typed(lines.where("_line IS NULL").drop("_line"), DELIVERY_SCHEMA)
    line = F.regexp_replace("_line", r"\r?\n\z", "")
    fields = F.regexp_count(F.regexp_replace(line, '"[^"]*"', F.lit("")), F.lit(",")) + 1
    broken = lines.where("_line IS NOT NULL").select("source_file", line.alias("line"), fields.cast("int").alias("fields"))
    return SortedDeliveries(records, broken)


def with_flight_id(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with ``flight_id``, a hash of the columns that identify a scheduled flight.

    Repeats and later deliveries of a flight get the same key.
    """
    return deliveries.select(F.xxhash64(*FLIGHT_IDENTITY).alias("flight_id"), "*")
