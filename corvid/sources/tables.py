"""Declared schemas of the input tables and a reader for a folder holding them.

Tables are read with their declared schema. The stored columns are compared
with it first, so a table whose columns were renamed is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corvid.sources.schema import flat_schema, require_columns

from corvid.sources.flights import FLIGHT_SCHEMA

SCHEMAS: dict[str, StructType] = {
    "flights": FLIGHT_SCHEMA,
    "pagecount_lines": flat_schema(
        "line_id bigint, dump_hour timestamp_ntz, value string"
    ),
    "book_lines": flat_schema("line_id bigint, book_id int, line_no int, value string"),
    "people": flat_schema(
        "id bigint, name string, surname string, age string, country string, "
        "local_phone string, phone_code string"
    ),
    "calling_codes": flat_schema("country string, prefix string"),
    "points": flat_schema("point_id bigint, x1 double, x2 double, y double"),
    "time_texts": flat_schema(
        "text_id bigint, iso_text string, day_first_text string, date_text string"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with its declared schema when one is known.

    A stored table that lacks a declared column is an error, since the column
    would otherwise read as all null.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    require_columns(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)
