"""Flat schemas written as 'name type, name type' text, built without a Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def flat_schema(spec: str) -> StructType:
    """``'id bigint, name string'`` as a nullable StructType of simple types."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split()
        fields.append(StructField(name, _TYPES[type_name.lower()], True))
    return StructType(fields)


def require_columns(stored: DataFrame, schema: StructType, path: str) -> None:
    """Raise a ValueError when the table stored at ``path`` lacks columns of ``schema``."""
    missing = [name for name in schema.names if name not in stored.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
