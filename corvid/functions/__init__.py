"""Column -> Column expressions. Everything here is a built-in Spark expression,
so it runs inside whole-stage code generation with no Python in the data path."""

from corvid.functions.casts import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    cast_columns,
    int_from_text,
    integer_or_null,
    number_or_null,
)
from corvid.functions.hashing import key_uniform
from corvid.functions.text import first_field, space_tokens, whitespace_tokens
from corvid.functions.time import days_between, parse_date_strict, parse_timestamp_text

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "cast_columns",
    "int_from_text",
    "integer_or_null",
    "number_or_null",
    "key_uniform",
    "first_field",
    "space_tokens",
    "whitespace_tokens",
    "days_between",
    "parse_date_strict",
    "parse_timestamp_text",
]
