"""Lenient numeric casts for text columns.

Raw files carry numbers as text with ``NA`` tokens, empty strings, padding and
the odd ``12.00``. Spark's own cast accepts more than plain decimal text
(``NaN``, ``Infinity``, ``1.5d``), and under ANSI mode it raises on junk, so the
casts below first check the text against a decimal pattern and only then use
``try_cast``. Anything that is not a plain number becomes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer text with an optional decimal tail that is dropped ('123.0' and '123.7' give 123).
INTEGER_WITH_TAIL = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Integer text only: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# An integer as a program would write it, so that its number gives back the text.
PLAIN_INTEGER = r"^(0|-?[1-9][0-9]*)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain_integer_or(text: Column, dtype: str, other: Column) -> Column:
    """``text`` as a number if it is an integer as a program would write it, else ``other``.

    Most numbers are written that way, and comparing texts is faster than matching a pattern.
    A cast that fails raises an error inside and drops it, which costs far more than either,
    so only text that starts with a digit or a minus and has no decimals is cast here.
    """
    number = text.try_cast("int")
    whole = F.when(text.between("-", ":") & ~text.contains("."), number)
    return F.when(whole.cast("string") == text, number.try_cast(dtype)).otherwise(other)


def number_or_null(c: Column | str) -> Column:
    """Text trimmed of spaces, read as a double; NULL unless it is plain decimal text."""
    t = F.trim(_col(c).cast("string"))
    return _plain_integer_or(t, "double", F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def int_from_text(c: Column | str, dtype: str = "int") -> Column:
    """Text trimmed of spaces, read as an integer after dropping a decimal tail."""
    t = F.trim(_col(c).cast("string"))
    return _plain_integer_or(t, dtype, F.when(t.rlike(INTEGER_WITH_TAIL), F.substring_index(t, ".", 1).try_cast(dtype)))


def integer_or_null(c: Column | str, dtype: str = "int") -> Column:
    """Trimmed text that is exactly an integer (sign and digits), else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))


def _cast_one(c: str, field_type: str, target: str) -> Column:
    if field_type == target:
        return F.col(c)
    if field_type == "string":
        if target in ("int", "bigint", "smallint", "tinyint"):
            return int_from_text(c, target)
        if target in ("double", "float"):
            return number_or_null(c).cast(target)
        return F.col(c)
    # numeric to numeric or to text: Spark's lossless cast path
    return F.col(c).try_cast(target)


def cast_columns(df: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """Cast the named columns in one projection, keeping column order.

    ``targets`` maps a column name to ``int``, ``bigint``, ``double`` or ``string``.
    Names that are not in ``df`` are ignored.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    exprs = []
    for name in df.columns:
        if name in targets:
            exprs.append(_cast_one(name, types[name], targets[name]).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)
