"""Tokenizers for lines of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c: Column | str) -> Column:
    """Split at every single space; empty tokens are kept ('a  b' gives ['a', '', 'b'])."""
    return F.split(_col(c), " ", -1)


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, Unicode whitespace included."""
    return F.regexp_extract_all(_col(c), F.lit(r"(?U)\S+"), 0)


def first_field(c: Column | str) -> Column:
    """Text before the first space, or the whole text when it has none."""
    return F.substring_index(_col(c), " ", 1)
