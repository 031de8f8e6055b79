"""Strict parsing of timestamp and date text.

Parsing goes through a pattern match and ``try_make_timestamp_ntz`` /
``try_make_date``, so the result is a wall-clock value that does not depend
on the session time zone, impossible dates give NULL instead of rolling over,
and nothing raises under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss.SSS, with a space or 'T' between date and time.
ISO_MILLIS = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}\.\d{3})\z"
# dd-MM-yyyy HH:mm:ss.SSS
DAY_FIRST_MILLIS = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2}\.\d{3})\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"

_LAYOUTS = {
    "iso": (ISO_MILLIS, (1, 2, 3, 4, 5, 6)),
    "day_first": (DAY_FIRST_MILLIS, (3, 2, 1, 4, 5, 6)),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c: Column | str, layout: str = "iso") -> Column:
    """Text in the given layout ('iso' or 'day_first') as TIMESTAMP_NTZ, else NULL."""
    pattern, (y, mo, d, h, mi, s) = _LAYOUTS[layout]
    t = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    sec = part(s).cast("decimal(8,6)")
    built = F.try_make_timestamp_ntz(
        part(y).cast("int"), part(mo).cast("int"), part(d).cast("int"),
        part(h).cast("int"), part(mi).cast("int"), sec,
    )
    return F.when(t.rlike(pattern) & (sec < 60), built)


#: The parts of a time that a pattern names, by the letters that stand for their digits.
_PARTS = {"yyyy": "year", "MM": "month", "dd": "day", "HH": "hour", "mm": "minute", "ss": "second", "SSS": "millisecond"}


def parse_by_pattern(c: Column | str, pattern: str) -> Column:
    """Text in a layout such as ``dd-MM-yyyy HH:mm:ss.SSS`` as TIMESTAMP_NTZ, else NULL.

    The letters of ``_PARTS`` stand for exactly as many digits, text in single
    quotes for itself, and so does every character that is not a letter. A
    pattern without a time of day means midnight; it must name year, month and day.
    """
    regex, groups = "^", {}
    for piece in re.finditer(r"'([^']*)'|(([a-zA-Z])\3*)|([^a-zA-Z'])", pattern):
        quoted, letters, _, other = piece.groups()
        if letters:
            if letters not in _PARTS or _PARTS[letters] in groups:
                raise ValueError(f"{letters!r} is not a part of a time, or repeats, in the pattern {pattern!r}")
            groups[_PARTS[letters]] = len(groups) + 1
            regex += rf"(\d{{{len(letters)}}})"
        else:
            regex += re.escape(quoted or other or "'")
    regex += r"\z"
    if not {"year", "month", "day"} <= set(groups):
        raise ValueError(f"the pattern {pattern!r} names no date")
    text = _col(c)

    def part(name: str) -> Column:
        return F.regexp_extract(text, regex, groups[name]).try_cast("int") if name in groups else F.lit(0)

    second = (part("second") + part("millisecond") / 1000).cast("decimal(8,6)")
    built = F.try_make_timestamp_ntz(*[part(p) for p in ("year", "month", "day", "hour", "minute")], second)
    return F.when(text.rlike(regex) & (part("second") < 60), built)


def parse_date_strict(c: Column | str) -> Column:
    """'yyyy-MM-dd' text as DATE; impossible dates and other text give NULL."""
    t = _col(c)
    parts = [F.regexp_extract(t, ISO_DATE, i).cast("int") for i in (1, 2, 3)]
    ts = F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(ISO_DATE), ts.cast("date"))


def days_between(as_of: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``as_of`` (positive when ``start`` is earlier)."""
    return F.datediff(as_of, start)
