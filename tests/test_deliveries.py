"""Delivered files with text where numbers belong, and with broken lines."""

from __future__ import annotations

import bz2

import pytest

from corvid.plans.flights import quarantine_deliveries, typed_deliveries
from corvid.sources.flights import DELIVERY_SCHEMA, NoInputFilesError, load_flight_deliveries


def _line(**values):
    """A made-up record: every column holds 1 unless named."""
    return ",".join(values.get(name, "1") for name in DELIVERY_SCHEMA.names)


def _write(folder, name, *lines, header=None):
    folder.mkdir(exist_ok=True)
    text = "\n".join([header or ",".join(DELIVERY_SCHEMA.names), *lines, ""])
    (folder / name).write_bytes(bz2.compress(text.encode()))


def test_text_in_number_columns_follows_the_cast_rule(spark, tmp_path):
    _write(tmp_path / "in", "a.csv.bz2", _line(CRSDepTime="NA", FlightNum="12.0", Distance=" 12 ", TailNum="NA"), _line(Cancelled="junk"))
    first, second = typed_deliveries(load_flight_deliveries(spark, str(tmp_path / "in"))).collect()
    assert (first.CRSDepTime, first.FlightNum, first.Distance, first.TailNum, first.source_file) == (None, 12, 12, "NA", "a.csv.bz2")
    assert second.Cancelled is None and second.CRSDepTime == 1.0


def test_broken_lines_are_kept_apart(spark, tmp_path):
    quoted = _line(TailNum='"a,""b\nc"', FlightNum="7")
    _write(tmp_path / "in", "a.csv.bz2", "2006,9,30", quoted, '1,"x,y",3', _line(Year="NA"))
    _write(tmp_path / "in", "b.csv.bz2", _line(), ",".join("4" * 30), "2006,9,30", "2006,9,30")
    broken = quarantine_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, broken)) == [
        ("a.csv.bz2", '1,"x,y",3', 3), ("a.csv.bz2", "2006,9,30", 3), ("b.csv.bz2", "2006,9,30", 3), ("b.csv.bz2", "2006,9,30", 3),
        ("b.csv.bz2", ",".join("4" * 30), 30),
    ]
    records = {r.FlightNum: r for r in spark.read.parquet(str(tmp_path / "out/records")).where("source_file = 'a.csv.bz2'").collect()}
    assert len(records) == 2 and records[7].TailNum == 'a,"b\nc' and records[1].Year is None
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/report")).collect())) == [("a.csv.bz2", 2, 2), ("b.csv.bz2", 1, 3)]


def test_other_headers_and_empty_folders_fail(spark, tmp_path):
    names = DELIVERY_SCHEMA.names
    _write(tmp_path / "in", "a.csv.bz2", _line(), header=",".join([names[1], names[0], *names[2:]]))
    with pytest.raises(Exception, match="header"):
        quarantine_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    with pytest.raises(NoInputFilesError):
        quarantine_deliveries(spark, str(tmp_path / "out/none"), str(tmp_path / "other"))
