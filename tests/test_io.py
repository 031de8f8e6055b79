"""Sources and sinks: round trips of odd values, save modes, header checks."""

from __future__ import annotations

import os

import pytest

from corvid.plans import contacts, delay_model, flights
from corvid.sources.flights import FLIGHT_SCHEMA

# Made-up contact rows with the awkward cases a CSV or JSON writer must keep apart.
ODD_PEOPLE = [
    (1, "Ana", "Pérez, Jr.", " 41", "ES", "612 345 678", "+34"),
    (2, "Ana ", 'O"Neil', "", None, "  612  345 678 ", None),
    (3, "José", "Straße", None, "de", None, "+49"),
    (4, "", "Émile", "n/a", "FR", "", ""),
]


def _files(path, suffix=""):
    return [f for f in os.listdir(path) if f.startswith("part-") and f.endswith(suffix)]


def test_flight_sample_export(spark, sf001):
    sample = delay_model.flight_sample_export(spark, sf001)
    rows = sample.collect()
    total = spark.read.parquet(f"{sf001}/flights.parquet")
    assert abs(len(rows) - 10000) <= 500
    assert sample.schema == FLIGHT_SCHEMA
    # The sample is a sub-multiset of the delivered rows, NULL and empty text kept apart.
    joined = sample.exceptAll(total)
    assert joined.count() == 0


def test_scan_csv_modes(spark, sf001):
    modes = {r["mode"]: r for r in contacts.scan_csv_modes(spark, sf001).collect()}
    n = spark.read.parquet(f"{sf001}/people.parquet").count()
    assert modes["no_header"]["rows"] == n + 1 and modes["header"]["rows"] == n
    assert modes["header"]["names"] == contacts.PEOPLE_COLUMNS
    assert set(modes["header"]["types"]) == {"string"}
    assert modes["infer"]["types"][0] in ("int", "bigint")
