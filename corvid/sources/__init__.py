"""Readers and writers.

``tables``  the declared schemas of the input tables and a reader for a folder of them
``flights`` the delivered flight files: one declared schema, header check, no-input error
``readers`` CSV (three modes), JSON lines, Parquet, text and parallel JDBC reads
``sinks``   CSV, JSON, partitioned JSON, Parquet, text and JDBC writes
"""

from corvid.sources.flights import FLIGHT_SCHEMA, load_flight_files
from corvid.sources.tables import read_table

__all__ = [
    "FLIGHT_SCHEMA",
    "load_flight_files",
    "read_table",
]
