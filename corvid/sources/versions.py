"""Versions of a stored table, of which readers see only those that were finished.

Every version is written to a folder of its own, with a new name each time, and
then recorded in a small log. A run that stops halfway leaves a folder that no
record names: it is neither read nor in the way of the next run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version long, folder string"


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """``(version, path)`` of the newest finished version under ``table_dir``, if any."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{table_dir}/_versions")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = log.agg(F.max(F.struct("version", "folder")).alias("v")).first()["v"]
    return (newest["version"], f"{table_dir}/{newest['folder']}") if newest else None


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as ``version`` of the table, record it once it is complete, and return its path."""
    spark = df.sparkSession
    folder = f"_data/v{version}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_dir}/{folder}")
    spark.createDataFrame([(version, folder)], _LOG).coalesce(1).write.mode("append").parquet(f"{table_dir}/_versions")
    return f"{table_dir}/{folder}"
