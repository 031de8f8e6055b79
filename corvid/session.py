"""Session-level helpers: shared working folders and sizing knobs.

Intermediate tables, checkpoints and job outputs that the library makes for
itself go under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. The library never invents a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the shared root if it is not yet set."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/corvid/{purpose}-{uuid.uuid4().hex}"


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where it lies here, as well as from their own paths."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def default_parallelism(spark: SparkSession) -> int:
    """Shuffle partition count configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def list_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """``path, length`` of the data files under ``path`` (names starting with '_' or '.' are skipped).

    Uses the file-listing source, selecting only metadata, so no file content is read.
    A missing ``path`` gives an empty listing.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        return reader.load(path).select("path", "length")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "path string, length bigint")
        raise
