"""Tables that jobs store between their steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.session import new_work_dir, share_library


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables, with the columns it is stored with."""
    share_library(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, row_group_rows: int | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read from there.

    Later steps reread the files, so nothing is computed twice and a lost
    executor costs no more than the task it was running.

    A task holds a whole row group in memory, when it writes and when it reads.
    ``row_group_rows`` bounds it for rows of a megabyte or more, of which
    Parquet otherwise gathers a hundred before it looks at their size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    if row_group_rows:
        writer = writer.option("parquet.block.row.count.limit", row_group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
