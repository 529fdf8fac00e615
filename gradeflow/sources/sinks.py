"""Writing result tables.

Outputs are Parquet folders. Spark's commit protocol keeps a task lost with
its executor from leaving partial files; an existing folder is an error
unless the caller asks to replace it (jobs do so only for folders they
created themselves).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False) -> str:
    """Write ``df`` as Parquet at ``path``; ``replace`` replaces an existing
    table, otherwise an existing path is an error."""
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``."""
    return spark.read.parquet(path)
