"""Reading the lab's Parquet tables, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeflow.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named table from a data folder; filters and projections applied
    later are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def _stream_glob(path: str) -> str:
    # The file stream source lists a glob; a one-character class makes the
    # pattern match exactly this name, whether it is a single file or a folder
    # of part files, while keeping the parent as the listing base.
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file or folder read as a stream; files are taken in order of
    arrival, each at most once across restarts (tracked by the checkpoint)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(path))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A named table of a data folder read as a stream."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    return stream_files(spark, path, schema, max_files_per_trigger)
