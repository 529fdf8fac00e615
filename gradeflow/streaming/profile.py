"""NaN and null counts of a table, kept up to date as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, FloatType

from gradeflow.operators.profiling import counts_to_rows
from gradeflow.plans.common import SAMPLES
from gradeflow.session import run_dir
from gradeflow.sources.tables import stream_table
from gradeflow.streaming.runner import drain, latest_result, with_checkpoint, write_each_batch


def nan_count_aggregate(stream: DataFrame) -> DataFrame:
    """A one-row running aggregate: NaN count (``n<i>``) and null count
    (``z<i>``) of every column, by position."""
    aggs = []
    for i, field in enumerate(stream.schema.fields):
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            nan = F.count_if(F.isnan(c))
        else:
            nan = F.lit(0).cast("long")
        aggs += [nan.alias(f"n{i}"), F.count_if(c.isNull()).alias(f"z{i}")]
    return stream.agg(*aggs)


def start_nan_counts(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the running counts in a Parquet table at ``out``; ``every`` as in
    ``drain``."""
    writer = nan_count_aggregate(stream).writeStream.outputMode("complete").foreachBatch(write_each_batch(out))
    return drain(with_checkpoint(writer, checkpoint), every)


def read_nan_counts(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The counts as one row per column, as the batch profile gives them."""
    return counts_to_rows(latest_result(spark, out), columns)


def stream_nan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the measurement table and return the counts once every row
    has arrived; equal to the batch NaN and null counts."""
    base = run_dir(spark, "stream-nan-counts")
    stream = stream_table(spark, folder, SAMPLES)
    start_nan_counts(stream, f"{base}/counts", f"{base}/checkpoint")
    return read_nan_counts(spark, f"{base}/counts", stream.columns)
