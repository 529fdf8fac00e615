"""Accuracy and weighted F1 of the linear model, kept up to date as
labelled test records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradeflow.functions.columns import LABEL, in_fold, round_half_away, usable_rows
from gradeflow.operators.linear import LinearWeights
from gradeflow.operators.metrics import class_counts, metrics_from_counts
from gradeflow.plans.common import SAMPLES, fitted_linear
from gradeflow.session import run_dir
from gradeflow.sources.tables import stream_table
from gradeflow.streaming.runner import drain, latest_result, with_checkpoint, write_each_batch


def start_running_class_counts(
    stream: DataFrame,
    weights: LinearWeights,
    out: str,
    checkpoint: str,
    fold: str = "test",
    every: str | None = None,
) -> StreamingQuery:
    """Score usable rows of ``fold`` as they arrive and keep per-class
    support, predicted and correct counts in a table at ``out``. The state
    is one row per grade, whatever the stream's length."""
    scored = in_fold(usable_rows(stream), fold).select(
        LABEL, round_half_away(weights.prediction()).alias("prediction")
    )
    writer = class_counts(scored).writeStream.outputMode("complete").foreachBatch(write_each_batch(out))
    return drain(with_checkpoint(writer, checkpoint), every)


def read_running_metrics(spark: SparkSession, out: str) -> DataFrame:
    """rows, accuracy and weighted F1 from the running class counts."""
    return metrics_from_counts(latest_result(spark, out))


def stream_running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model on the table first, then stream the table and
    return the metrics once every row has arrived."""
    weights = fitted_linear(spark, folder)
    base = run_dir(spark, "stream-running-metrics")
    start_running_class_counts(stream_table(spark, folder, SAMPLES), weights, f"{base}/counts", f"{base}/checkpoint")
    return read_running_metrics(spark, f"{base}/counts")
