"""Grading scoring requests as a stream.

Retries are dropped with a streaming ``dropDuplicates`` on the request key.
No watermark is set: requests can arrive weeks late and must still be
graded, so the key state is kept for the life of the stream (sharded by key
across the state store's partitions; a RocksDB state store keeps it off the
heap). Graded rows go to Spark's Parquet file sink, whose commit log makes
each micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradeflow.operators.linear import LinearWeights
from gradeflow.plans.common import REQUESTS, fitted_linear
from gradeflow.plans.requests import GRADED_COLUMNS, grade_requests
from gradeflow.session import run_dir
from gradeflow.sources.tables import stream_table
from gradeflow.streaming.runner import drain, use_rocksdb_state, with_checkpoint


def start_request_grading(
    stream: DataFrame,
    weights: LinearWeights,
    out: str,
    checkpoint: str,
    every: str | None = None,
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Grade each request once, as it arrives, into the table at ``out``;
    ``every`` as in ``drain``. ``rocksdb_state`` keeps the seen-request state
    in RocksDB, for streams whose key count outgrows executor memory."""
    graded = grade_requests(stream.dropDuplicates(["request_id"]), weights)
    writer = graded.writeStream.outputMode("append").format("parquet").option("path", out)
    with use_rocksdb_state(stream.sparkSession) if rocksdb_state else nullcontext():
        return drain(with_checkpoint(writer, checkpoint), every)


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model on the measurement table, stream the requests
    through it, and return the graded table once every request arrived."""
    weights = fitted_linear(spark, folder)
    base = run_dir(spark, "stream-score-requests")
    requests = stream_table(spark, folder, REQUESTS)
    start_request_grading(requests, weights, f"{base}/graded", f"{base}/checkpoint", rocksdb_state=True)
    return spark.read.parquet(f"{base}/graded").select(*GRADED_COLUMNS)
