"""Running Structured Streaming jobs to a durable result.

Every stream keeps its progress in a checkpoint folder under the session's
shared folder, so a stopped or crashed job resumes where it left off: files
already read are not read again, and aggregation state is restored. Sinks
are either Spark's file sink (exactly once through its commit log) or
``foreachBatch`` writes into a folder per batch id, which only a replay of
that same batch writes again, so nothing is duplicated or lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def use_rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keep streaming state in RocksDB (on local disk, off the JVM heap) for
    queries started inside this context; a query keeps the store it was first
    started with, as recorded in its checkpoint."""
    before = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_SETTING, before)


def with_checkpoint(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """Keep the stream's progress at ``checkpoint`` and name it ``name``."""
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.queryName(name) if name else writer


def drain(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Start the stream.

    Without ``every``: process everything available now, in as many
    micro-batches as the source allows, then stop and return; a later call
    picks up new input only. With ``every`` (say ``"1 minute"``): keep
    running, one micro-batch per interval, and return the running query.
    """
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete-mode aggregates: every batch
    holds the whole current result and goes to ``path/batch_id=<id>``; a
    replayed batch rewrites its own folder with the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by ``write_each_batch``."""
    batches = spark.read.parquet(path)
    newest = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(F.broadcast(newest), "batch_id").drop("batch_id")
