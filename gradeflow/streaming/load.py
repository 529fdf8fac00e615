"""Requests per hour of submission, kept up to date as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradeflow.plans.common import REQUESTS
from gradeflow.session import run_dir
from gradeflow.sources.tables import stream_table
from gradeflow.streaming.runner import drain, use_rocksdb_state, with_checkpoint, write_each_batch


def start_hourly_counts(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Publish the number of distinct requests per UTC hour at ``out``; ``every``
    as in ``drain``.

    Each micro-batch writes only the hours whose count it changes. No watermark
    is set, as requests can arrive weeks late and still count; the ids seen stay
    in RocksDB.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("submitted_at") / 3600) * 3600)
    counts = stream.select("request_id", hour.alias("hour")).dropDuplicates(["request_id"]).groupBy("hour").agg(F.count(F.lit(1)).alias("requests"))
    with use_rocksdb_state(stream.sparkSession):
        return drain(with_checkpoint(counts.writeStream.outputMode("update").foreachBatch(write_each_batch(out)), checkpoint), every)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest count published for each hour."""
    return spark.read.parquet(out).groupBy("hour").agg(F.max_by("requests", "batch_id").alias("requests"))


def hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the requests and return the counts once every row has arrived."""
    base = run_dir(spark, "hourly-request-counts")
    start_hourly_counts(stream_table(spark, folder, REQUESTS), f"{base}/counts", f"{base}/checkpoint")
    return read_hourly_counts(spark, f"{base}/counts")
