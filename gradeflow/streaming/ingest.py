"""Ingesting delivered file lines as a stream.

Each micro-batch is parsed with the batch ingest. A line needs its file's
header, which arrived with the first line of that file, possibly in an
earlier micro-batch; headers are therefore appended to a small table of
their own, and every batch parses its lines against all headers seen so
far. Both tables are written under a folder per batch id, which a replayed
batch overwrites, so no line is lost or written twice across restarts.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradeflow.functions.columns import LABEL, MEASUREMENTS
from gradeflow.plans.common import LINES
from gradeflow.session import run_dir
from gradeflow.sources import delimited as D
from gradeflow.sources.tables import stream_table
from gradeflow.streaming.runner import drain, with_checkpoint


def ingest_batch(out: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` step: store new headers, then parse the batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            D.file_headers(batch).write.mode("overwrite").parquet(f"{out}/headers/batch_id={batch_id}")
            headers = spark.read.parquet(f"{out}/headers")
            tagged = D.ingest_by_header(batch, MEASUREMENTS, LABEL, headers=headers)
            tagged.write.mode("overwrite").partitionBy("status").parquet(f"{out}/rows/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return run


def start_line_ingest(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Parse lines as they arrive into ``out``; ``every`` as in ``drain``."""
    writer = stream.writeStream.foreachBatch(ingest_batch(out))
    return drain(with_checkpoint(writer, checkpoint), every)


def ingested_clean_rows(spark: SparkSession, out: str) -> DataFrame:
    """The typed rows the line stream has written so far."""
    rows = spark.read.parquet(f"{out}/rows")
    return D.clean_rows(rows.filter(F.col("status") == "clean"), MEASUREMENTS, LABEL)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined lines the line stream has written so far, with reasons."""
    rows = spark.read.parquet(f"{out}/rows")
    return D.quarantined_lines(rows.filter(F.col("status") == "quarantined"))


def stream_ingest_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines table through the ingest and return the clean rows
    once every line arrived; equal to the batch ingest."""
    base = run_dir(spark, "stream-ingest")
    start_line_ingest(stream_table(spark, folder, LINES), f"{base}/out", f"{base}/checkpoint")
    return ingested_clean_rows(spark, f"{base}/out")
