"""Outputs that keep their folder while later runs replace them.

A named folder holds a subfolder per run and a small table that lists the
finished ones. Readers take the newest listed, so they never see half an output
and can finish reading one that has just been replaced. Nothing is deleted;
versions no longer needed can be removed by the storage's own rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LISTING = "versions"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new path under ``folder`` to write to; it becomes the current version
    when the block ends without an error."""
    name = uuid.uuid4().hex
    yield f"{folder.rstrip('/')}/{name}"
    listed = spark.createDataFrame([(name, time.time_ns())], "version string, finished_at long")
    listed.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{_LISTING}")


def current_version(spark: SparkSession, folder: str) -> str:
    """The path of the newest finished version, or ``folder`` itself where no
    versions are kept."""
    try:
        listed = spark.read.parquet(f"{folder.rstrip('/')}/{_LISTING}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return folder
    return f"{folder.rstrip('/')}/{listed.agg(F.max_by('version', 'finished_at')).first()[0]}"
