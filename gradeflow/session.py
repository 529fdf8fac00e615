"""Where jobs keep what they write: models, tables and stream progress.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor and a restarted driver can see
it. A session without that setting gets a fresh folder only when it runs in
local mode; a cluster job without it stops with a clear error rather than
writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_NAME = "gradeflow"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (HDFS, S3, ABFS, ...) before running gradeflow jobs"
        )
    local = tempfile.mkdtemp(prefix="gradeflow-")
    sc.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder that keeps what runs of one job write, under the shared folder."""
    return f"{shared_dir(spark)}/{_ROOT_NAME}/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job, under the shared folder."""
    return f"{job_dir(spark, job)}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
