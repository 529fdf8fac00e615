"""Intermediate tables and per-task helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder every executor can reach, and read again.

    Later steps neither recompute it nor depend on any executor's disk, and
    Spark knows the table's size when it picks a join.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def have_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` and none shares it."""
    counts = docs.groupBy(F.col("doc_id").cast("long").alias("name")).agg(F.count("*").alias("rows"))
    return counts.where("name is null or rows > 1").isEmpty()


def with_row_key(docs: DataFrame, key: str, nulls_first: bool) -> DataFrame:
    """``docs`` with a column ``key``, a long in the order of ``doc_id`` that tells different rows apart.

    That is ``doc_id`` itself where every row has its own. Otherwise rows are
    numbered by ``doc_id`` and text, so only rows that agree in both share a key.
    """
    name = F.col("doc_id").cast("long")
    if have_own_ids(docs):
        return docs.withColumn(key, name)
    digest = F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256)
    order = F.col("__name").asc_nulls_first() if nulls_first else F.col("__name").asc_nulls_last()
    different = docs.select(name.alias("__name"), digest.alias("__digest")).distinct().sort(order, "__digest")
    numbered = stored(different.withColumn(key, F.monotonically_increasing_id()), "row-keys")
    same = name.eqNullSafe(numbered["__name"]) & (digest == numbered["__digest"])
    return docs.join(numbered, same).drop("__name", "__digest")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches in pieces of a few rows, so long texts are not all decoded at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
