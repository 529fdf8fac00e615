"""Token files: a corpus as compressed token ids in document order.

A token file set is a Parquet folder, so that it can live in any store Spark
writes to and a lost task's output is never seen. Each row is one shard:
documents that follow one another, their ids coded together (see
``frame_of_reference``) and where each document ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.llm.frame_of_reference import decode_ids, encode_ids
from gradeflow.llm.storage import slices, stored
from gradeflow.llm.token_ids import text_encoder, tokenizer_file
from gradeflow.session import run_dir, table_path

SHARD_IDS = 1_000_000
_SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, ends array<long>, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write all texts' ids, each text ended by ``end_id``, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts hold the end id alone. Rows that repeat a ``doc_id`` follow one
    another by text; a null ``doc_id`` comes first. ``path`` must not exist yet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        coded: list[bytes] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal shard, waiting
            ends = np.cumsum([len(ids) // 4 for ids in coded])
            row = {
                "part": part,
                "shard": shard,
                "n_tokens": int(ends[-1]),
                "doc_ids": list(names),
                "ends": ends.tolist(),
                "ids": encode_ids(np.frombuffer(b"".join(coded), "<u4")),
            }
            names.clear(), coded.clear()
            shard, waiting = shard + 1, 0
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in slices(batches):
            for name, ids in zip(batch["doc_id"].to_pylist(), text_encoder(tokenizer, end_id).encode(batch["text"].to_pylist())):
                names.append(name)
                coded.append(ids)
                waiting += len(ids) // 4
                if waiting >= SHARD_IDS:
                    yield flush()
        if names:
            yield flush()

    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64())]
        + [("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("ids", pa.binary())]
    )
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(run, _SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds unsigned
    32-bit little-endian integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in slices(batches, 1):
            ids = decode_ids(shard["ids"][0].as_py())
            ends = np.array(shard["ends"][0].as_py(), np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            names = shard["doc_ids"][0].values
            first = shard["first"][0].as_py()
            for low in range(0, len(ends), 500):
                high = min(low + 500, len(ends))
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[low:high], ends[low:high])]
                yield pa.RecordBatch.from_arrays(
                    [names[low:high], pa.array(first + starts[low:high]), pa.array((ends - starts)[low:high]), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    shards = spark.read.schema(_SHARDS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    sizes = shards.select("part", "shard", F.col("n_tokens").alias("size")).join(parts, "part")
    starts = sizes.select("part", "shard", (F.col("part_start") + before(Window.partitionBy("part").orderBy("shard"))).alias("first"))
    starts = stored(starts, "shard-starts")
    return (
        shards.join(starts, ["part", "shard"])
        .select("first", "doc_ids", "ends", "ids")
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files and report, read back from them, each document's place and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(folder, "documents")), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
