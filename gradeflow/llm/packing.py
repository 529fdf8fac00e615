"""Packing documents into fixed-length training sequences, shortest pack first.

Only the number of pieces of each length decides the packing. Lengths are
placed longest first, each into the packing patterns with the least room used
that still fit it. The patterns are then joined back to the pieces by each
piece's rank among those of its length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.llm.storage import slices, stored
from gradeflow.llm.token_ids import text_encoder, tokenizer_file
from gradeflow.session import table_path

_PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, part int, place long"


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths with how often each is used, by shortest pack first.

    Every length (1 to ``size``) is used exactly as often as ``histogram`` says.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for used in range(size - length + 1):
            while left and open_packs[used]:
                pattern, times = open_packs[used].pop()
                taken = min(left, times)
                if times > taken:
                    open_packs[used].append((pattern, times - taken))
                open_packs[used + length].append(((*pattern, length), taken))
                left -= taken
            if not left:
                break
        if left:
            open_packs[length].append(((length,), left))
    return [pack for used in sorted(open_packs) for pack in open_packs[used]]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The texts' ids in pieces of at most ``size``, kept in shared storage.

    A document's pieces are full but for the last. ``place`` numbers the pieces
    of one length within one ``part`` of the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows = []
            for name, ids in zip(batch["doc_id"].to_pylist(), text_encoder(tokenizer, end_id).encode(batch["text"].to_pylist())):
                total = len(ids) // 4
                for start in range(0, total, size):
                    length = min(size, total - start)
                    rows.append((name, start, length, total, ids[4 * start : 4 * (start + length)], part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _PIECES.split(", "))])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(run, _PIECES), "token-pieces")


def assign_sequences(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Needs ``length``, ``part`` and ``place``, as ``cut_documents`` gives them.
    The driver holds one count for each length and the patterns made of them,
    which ``size`` bounds, however many pieces there are.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = stored(counts, "piece-counts")
    histogram = {row["length"]: row["pieces"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    slots, used, sequences = [], Counter(), 0
    for pattern, times in packing_patterns(histogram, size):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    slots.sort()
    lengths, first_ranks, first_sequences, offsets = np.array(slots, np.int64).reshape(-1, 4).T
    length_starts = np.searchsorted(lengths, np.arange(size + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place_of(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.empty(len(length), np.int64)
        for one, rows in length.reset_index(drop=True).groupby(length.to_numpy()).groups.items():
            low, high = length_starts[one], length_starts[one + 1]
            found[rows] = low + np.searchsorted(first_ranks[low:high], rank.to_numpy()[rows], side="right") - 1
        sequence = first_sequences[found] + rank.to_numpy() - first_ranks[found]
        return pd.DataFrame({"sequence_id": sequence, "offset": offsets[found]})

    return (
        pieces.join(before, ["length", "part"])
        .withColumn("slot", place_of("length", F.col("before") + F.col("place")))
        .select(*(c for c in pieces.columns if c not in ("part", "place")), "slot.sequence_id", "slot.offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """All documents' token ids in sequences of at most ``size`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and each
    row is a document of its own even if its ``doc_id`` repeats or is null.
    Null and empty texts hold the end id alone. Returns one row per piece:
    ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``. No rows
    give no rows.
    """
    return assign_sequences(cut_documents(docs, tokenizer, end_id, size), size)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with each piece's checksum."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, size=2048)
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(summed, 2048).withColumn("length", F.col("length").cast("long"))
