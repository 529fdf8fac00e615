"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.components import connected_components
from gradeflow.llm.storage import have_own_ids, slices, stored, with_row_key
from gradeflow.session import table_path

BITS = 64
#: The seed of the shingles' XXH64 hashes.
SEED = 42
#: Fingerprints that share a block are compared pair by pair up to this many.
PAIRED_BLOCK = 64
#: Fingerprints that this share of all rows have find their group by broadcast; at most its inverse can.
COMMON_SHARE = 0.0001


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    count = len(tokens) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the hash's 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = [fingerprint(text or b"", words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(marks, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _blocks(fingerprint: Column, count: int) -> Column:
    """The fingerprint cut into ``count`` runs of bits, each with its number."""
    edges = [BITS * i // count for i in range(count + 1)]
    return F.array(
        *(
            F.struct(
                F.lit(i).alias("number"),
                F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"),
            )
            for i, (low, high) in enumerate(zip(edges, edges[1:]))
        )
    )


def _links(marks: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``distance`` (1 or 2) bits apart.

    Two such fingerprints agree in one of ``distance + 1`` blocks. Where few
    share a block, they are joined on it and compared. A block shared by many
    would give pairs with the square of their number; there each fingerprint
    lists itself and its one-bit neighbours instead. Those within two bits, and
    only those, list a common value, and at most 65 can list the same one.
    """
    near = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= distance
    cut = marks.select("id", "fingerprint", F.explode(_blocks(F.col("fingerprint"), distance + 1)).alias("block"))
    shared = cut.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    keyed = stored(cut.join(shared, "block"), "shared-blocks")
    few = keyed.where(F.col("members") <= PAIRED_BLOCK)
    left, right = few.alias("l"), few.alias("r")
    paired = left.join(
        right,
        (F.col("l.block") == F.col("r.block"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & near(F.col("l.fingerprint"), F.col("r.fingerprint")),
    ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    flips = [1 << i if i < BITS - 1 else -(1 << i) for i in range(BITS)]
    neighbours = F.array("fingerprint", *(F.col("fingerprint").bitwiseXOR(F.lit(flip)) for flip in flips))
    crowded = (
        keyed.where(F.col("members") > PAIRED_BLOCK)
        .select("id", "fingerprint")
        .distinct()
        .select(F.struct("id", "fingerprint").alias("mark"), F.explode(neighbours).alias("value"))
        .groupBy("value")
        .agg(F.collect_list("mark").alias("marks"))
        .where(F.size("marks") > 1)
    )
    if distance > 1:
        linked = crowded.select(F.array_min("marks.id").alias("a"), F.explode("marks.id").alias("b"))
    else:
        own = F.filter("marks", lambda m: m["fingerprint"] == F.col("value"))[0]["id"]
        linked = crowded.select(own.alias("a"), F.explode("marks.id").alias("b"))
    return paired.union(linked.where("a <> b"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Every document's fingerprint and the smallest ``doc_id`` its links reach.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space and A-Z is lower-cased. Texts with fewer
    than ``words`` words count as one shingle; null, empty and blank texts have
    fingerprint 0 and link like any other. Returns one row per input row with
    ``doc_id, fingerprint, component_id``. Rows that repeat a ``doc_id`` are told
    apart by their texts alone; a null ``doc_id`` is never a group's smallest, so a group of such
    rows alone has a null ``component_id``. No rows give no rows.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2 bits")
    marked = stored(fingerprints(docs, words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("rows"))
    groups = connected_components(_links(distinct.where("id is not null"), distance))
    labelled = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"), "rows"
    )
    labelled = stored(labelled, "fingerprint-groups")
    least = max(COMMON_SHARE * marked.count(), 2)
    common = F.broadcast(labelled.where(F.col("rows") >= least))
    rare = marked.join(common, "fingerprint", "left_anti").join(labelled.where(F.col("rows") < least), "fingerprint")
    return marked.join(common, "fingerprint").union(rare).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the smallest ``doc_id``.

    All columns stay. Different texts with the same ``doc_id`` are told apart; so
    are those without one, which come after all others.
    """
    keyed = with_row_key(docs, "__row", nulls_first=False)
    groups = near_duplicate_groups(keyed.select(F.col("__row").alias("doc_id"), "text"), words, distance)
    # Mostly few documents go, so their keys are small beside the texts.
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__row"))
    kept = keyed.join(stored(others, "near-duplicates"), "__row", "left_anti")
    # Rows share a key only if they agree in id and text.
    return (kept if have_own_ids(docs) else kept.dropDuplicates(["__row"])).select(*docs.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
