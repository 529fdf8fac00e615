"""How text filters act together: what each one removes, in every order they could run.

A filter that removes much on its own may remove nothing after another. The
report gives, per part of the corpus and order of filters, what each step
removes and what of it other filters would have caught.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow.llm.storage import slices
from gradeflow.llm.text_scan import scan, text_blocks
from gradeflow.session import table_path

#: A: few words, B: few different words, C: many capitals, D: has symbols, E: repeats an earlier text.
FILTERS = "ABCDE"
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
_REPEATED = 1 << FILTERS.index("E")
_REPORT = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(measures: dict[str, np.ndarray]) -> np.ndarray:
    """One bit per text for each of the filters A to D that it fails."""
    failures = (
        measures["words"] < FEWEST_WORDS,
        100 * measures["distinct_words"] < LEAST_DISTINCT_PERCENT * measures["words"],
        100 * measures["capitals"] > MOST_CAPITALS_PERCENT * measures["code_points"],
        measures["symbols"] > 0,
    )
    return sum(failed.astype(np.int64) << bit for bit, failed in enumerate(failures))


def scanned(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``part``, a digest of its text and the filters that it fails by itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            failed, digests = [np.zeros(0, np.int64)], []
            for data, bounds in text_blocks(batch["text"]):
                failed.append(failed_filters(scan(data, bounds)))
                digests += [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(digests, pa.binary()), pa.array(np.concatenate(failed))],
                ["doc_id", "part", "digest", "failed"],
            )

    chosen = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return chosen.mapInArrow(run, "doc_id long, part string, digest binary, failed long")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and set of ``failed`` filters the documents, and how many of them are labelled good and toxic.

    Copies of a text are counted where they are read. However many there are,
    one row for each part and label travels to where the first is found.
    """
    named = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    texts = scanned(docs)
    kinds = ["digest", "part", "failed", "good", "toxic", "nameless"]
    alike = (
        texts.join(named, texts["doc_id"] == named["labelled"], "left")
        .withColumns({"good": F.expr("good <=> true"), "toxic": F.expr("toxic <=> true"), "nameless": F.isnull("doc_id")})
        .groupBy("doc_id", *kinds)
        .agg(F.count("*").alias("rows"))
        .groupBy(*kinds)
        .agg(F.sum("rows").alias("rows"), F.min(F.struct("doc_id", "rows")).alias("least"))
    )
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    originals = (
        F.when(F.col("nameless"), F.col("rows")).when(F.col("least.doc_id") == first, F.col("least.rows")).otherwise(0)
    )
    split = alike.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct(F.col("failed"), F.col("originals").alias("rows")),
                F.struct((F.col("failed") + _REPEATED).alias("failed"), (F.col("rows") - F.col("originals")).alias("rows")),
            )
        ),
    )
    return split.groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic"),
    )


def step_effects() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """All orders' steps, and for each measure a matrix of steps by sets of failed filters that
    is 1 where such a document counts."""
    failed, steps, effects = np.arange(1 << len(FILTERS)), [], {name: [] for name in ("kept", "removed", "redundant", "unique_fails")}
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            fails, caught = failed & own > 0, failed & earlier > 0
            steps.append(("".join(order), step))
            effects["kept"].append(~fails & ~caught)
            effects["removed"].append(fails & ~caught)
            effects["redundant"].append(fails & caught)
            effects["unique_fails"].append(failed == own)
            earlier |= own
    matrices = {name: np.array(rows, np.int64) for name, rows in effects.items()}
    filters = np.array([order[step - 1] for order, step in steps])
    removed_by = {name: matrices["removed"][filters == name].sum(axis=0) for name in FILTERS}
    matrices["shapley"] = np.array([removed_by[name] for name in filters])
    return steps, matrices


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order of the filters, per ``lang``.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. Every row counts,
    repeated ones too. A null text is empty, a null language the part ''. A
    text repeats another if that one's ``doc_id`` is smaller, so rows with an
    equal or no ``doc_id`` are not repeats of each other. Texts are scanned whole,
    a very long one by itself. No documents give no rows.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, effects = step_effects()
        for batch in batches:
            for row in batch.to_pylist():
                rows, good, toxic = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for found in row["counts"]:
                    rows[found["failed"]], good[found["failed"]], toxic[found["failed"]] = found["rows"], found["good"], found["toxic"]
                columns = {name: effects[name] @ rows for name in ("kept", "removed", "redundant", "unique_fails", "shapley")}
                columns |= {"good_lost": effects["removed"] @ good, "toxic_lost": effects["removed"] @ toxic}
                orders, places = zip(*steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(steps)), pa.array(orders), pa.array(places, pa.int32()), *(pa.array(columns[c]) for c in _REPORT)],
                    ["part", "filter_order", "step", *_REPORT],
                )

    counts = failure_counts(docs, labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "rows", "good", "toxic")).alias("counts"))
    return parts.mapInArrow(report, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in _REPORT)}")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' audit over all documents, per language."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    return audit_filters(docs, labels)
