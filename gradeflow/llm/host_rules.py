"""Text quality rules judged per document and per host.

A document fails by itself when it has too few words or repeats itself too
much. A host is rejected as a whole when its documents mostly fail or are mostly
symbols or repeated lines. The failure
rate of a host with few documents says little, so it is drawn towards the
rate of all hosts: a beta prior fitted to the hosts' own rates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.storage import slices, stored
from gradeflow.session import table_path

FEWEST_WORDS = 10
#: Largest share of a text's words, in percent, that may lie in repeated windows.
REPEATED_PERCENT = 20
#: Largest share of a text's lines, in percent, that may repeat others before it counts against its host.
REPEATED_LINES_PERCENT = 30
WINDOW = 5
#: Hosts whose shrunk failure rate is above this are rejected.
HOST_FAILURE_RATE = 0.5
SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[str]) -> int:
    """How many words lie in windows of five words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, repeated words and lines of one text."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def fails(n_words: int, n_repeat_words: int) -> bool:
    """Whether a text has too few words or too many repeated ones."""
    return n_words < FEWEST_WORDS or 100 * n_repeat_words > REPEATED_PERCENT * n_words


def is_junk(n_words: int, n_symbols: int, n_dup_lines: int, n_lines: int) -> bool:
    """Whether a text has as many symbols as words, or too many repeated lines."""
    return n_symbols >= max(n_words, 1) or 100 * n_dup_lines > REPEATED_LINES_PERCENT * n_lines


def measured(docs: DataFrame, host: str) -> DataFrame:
    """Each row's ``doc_id``, ``host``, measures, whether it fails by itself and whether it is junk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [measure(text) for text in batch["text"].to_pylist()]
            failed = [fails(row[0], row[4]) for row in rows]
            junk = [is_junk(row[0], row[2], row[3], row[5]) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["host"], *(pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1]), pa.array(failed), pa.array(junk)],
                ["doc_id", "host", *_MEASURES, "base_failed", "junk"],
            )

    chosen = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(host).cast("string").alias("host"),
        F.col("text").cast("string").alias("text"),
    )
    return chosen.mapInArrow(run, ", ".join(["doc_id long, host string", *(f"{m} long" for m in _MEASURES), "base_failed boolean, junk boolean"]))


def host_verdicts(measures: DataFrame) -> DataFrame:
    """Per host its documents, failures, shrunk failure rate and whether it is rejected.

    The beta prior has the mean and, as far as a beta distribution can, the
    variance of the hosts' rates; only those two numbers reach the driver.
    Null is a host of its own.
    """
    hosts = stored(
        measures.groupBy("host").agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("base_failed") | F.col("junk")).alias("failed"),
            F.count_if(F.col("n_words") < FEWEST_WORDS).alias("too_short"),
            F.count_if(100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")).alias("repetitive"),
            F.count_if("junk").alias("junk"),
        ),
        "host-failures",
    )
    rate = F.col("failed") / F.col("documents")
    mean, variance = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = mean or 0.0
    spread = mean * (1 - mean)
    weight = max(spread / variance - 1, 1.0) if variance else 1.0
    shrunk = (F.col("failed") + F.lit(mean * weight)) / (F.col("documents") + F.lit(weight))
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_rejected", shrunk > HOST_FAILURE_RATE)


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Every document's measures, its host's failure rate and whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; other columns
    are ignored. One row comes back per input row, repeated ones too. A null or
    blank text has no words and so fails; no rows give no rows.
    """
    measures = stored(measured(docs, host), "text-measures")
    verdicts = stored(host_verdicts(measures).select(F.col("host").alias("judged"), "failure_rate", "host_rejected"), "host-verdicts")
    return measures.join(verdicts, F.col("host").eqNullSafe(F.col("judged"))).select(
        "doc_id",
        "host",
        *_MEASURES,
        "base_failed",
        F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass their own and their host's rules."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            passed = []
            for text in batch["text"].to_pylist():
                words = _WORD.findall(text or "")
                passed.append(not fails(len(words), repeated_words(words)))
            yield batch.filter(pa.array(passed, pa.bool_()))

    verdicts = host_verdicts(measured(docs, host))
    rejected = stored(verdicts.where("host_rejected").select(F.col("host").alias("__rejected")), "rejected-hosts")
    passing = docs.mapInArrow(run, docs.schema)
    return passing.join(rejected, passing[host].eqNullSafe(rejected["__rejected"]), "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, its source taken as host."""
    return judge_documents(spark.read.parquet(table_path(folder, "documents"))).drop("host")
