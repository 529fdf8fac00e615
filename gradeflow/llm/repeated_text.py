"""Removing text that an earlier document, or the same one, already holds.

Every byte covered by a string of ``length`` bytes that also starts earlier is
removed. The search is exact and has three steps:

1. Each such string (a window) is filed under the least hash among its shorter
   substrings, its anchor. Equal windows have equal anchors. Neighbouring
   windows mostly share theirs, so a document becomes a few fragments per
   hundred bytes, and only fragments' hashes are shuffled.
2. Fragments equal to an earlier one are repeats as a whole. Where fragments
   differ but share an anchor, some of their windows may still be equal.
3. The text of those contested fragments is gathered by anchor, and a suffix
   sort on disk (see ``induced_sorting``) finds the windows that are equal. An
   anchor that very many fragments share is no single task's: there each window
   goes its own way by its hash, once from every task that has it.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.induced_sorting import SuffixSorter
from gradeflow.llm.storage import slices, stored, with_row_key
from gradeflow.session import table_path

LENGTH = 100
#: Texts are scanned in pieces of this many windows.
_PIECE = 1 << 19
_BUFFER = 1 << 21
#: A task compares this many fragments with one another before it passes them on.
_COMBINED = 1 << 20
#: Anchors of at least this share of a sample's fragments, and so many of them, are common.
_SAMPLED_TEXTS = 0.01
_COMMON_SHARE = 0.0001
_FEWEST_SAMPLED = 20
#: An anchor with more contested fragments than this is divided by its windows, if it
#: also has this share of them all: a smaller one fits a task, and dividing costs more.
_CROWDED = 1000
_CROWDED_SHARE = 0.0005
#: A task compares so many windows of crowded anchors before it passes them on.
_COMPARED = 200_000
_FRAGMENTS = "anchor long, hash long, doc long, start long, windows int"


@lru_cache(maxsize=1)
def _hash_tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd multiplier."""
    values = np.random.default_rng(7).integers(0, 2**64, 257, np.uint64)
    factors = np.full(_BUFFER, values[256] | np.uint64(1), np.uint64)
    factors[0] = 1
    return values[:256], np.multiply.accumulate(factors)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def text_fragments(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, start and number of windows of each fragment of joined texts.

    ``ends`` says where each text ends; no window crosses an end.
    """
    values, powers = _hash_tables()
    # Phrases shorter than half a window are common, and mostly without a repeat around them.
    size, gram = len(text), max(length // 2, 1)
    owner_end = np.repeat(ends, np.diff(ends, prepend=0))
    windows = size - length + 1
    if windows <= 0:
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[text] * powers[:size])])

    def hashed(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((sums[stop] - sums[start]) * powers[_BUFFER - 1 - start])

    grams = _mixed((sums[gram:] - sums[:-gram]) * powers[_BUFFER - 1 - np.arange(size - gram + 1)])
    places = np.uint64(_BUFFER - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least & places).astype(np.int64)
    inside = np.flatnonzero(np.arange(windows) + length <= owner_end[:windows])
    if not len(inside):
        return text_fragments(text[:0], ends[:0], length)
    anchor = anchor[inside]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(inside) != 1)]))
    count = np.diff(np.append(first, len(inside)))
    start = inside[first]
    return grams[anchor[first]], hashed(start, start + count - 1 + length), start, count


def _later_copies(table: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fragments sorted by anchor, hash and place; which of them repeat an earlier one."""
    order = np.lexsort((table["start"], table["doc"], table["hash"], table["anchor"]))
    table = {name: column[order] for name, column in table.items()}
    same = np.ones(len(order), bool)
    same[:1] = False
    for name in ("anchor", "hash"):
        same[1:] &= table[name][1:] == table[name][:-1]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    moved = (table["doc"] != table["doc"][first]) | (table["start"] != table["start"][first])
    return table, same & moved


def _batch(table: dict[str, np.ndarray], rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: column[rows] for name, column in table.items()})


def _joined_runs(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with those that follow one another made one."""
    order = np.lexsort((start, doc))
    doc, start, windows = doc[order], start[order], windows[order].astype(np.int64)
    follows = (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~follows])[: len(doc)])
    sizes = np.add.reduceat(windows, first) if len(first) else windows
    return {"doc": doc[first], "start": start[first], "windows": sizes.astype(np.int32)}


def _find_fragments(docs: DataFrame, length: int) -> DataFrame:
    """All texts' fragments; ``anchor`` is null for those that repeat one found by the same task."""

    def scan(texts: list[bytes], names: list[int], bases: list[int]) -> dict[str, np.ndarray]:
        ends = np.cumsum([len(text) for text in texts])
        anchor, hashes, start, count = text_fragments(np.frombuffer(b"".join(texts), np.uint8), ends, length)
        owner = np.searchsorted(ends, start, side="right")
        offset = np.array(bases, np.int64) - (ends - [len(text) for text in texts])
        return {
            "anchor": anchor.view(np.int64),
            "hash": hashes.view(np.int64),
            "doc": np.array(names, np.int64)[owner],
            "start": start + offset[owner],
            "windows": count.astype(np.int32),
        }

    def combine(tables: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        table, later = _later_copies({name: np.concatenate([t[name] for t in tables]) for name in tables[0]})
        yield _batch(table, ~later)
        again = _joined_runs(*(table[name][later] for name in ("doc", "start", "windows")))
        nothing = pa.nulls(len(again["doc"]), pa.int64())
        yield pa.RecordBatch.from_arrays([nothing, nothing, *map(pa.array, again.values())], list(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, names, bases, size = [], [], [], 0
        tables, rows = [], 0
        for batch in slices(batches):
            for name, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                for base in range(0, len(text) - length + 1, _PIECE):
                    piece = text[base : base + _PIECE + length - 1]
                    texts.append(piece), names.append(name), bases.append(base)
                    size += len(piece)
                    if size >= _PIECE:
                        tables.append(scan(texts, names, bases))
                        texts, names, bases, size = [], [], [], 0
                        rows += len(tables[-1]["doc"])
                        if rows >= _COMBINED:
                            yield from combine(tables)
                            tables, rows = [], 0
        if texts:
            tables.append(scan(texts, names, bases))
        if tables:
            yield from combine(tables)

    return docs.mapInArrow(run, _FRAGMENTS)


def _common_anchors(docs: DataFrame, length: int) -> list[int]:
    """Anchors of very many different fragments, judged by a sample of the texts.

    At most ``1 / _COMMON_SHARE`` can be. Which ones are found decides how
    fragments are dealt to tasks, never what counts as repeated.
    """
    sampled = _find_fragments(docs.sample(_SAMPLED_TEXTS, seed=1), length).where("anchor is not null")
    counts = stored(sampled.groupBy("anchor").agg(F.count("*").alias("fragments")).where(F.col("fragments") >= _FEWEST_SAMPLED), "common-anchors")
    least = _COMMON_SHARE * (counts.agg(F.sum("fragments")).first()[0] or 0)
    return sorted(row["anchor"] for row in counts.where(F.col("fragments") >= least).collect())


def _settle_fragments(fragments: DataFrame, common: list[int]) -> DataFrame:
    """Fragments that repeat an earlier one, without ``anchor``, and contested ones with it.

    Fragments meet by their anchor. Those with a ``common`` anchor would be too many for
    one task: they meet by their whole content, and all that differ are contested.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        whole = pa.Table.from_batches(parts)
        yield from whole.filter(pc.is_null(whole["anchor"])).select(names).combine_chunks().to_batches()
        whole = whole.filter(pc.is_valid(whole["anchor"]))
        table, later = _later_copies({name: whole[name].to_numpy() for name in whole.column_names})
        del table["hash"]
        again = _joined_runs(*(table[name][later] for name in names[1:]))
        yield pa.RecordBatch.from_arrays([pa.nulls(len(again["doc"]), pa.int64()), *map(pa.array, again.values())], names)
        table = {name: column[~later] for name, column in table.items()}
        same = table["anchor"][1:] == table["anchor"][:-1]
        contested = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        yield _batch(table, contested[: len(table["anchor"])] | np.isin(table["anchor"], common))

    names = ["anchor", "doc", "start", "windows"]
    place = F.coalesce("anchor", F.xxhash64("doc", "start"))
    if common:
        place = F.when(F.col("anchor").isin(common), F.xxhash64("anchor", "hash")).otherwise(place)
    return fragments.repartition(place).mapInArrow(run, "anchor long, doc long, start long, windows int")


def repeated_windows(fragments: Iterator[pa.RecordBatch], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the given fragments also start earlier: their ``doc`` and ``start``.

    Fragments (``doc, start, text``) come in order of ``doc`` and ``start``.
    Their joined text and the suffix sort's queues lie in a temporary folder of
    this machine meanwhile; memory holds only where each fragment is from.
    """
    docs, starts, sizes = [], [], []
    with tempfile.TemporaryDirectory(prefix="suffixes-") as folder:
        path = os.path.join(folder, "text")
        with open(path, "wb") as file:
            for batch in slices(fragments, 10_000):
                texts = batch["text"].to_pylist()
                file.write(b"\xff".join([*texts, b""]))
                docs.append(batch["doc"].to_numpy()), starts.append(batch["start"].to_numpy())
                sizes.append(np.array([len(text) + 1 for text in texts], np.int64))
            file.write(b"\xff" * (length + 7))
        if not docs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        docs, starts, sizes = (np.concatenate(parts) for parts in (docs, starts, sizes))
        joined = np.memmap(path, np.uint8, "r")
        begins = np.concatenate([[0], np.cumsum(sizes)])
        last_window = begins[1:] - 1 - length

        def place(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            owner = np.searchsorted(begins, at, side="right") - 1
            return docs[owner], starts[owner] + at - begins[owner]

        repeated: list[np.ndarray] = []
        earliest: int | None = None
        for entries in SuffixSorter(joined, folder, length).descending():
            at, new = entries["at"], entries["common"] < length
            owner = np.minimum(np.searchsorted(begins, at, side="right") - 1, len(docs) - 1)
            whole = at <= last_window[owner]
            group = np.cumsum(new)
            at, group = at[whole], group[whole]
            if earliest is not None and len(at) and group[0] == 0:
                at, group = np.append(earliest, at), np.append(0, group)
            if not len(at):
                earliest = None if new.any() else earliest
                continue
            first = np.flatnonzero(np.diff(group, prepend=-1))
            least = np.repeat(np.minimum.reduceat(at, first), np.diff(np.append(first, len(at))))
            others = at != least
            (doc, start), (least_doc, least_start) = place(at[others]), place(least[others])
            repeated.append(at[others][(doc != least_doc) | (start != least_start)])
            earliest = int(least[-1]) if group[-1] == new.sum() else None
        found = np.sort(np.concatenate(repeated)) if repeated else np.empty(0, np.int64)
        result = place(found)
        del joined
        return result


def _in_runs(doc: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """Windows as runs of neighbours: ``doc``, ``start`` and number of ``windows``."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(start) > 1)])[: len(doc)])
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return {"doc": doc[first], "start": start[first], "windows": (start[last] - start[first] + 1).astype(np.int32)}


def _crowded_anchors(contested: DataFrame) -> DataFrame:
    """Anchors with too many contested ``fragments`` for one task."""
    least = max(_CROWDED, _CROWDED_SHARE * contested.count())
    return contested.groupBy("anchor").agg(F.count("*").alias("fragments")).where(F.col("fragments") > least)


def _sort_contested(contested: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows among fragments that share an anchor but differ.

    ``docs`` has ``__row`` and ``text``; all its columns pass through the join, so
    that Spark can shuffle the texts once for this join and the caller's.
    """

    def divided(earliest: dict[bytes, tuple[int, int]], later: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        """Each window's earliest place with its text, then runs of the later places without one."""
        rows = [(xxhash.xxh64_intdigest(window) - 2**63, *place, 1, window) for window, place in earliest.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if later:
            runs = _in_runs(*np.array(later, np.int64).T)
            count = len(runs["doc"])
            yield pa.RecordBatch.from_arrays([pa.nulls(count, pa.int64()), *map(pa.array, runs.values()), pa.nulls(count, pa.binary())], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest, later = {}, []
        for batch in slices(batches):
            rows = []
            for doc, text, parts in zip(*(batch[c].to_pylist() for c in ("__row", "text", "parts"))):
                text = text.encode() if isinstance(text, str) else text or b""
                for part in parts:
                    start, windows = part["start"], part["windows"]
                    if not part["crowded"]:
                        rows.append((part["anchor"], doc, start, windows, text[start : start + windows + length - 1]))
                        continue
                    for at in range(start, start + windows):
                        window, place = text[at : at + length], (doc, at)
                        known = earliest.setdefault(window, place)
                        if place != known:
                            earliest[window] = min(place, known)
                            later.append(max(place, known))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            if len(earliest) + len(later) > _COMPARED:
                yield from divided(earliest, later)
                earliest, later = {}, []
        if earliest:
            yield from divided(earliest, later)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled = []

        def open_() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                settled.append(batch.filter(pc.is_null(batch["anchor"])).select(["doc", "start", "windows"]))
                yield batch.filter(pc.is_valid(batch["anchor"]))

        yield pa.RecordBatch.from_pydict(_in_runs(*repeated_windows(open_(), length)))
        yield from settled

    names, kinds = ["anchor", "doc", "start", "windows", "text"], [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    marked = contested.join(_crowded_anchors(contested), "anchor", "left").withColumn("crowded", F.col("fragments").isNotNull())
    by_doc = marked.groupBy(F.col("doc").alias("__row")).agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("parts"))
    texts = docs.join(by_doc, "__row").mapInArrow(cut, "anchor long, doc long, start long, windows int, text binary")
    dealt = texts.repartition(F.coalesce("anchor", F.xxhash64("doc", "start"))).sortWithinPartitions("doc", "start")
    return dealt.mapInArrow(run, "doc long, start long, windows int")


def _cut(text: bytes, starts: Iterable[int], windows: Iterable[int], length: int) -> tuple[bytes, list[list[int]]]:
    """What is left of a text without its repeated windows, and the runs ``start, stop`` that went."""
    runs: list[list[int]] = []
    for start, count in sorted(zip(starts, windows)):
        stop = min(start + count - 1 + length, len(text))
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        elif start < stop:
            runs.append([start, stop])
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), runs


def _with_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with the ``starts`` and numbers of ``windows`` of each row's repeated windows, or nulls."""
    docs = with_row_key(docs, "__row", nulls_first=True)
    # Never null, so that no join adds a filter and both shuffle the same texts.
    docs = docs.withColumn("__row", F.coalesce("__row", F.lit(0).cast("long")))
    keyed = docs.select(F.col("__row").alias("doc"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    settled = stored(_settle_fragments(_find_fragments(keyed, length), _common_anchors(keyed, length)), "text-fragments")
    repeats = settled.where("anchor is null").drop("anchor").union(_sort_contested(settled.where("anchor is not null"), docs, length))
    by_doc = repeats.groupBy(F.col("doc").alias("__row")).agg(F.collect_list(F.struct("start", "windows")).alias("__repeats"))
    return docs.join(by_doc, "__row", "left").drop("__row")


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's text without what already stands earlier, and what was removed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier
    means a smaller ``doc_id``, or the same document further up; strings are
    compared as they stand in the input. Returns ``doc_id``, ``text`` (binary:
    a cut may fall inside a character), ``n_bytes`` of the input and ``removed``,
    the runs ``start, length`` in bytes.

    Null texts count as empty and a null ``doc_id`` as the smallest. Different
    texts with the same ``doc_id``, or none, are told apart and stand in a fixed
    order; rows that agree in both stand at the same place and are no repeats of
    one another. No rows give no rows.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or b"" for text in batch["text"].to_pylist()]
            found = zip(texts, batch["starts"].to_pylist(), batch["windows"].to_pylist())
            kept, runs = zip(*(_cut(text, starts or (), windows or (), length) for text, starts, windows in found))
            removed = [[{"start": a, "length": b - a} for a, b in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(map(len, texts), pa.int64()), pa.array(removed, runs_type)],
                ["doc_id", "text", "n_bytes", "removed"],
            )

    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return (
        _with_repeats(texts, length)
        .select("doc_id", "text", F.col("__repeats.start").alias("starts"), F.col("__repeats.windows").alias("windows"))
        .mapInArrow(apply, "doc_id long, text binary, n_bytes long, removed array<struct<start: long, length: long>>")
    )


def shorten_documents(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with all columns, their ``text`` without what already stands earlier.

    A character that a cut falls into goes as a whole. Texts without repeats,
    null ones too, stay as they are.
    """

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.Series:
        rows = zip(texts, starts, windows)
        return pd.Series([text if runs is None else _cut(text.encode(), runs, counts, length)[0].decode(errors="ignore") for text, runs, counts in rows])

    text = shortened(F.col("text").cast("string"), F.col("__repeats.start"), F.col("__repeats.windows"))
    return _with_repeats(docs, length).withColumn("text", text).select(*docs.columns)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes seen earlier are gone."""
    cleaned = remove_repeated_text(spark.read.parquet(table_path(folder, "documents")))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
