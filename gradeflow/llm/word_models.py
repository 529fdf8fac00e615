"""Word language models of whole corpora: text probabilities from an n-gram trie.

The trie has a level of words, one of word pairs and one of three words in a
row, each cut into files by ranges of its entries, written by Spark tasks to
shared storage and memory-mapped by the tasks that score. Words are sorted
hashes and known by their place. An entry of a further level is a word after a
context, which is an entry of the level before. The entries of a context stand
together, sorted by word, and a monotone sequence of pointers tells where each
context's entries start. Entries hold their smoothed probability and contexts
the weight of the shorter context, both as short codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.elias_fano import EliasFano, elias_fano, map_arrays, write_arrays
from gradeflow.llm.storage import slices
from gradeflow.llm.text_scan import IN_WORD, hash_words, overlapping_words, transduced
from gradeflow.session import run_dir, table_path

#: The token that ends every text, and stands before its first word.
END = 0
DISCOUNT = 0.75
#: Tokens whose entries are counted or looked up together.
_BATCH_TOKENS = 1 << 20
#: A level's files are cut by a sample of about so many tokens, and each is for about so many.
_SAMPLED_TOKENS = 1 << 19
_FILE_TOKENS = 1 << 21
#: Probabilities are stored as one-byte codes for so many common values and as many at even ratios.
_CODED_CHANCES = 128
#: Contexts asked for so many words are searched by themselves.
_MANY_WORDS = 32
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def token_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, A-Z lower-cased, each text followed by ``END``; and the texts' first places."""
    data = _LOWER[np.frombuffer(b"".join(part for text in texts for part in (text or b"", b"\n")), np.uint8)]
    borders = np.cumsum([len(text or b"") + 1 for text in texts]) - 1
    inside = np.concatenate([[False], (transduced(data) & IN_WORD).astype(bool)])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    places = np.searchsorted(starts, borders) + np.arange(len(texts))
    hashes = np.full(len(starts) + len(texts), END, np.uint64)
    words = np.ones(len(hashes), bool)
    words[places] = False
    hashes[words] = hash_words(data, overlapping_words(data), starts, ends - starts)
    return hashes, np.concatenate([[0], places[:-1] + 1])


def _texts_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``_BATCH_TOKENS`` words or a few very long texts."""
    parts, size = [], 0
    for batch in slices(batches, 200):
        parts.append(batch)
        size += batch["text"].nbytes
        if size >= 6 * _BATCH_TOKENS:
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()
            parts, size = [], 0
    if parts:
        yield from pa.Table.from_batches(parts).combine_chunks().to_batches()


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of small whole numbers in ascending order, and the place of each given pair among them."""
    if not len(first):
        return first, second, first
    bits = [int(column.max()).bit_length() for column in (second, np.array([len(first)]))]
    if int(first.max()).bit_length() + sum(bits) <= 63:
        # Sorting whole numbers is many times faster than finding the order of others.
        packed = (first << bits[0] | second) << bits[1] | np.arange(len(first))
        packed.sort()
        order = packed & ((1 << bits[1]) - 1)
    else:
        order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return first[new], second[new], place


@dataclass(frozen=True)
class Successors:
    """Where a level of successors lies.

    ``files`` holds each file's path, first context and word, and the place of
    its first entry. A context's entries may lie in several files; ``weights``
    has the whole weights of those with which a file starts.
    """

    files: tuple[tuple[str, int, int, int], ...]
    weights: tuple[tuple[int, float], ...]


@dataclass(frozen=True)
class ModelFiles:
    """Where a model lies: per word file its path, first entry and that one's place; and the corpus' totals."""

    words: tuple[tuple[str, int, int], ...]
    pairs: Successors
    triples: Successors
    tokens: int
    distinct: int


def _coded(times: np.ndarray) -> dict[str, np.ndarray]:
    """Counts as codes, as short as their different values allow."""
    values, codes = np.unique(times, return_inverse=True)
    return {"codes": codes.astype(np.min_scalar_type(len(values))), "values": values}


def _quantised(name: str, chances: np.ndarray) -> dict[str, np.ndarray]:
    """One-byte codes for probabilities above 0, and the codes' values.

    Half of the values are those met most, which covers the many entries seen
    once or twice exactly. The others are spread evenly over the logarithm, so no
    probability is off by more than the 254th part of the whole range.
    """
    logs = np.log(chances)
    ordered = np.sort(logs)
    common = ordered[np.linspace(0, len(ordered) - 1, _CODED_CHANCES).astype(np.int64)]
    values = np.unique(np.concatenate([common, np.linspace(ordered[0], ordered[-1], _CODED_CHANCES)]))
    codes = np.searchsorted((values[1:] + values[:-1]) / 2, logs)
    return {name: codes.astype(np.uint8), f"{name}_values": np.exp(values)}


class _Level:
    """Entries known by their place among all of their level; files are mapped when first needed."""

    def __init__(self, paths: list[str], offsets: list[int]):
        self._paths, self._offset = paths, np.array(offsets, np.int64)
        self._parts: dict[int, dict[str, np.ndarray]] = {}
        self._sequences: dict[int, EliasFano] = {}

    def _part(self, number: int) -> tuple[dict[str, np.ndarray], EliasFano]:
        if number not in self._parts:
            self._parts[number] = map_arrays(self._paths[number])
            self._sequences[number] = EliasFano(self._parts[number])
        return self._parts[number], self._sequences[number]

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """How often each of the ascending entries occurs in the corpus, 0 for number -1."""
        result = np.zeros(len(numbers), np.int64)
        cuts = [*np.searchsorted(numbers, self._offset), len(numbers)]
        for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low < high:
                arrays, _ = self._part(part)
                result[low:high] = arrays["values"][arrays["codes"][numbers[low:high] - self._offset[part]]]
        return result


class WordLevel(_Level):
    """All words; a word's number is its place."""

    def __init__(self, files: tuple[tuple[str, int, int], ...]):
        super().__init__([path for path, _, _ in files], [offset for _, _, offset in files])
        self._first = np.array([first for _, first, _ in files], np.uint64)

    def numbered(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different words' numbers in ascending order, -1 for unknown ones, and each hash's place among them."""
        codes, found = pd.factorize(hashes)
        keys = np.sort(found)
        cuts = [0, *np.searchsorted(keys, self._first[1:]), len(keys)]
        numbers = np.full(len(keys), -1, np.int64)
        for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low < high and self._paths:
                places = self._part(part)[1].find(keys[low:high])
                numbers[low:high] = np.where(places < 0, -1, places + self._offset[part])
        # Unknown words come first, as one.
        known = numbers >= 0
        place = np.where(known, np.cumsum(known), 0)
        return np.concatenate([[-1], numbers[known]]), place[np.searchsorted(keys, found)][codes]


def _pieces(context: np.ndarray, word: np.ndarray, edges: np.ndarray) -> list[tuple[int, int, int]]:
    """The ascending entries ``context, word`` cut at the ascending ``edges``: each piece that is not empty,
    by the number of edges before it, its start and its end."""
    low, high = np.searchsorted(context, edges[:, 0]), np.searchsorted(context, edges[:, 0], side="right")
    for edge in np.flatnonzero(low < high):
        low[edge] += np.searchsorted(word[low[edge] : high[edge]], edges[edge, 1])
    cuts = np.concatenate([[0], low, [len(context)]])
    return [(int(piece), int(cuts[piece]), int(cuts[piece + 1])) for piece in np.flatnonzero(np.diff(cuts))]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _search(words: np.ndarray, first: np.ndarray, last: np.ndarray, runs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted word among the ascending ``words`` from its run's ``first`` to ``last``, or -1."""
    sizes = np.diff(np.append(runs, len(wanted)))
    low, high = np.repeat(first, sizes), np.repeat(last, sizes)
    end, wanted = high.copy(), wanted.astype(words.dtype)
    for run in np.flatnonzero(sizes >= _MANY_WORDS):
        asked = slice(runs[run], runs[run] + sizes[run])
        low[asked] = high[asked] = first[run] + np.searchsorted(words[first[run] : last[run]], wanted[asked])
    open_ = np.flatnonzero(low < high)
    bottom, top, sought = low[open_], high[open_], wanted[open_]
    while len(open_):
        middle = (bottom + top) >> 1
        below = words[middle] < sought
        bottom, top = np.where(below, middle + 1, bottom), np.where(below, top, middle)
        going = bottom < top
        low[open_[~going]] = bottom[~going]
        open_, bottom, top, sought = open_[going], bottom[going], top[going], sought[going]
    inside = np.flatnonzero(low < end)
    held = inside[words[low[inside]] == wanted[inside]]
    result = np.full(len(wanted), -1, np.int64)
    result[held] = low[held]
    return result


class SuccessorLevel(_Level):
    """Words after contexts, which are entries of the level before."""

    def __init__(self, level: Successors):
        super().__init__([path for path, _, _, _ in level.files], [offset for _, _, _, offset in level.files])
        self._first = np.array([(context, word) for _, context, word, _ in level.files], np.int64).reshape(-1, 2)
        self._split = np.array([context for context, _ in level.weights], np.int64)
        self._split_weights = np.array([weight for _, weight in level.weights])

    def look_up(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and probability of each of the ascending entries ``context, word``, and the weight of the
        shorter context.

        Unknown entries have number -1 and no probability, unknown contexts weight 1.
        """
        numbers, chances, weights = np.full(len(context), -1, np.int64), np.zeros(len(context)), np.ones(len(context))
        known = np.searchsorted(context, 0)
        for part, low, high in _pieces(context[known:], word[known:], self._first[1:]) if self._paths else []:
            low, high = known + low, known + high
            arrays, pointers = self._part(part)
            runs = _runs(context[low:high])
            ahead = context[low:high][runs] - self._first[part, 0]
            held = (ahead >= 0) & (ahead < len(arrays["weights"]))
            ahead = np.where(held, ahead, 0)
            first, last = pointers.at(ahead).astype(np.int64), pointers.at(ahead + 1).astype(np.int64)
            place = _search(arrays["words"], first, np.where(held, last, first), runs, word[low:high])
            found = np.flatnonzero(place >= 0)
            numbers[low + found] = place[found] + self._offset[part]
            chances[low + found] = arrays["chances_values"][arrays["chances"][place[found]]]
            weight = np.where(held, arrays["weights_values"][arrays["weights"][ahead]], 1.0)
            weights[low:high] = np.repeat(weight, np.diff(np.append(runs, high - low)))
        low, high = np.searchsorted(context, self._split), np.searchsorted(context, self._split, side="right")
        for split in np.flatnonzero(low < high):
            weights[low[split] : high[split]] = self._split_weights[split]
        return numbers, chances, weights


@lru_cache(maxsize=1)
def _word_level(files: tuple[tuple[str, int, int], ...]) -> WordLevel:
    return WordLevel(files)


@lru_cache(maxsize=2)
def _successor_level(level: Successors) -> SuccessorLevel:
    return SuccessorLevel(level)


def _write_words(texts: DataFrame, folder: str) -> tuple[tuple[tuple[str, int, int], ...], int, int]:
    """Write the level of words; returns its files and the numbers of tokens and of different ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts_together(batches):
            words, times = np.unique(token_hashes(batch["text"].to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((words ^ np.uint64(1 << 63)).view(np.int64)), pa.array(times)], ["word", "times"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if sum(part.num_rows for part in parts):
            table = pa.Table.from_batches(parts)
            keys, times = table["word"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63), table["times"].to_numpy()
            path = write_arrays(folder, {**elias_fano(keys), **_coded(times)})
            yield pa.RecordBatch.from_pylist([{"path": path, "first": table["word"][0].as_py(), "words": len(keys), "tokens": int(times.sum())}])

    summed = texts.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    files = summed.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(write, "path string, first long, words long, tokens long")
    found, offset, tokens = [], 0, 0
    for row in sorted(files.collect(), key=lambda row: row["first"]):
        found.append((row["path"], row["first"] + 2**63, offset))
        offset, tokens = offset + row["words"], tokens + row["tokens"]
    return tuple(found), tokens, offset


def _packed(context: np.ndarray, word: np.ndarray, times: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending entries as bytes: steps of contexts and words and counts less one, like bytes together,
    so that a shuffle's compression makes them small."""
    steps = np.diff(context, prepend=0)
    words = np.where(steps == 0, np.diff(word, prepend=0), word)
    columns = np.stack([steps, words, times - 1]).astype("<i8")
    return np.ascontiguousarray(columns.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)).tobytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(3, 8, -1)
    steps, words, times = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[..., 0]
    runs = np.flatnonzero(steps)
    sums = np.cumsum(words)
    before = np.concatenate([[0], sums])[runs]
    if not len(runs) or runs[0]:
        runs, before = np.concatenate([[0], runs]), np.concatenate([[0], before])
    return np.cumsum(steps), sums - np.repeat(before, np.diff(np.append(runs, len(sums)))), times + 1


def _write_successors(
    texts: DataFrame,
    count: Callable[[list[bytes | None]], tuple[np.ndarray, np.ndarray, np.ndarray]],
    contexts: Callable[[], _Level],
    folder: str,
    tokens: int,
    distinct: int,
    further: bool,
) -> Successors:
    """Write the level of the entries ``context, word`` that ``count`` finds in texts, with counts if a ``further``
    level is to come.

    Each task takes a range of entries, so a common context's successors may lie
    in several files. The ranges come from a sample of the texts. Entries are
    summed where texts are read and shuffled once, as packed bytes.
    """
    number = max(tokens // _FILE_TOKENS, 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts_together(batches):
            context, word, _ = count(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(word)], ["context", "word"])

    edges = np.zeros((0, 2), np.int64)
    if number > 1:
        sample = texts.sample(min(max(_SAMPLED_TOKENS, 50 * number) / tokens, 1.0), seed=1).mapInArrow(draw, "context long, word long")
        drawn = sorted(map(tuple, sample.orderBy(F.xxhash64("context", "word")).limit(50 * number).collect()))
        edges = np.array(sorted({drawn[len(drawn) * i // number] for i in range(1, number) if drawn}), np.int64).reshape(-1, 2)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts_together(batches):
            columns = count(batch["text"].to_pylist())
            pieces = _pieces(*columns[:2], edges)
            entries = [_packed(*(column[low:high] for column in columns)) for _, low, high in pieces]
            parts = [part for part, _, _ in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(entries, pa.binary())], ["part", "entries"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpacked(entries) for batch in batches for entries in batch["entries"].to_pylist()]
        if not parts:
            return
        context, word, times = map(np.concatenate, zip(*parts))
        start = int(context.min())
        context, word, place = distinct_pairs(context - start, word)
        times = np.bincount(place, weights=times).astype(np.int64)
        runs = _runs(context)
        present = context[runs]
        kinds = np.diff(np.append(runs, len(context)))
        total = contexts().counts(present + start)
        pointers = np.searchsorted(context, np.arange(int(context[-1]) + 2))
        weight = DISCOUNT * kinds / total
        weights = np.ones(int(context[-1]) + 1)
        weights[present] = weight
        arrays = {
            "words": word.astype(np.min_scalar_type(distinct)),
            **_quantised("chances", (times - DISCOUNT) / np.repeat(total, kinds)),
            **_quantised("weights", weights),
            **elias_fano(pointers),
            **(_coded(times) if further else {}),
        }
        ends = {int(present[i]) + start: float(weight[i]) for i in (0, -1)}
        path = write_arrays(folder, arrays)
        found = {"path": path, "context": start, "word": int(word[0]), "entries": len(word), "ends": list(ends), "weights": list(ends.values())}
        yield pa.RecordBatch.from_pylist([found])

    dealt = texts.mapInArrow(deal, "part int, entries binary").repartitionById(len(edges) + 1, "part").drop("part")
    written = dealt.mapInArrow(write, "path string, context long, word long, entries long, ends array<long>, weights array<double>")
    files, offset, weights = [], 0, {}
    for row in sorted(written.collect(), key=lambda row: (row["context"], row["word"])):
        files.append((row["path"], row["context"], row["word"], offset))
        offset += row["entries"]
        for context, weight in zip(row["ends"], row["weights"]):
            weights[context] = weights.get(context, 0.0) + weight
    starts = sorted({context for _, context, _, _ in files[1:]})
    return Successors(tuple(files), tuple((context, weights[context]) for context in starts))


def _pairs_of(level: WordLevel, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """All words' numbers in ascending order, each token's place among them, and the different pairs of a token
    and the one before it as such places, with each token's place among these pairs."""
    numbers, place = level.numbered(np.concatenate([np.array([END], np.uint64), hashes]))
    return numbers, place[1:], *distinct_pairs(place[:-1], place[1:])


def learn_word_model(docs: DataFrame) -> ModelFiles:
    """Count all words, word pairs and three words in a row of ``docs`` (column ``text``) and write the trie.

    Spark's driver only learns where the files are. Words are told apart by
    64-bit hashes. Null and empty texts count as an end alone, every row counts,
    repeated ones too, and a text of any length is taken whole. Without rows the
    model knows no word.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    folder = run_dir(docs.sparkSession, "word-model")
    words, tokens, distinct = _write_words(texts, folder)

    def count_pairs(found: list[bytes | None]) -> tuple[np.ndarray, ...]:
        numbers, _, context, word, pair = _pairs_of(_word_level(words), token_hashes(found)[0])
        return numbers[context], numbers[word], np.bincount(pair)

    pairs = _write_successors(texts, count_pairs, lambda: _word_level(words), folder, tokens, distinct, further=True)

    def count_triples(found: list[bytes | None]) -> tuple[np.ndarray, ...]:
        hashes, starts = token_hashes(found)
        numbers, token, context, word, pair = _pairs_of(_word_level(words), hashes)
        contexts = _successor_level(pairs).look_up(numbers[context], numbers[word])[0]
        inside = np.ones(len(token), bool)
        inside[starts] = False
        inside = np.flatnonzero(inside)
        context, word, triple = distinct_pairs(pair[inside - 1], token[inside])
        return contexts[context], numbers[word], np.bincount(triple)

    triples = _write_successors(texts, count_triples, lambda: _successor_level(pairs), folder, tokens, distinct, further=False)
    return ModelFiles(words, pairs, triples, tokens, distinct)


def score_texts(docs: DataFrame, model: ModelFiles) -> DataFrame:
    """Log10 probabilities of whole texts, by single words and by the trie.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id, n_tokens, n_known, base_score, score``. The end
    of a text is a token. ``base_score`` takes each word by itself, with one added
    to all counts; ``score`` takes it after the two words before, as far as the text
    has them. Null and empty texts hold the end alone; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, pairs, triples = _word_level(model.words), _successor_level(model.pairs), _successor_level(model.triples)
        for batch in _texts_together(batches):
            hashes, starts = token_hashes(batch["text"].to_pylist())
            numbers, token, context, word, pair = _pairs_of(level, hashes)
            counts = level.counts(numbers)
            alone = (counts + 1) / (model.tokens + model.distinct + 1)
            number, chance, weight = pairs.look_up(numbers[context], numbers[word])
            after_one = chance + weight * alone[word]
            score = np.log10(after_one)[pair]
            inside = np.ones(len(token), bool)
            inside[starts] = False
            inside = np.flatnonzero(inside)
            # Pairs that the model lacks, number -1, stand for one unknown context before the others.
            held = number >= 0
            rank = np.where(held, np.cumsum(held), 0)
            context, last, triple = distinct_pairs(rank[pair[inside - 1]], pair[inside])
            _, chance, weight = triples.look_up(np.concatenate([[-1], number[held]])[context], numbers[word[last]])
            score[inside] = np.log10(chance + weight * after_one[last])[triple]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(np.append(starts, len(token)))),
                    pa.array(np.add.reduceat((counts > 0)[token].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.log10(alone)[token], starts)),
                    pa.array(np.add.reduceat(score, starts)),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them; the others are held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = learn_word_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
