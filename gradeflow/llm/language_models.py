"""Language identification by character models of whole texts' words.

For each language an interpolated Kneser-Ney model gives every character's
probability after the up to four before it in its word. A text's language is
the one whose model needs the fewest nats per character. How much a text of
that language may need is measured on labelled texts the models did not learn
from; texts that need far more are rejected.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.storage import slices
from gradeflow.session import table_path

ORDER = 5
DISCOUNT = 0.75
#: About so many labelled texts of each language are learnt from.
SAMPLE = 600
#: What texts usually need is measured on beginnings of about so many characters.
LENGTHS = 2 ** np.arange(3, 13)
#: A text is rejected when it needs this many times as much above the mean as all but one in a hundred measured ones.
TOLERANCE = 1.5
#: Characters that any model expects beside those it has seen.
_ALPHABET = 5000
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED_WORDS = 500_000
UNKNOWN = "und"


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` characters; 0 characters give one value everywhere."""
    hashed = np.full(len(codes), length, np.uint64)
    for back in range(length):
        moved = np.concatenate([np.zeros(back, np.uint64), codes])[: len(codes)]
        hashed = (hashed ^ moved) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return hashed


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, each between two spaces, and each place's distance from its word's start."""
    sizes = np.array([len(word) + 2 for word in words], np.int64)
    codes = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    return codes, np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class CharacterModel:
    """One language's model: per length sorted hashes of runs and of contexts, with log values."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def learn(cls, words: Counter) -> CharacterModel:
        """Kneser-Ney estimates: the longest runs by count, shorter ones by how many characters precede them."""
        counts: list[Counter] = [Counter() for _ in range(ORDER + 1)]
        for word, times in words.items():
            text = f" {word} "
            for end in range(1, len(text)):
                for length in range(1, min(ORDER, end + 1) + 1):
                    counts[length][text[end + 1 - length : end + 1]] += times
        used: list[Counter] = [Counter() for _ in range(ORDER + 1)]
        for length in range(1, ORDER + 1):
            for run, times in counts[length].items():
                if length == ORDER or (length > 1 and run[0] == " "):
                    used[length][run] += times
                if length > 1:
                    used[length - 1][run[1:]] += 1
        chances: dict[str, float] = defaultdict(lambda: 1 / _ALPHABET)
        runs, contexts = [], []
        for length in range(1, ORDER + 1):
            seen = {run: times for run, times in used[length].items() if times > 0}
            totals, kinds = Counter(), Counter()
            for run, times in seen.items():
                totals[run[:-1]] += times
                kinds[run[:-1]] += 1
            rest = {context: DISCOUNT * kinds[context] / totals[context] for context in totals}
            new = {}
            for run, times in seen.items():
                lower = chances[run[1:]] if length > 1 else 1 / _ALPHABET
                new[run] = (times - DISCOUNT) / totals[run[:-1]] + rest[run[:-1]] * lower
            chances = defaultdict(lambda: 1 / _ALPHABET, new)
            runs.append(cls._table(new, length))
            contexts.append(cls._table(rest, length - 1))
        return cls(runs, contexts)

    @staticmethod
    def _table(values: dict[str, float], length: int) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        hashed = _hashes(codes, length)[length - 1 :: length] if length else np.array([0], np.uint64)
        order = np.argsort(hashed)
        return hashed[order], np.log(np.array(list(values.values())))[order].astype(np.float32)

    def cost(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Nats that each character needs after those before it in its word."""
        result = np.zeros(len(codes))
        open_ = places > 0
        for length in range(ORDER, 0, -1):
            at = np.flatnonzero(open_ & (places + 1 >= length))
            hashes, logs = self.runs[length - 1]
            wanted = _hashes(codes, length)[at]
            found = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            hit = hashes[found] == wanted
            result[at[hit]] -= logs[found[hit]]
            open_[at[hit]] = False
            missed = at[~hit]
            hashes, logs = self.contexts[length - 1]
            wanted = _hashes(codes, length - 1)[missed - 1] if length > 1 else np.zeros(len(missed), np.uint64)
            found = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            known = hashes[found] == wanted
            result[missed[known]] -= logs[found[known]]
        result[open_] += np.log(_ALPHABET)
        return result


class LanguageScorer:
    """Cross-entropies of texts under all languages' models; words are scored once and remembered."""

    def __init__(self, models: list[CharacterModel]):
        self.models = models
        self._rows: dict[str, int] = {}
        self._costs = np.zeros((0, len(models) + 1), np.float32)

    def costs(self, texts: list[str]) -> np.ndarray:
        """Per text the nats per character for each language, then its characters; NaN without letters."""
        split = [_LETTERS.findall(text.lower()) for text in texts]
        if len(self._rows) > _REMEMBERED_WORDS:
            self._rows, self._costs = {}, self._costs[:0]
        new = list(set().union(*split).difference(self._rows))
        if new:
            codes, places = _joined(new)
            starts = np.flatnonzero(places == 0)
            columns = [np.add.reduceat(model.cost(codes, places), starts) for model in self.models]
            table = np.column_stack([*columns, [len(word) + 1 for word in new]]).astype(np.float32)
            self._rows.update(zip(new, range(len(self._costs), len(self._costs) + len(new))))
            self._costs = np.concatenate([self._costs, table])
        result = np.full((len(texts), len(self.models) + 1), np.nan)
        for row, words in enumerate(split):
            if any(map(str.isalpha, "".join(words))):
                total = self._costs[list(map(self._rows.__getitem__, words))].sum(axis=0, dtype=np.float64)
                result[row] = total / total[-1]
                result[row, -1] = total[-1]
        return result


@dataclass
class LanguageModels:
    """The learnt languages in order, their models, and what their own texts need per character.

    ``most`` holds for each language the need that texts of each of ``LENGTHS`` may have.
    """

    languages: list[str]
    models: list[CharacterModel]
    most: np.ndarray


def _most_needed(model: CharacterModel, texts: list[str]) -> np.ndarray:
    """How many nats per character a text of each of ``LENGTHS`` may need, measured on ``texts``.

    Short texts vary more than long ones, so each length has its own bound. One
    that few texts reach has the bound of the length before.
    """
    scorer, most = LanguageScorer([model]), np.zeros(len(LENGTHS))
    for row, length in enumerate(LENGTHS):
        needs = scorer.costs([text[:length] for text in texts if 2 * len(text) >= length])[:, 0]
        needs = needs[~np.isnan(needs)]
        if row and len(needs) < min(len(texts), 20):
            most[row] = most[row - 1]
        elif len(needs):
            mean = needs.mean()
            most[row] = mean + TOLERANCE * (np.quantile(needs, 0.99) - mean)
    return most


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModels:
    """Character models of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``sample`` texts of each language, chosen by a hash of their ``doc_id``
    and whole, bound what a task learns from and what reaches the driver. Half of
    them make the model, the other half measure what its texts usually need.
    Rows with a null text or label are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("doc_id", "lang").alias("draw"))
    sizes = {row["lang"]: row["texts"] for row in rows.groupBy("lang").agg(F.count("*").alias("texts")).collect()}
    if not sizes:
        return LanguageModels([], [], np.empty((0, len(LENGTHS))))
    share = F.coalesce(*(F.when(F.col("lang") == lang, min(sample / texts, 1.0)) for lang, texts in sizes.items()))
    chosen = rows.where((F.col("draw").cast("double") / 2.0**64 + 0.5) <= share)

    def learn(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["draw", "text"])
        own = [_LETTERS.findall(text.lower()) for text in texts["text"]]
        model = CharacterModel.learn(Counter(word for words in own[::2] for word in words))
        most = _most_needed(model, list(texts["text"][1::2] if len(texts) > 1 else texts["text"]))
        tables = [part.tobytes() for pair in (*model.runs, *model.contexts) for part in pair]
        return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "tables": [tables], "most": [most]})

    found = chosen.groupBy("lang").applyInPandas(learn, "lang string, tables array<binary>, most array<double>").toPandas()
    found = found.sort_values("lang")
    models = []
    for tables in found["tables"]:
        pairs = [(np.frombuffer(h, np.uint64), np.frombuffer(v, np.float32)) for h, v in zip(tables[::2], tables[1::2])]
        models.append(CharacterModel(pairs[:ORDER], pairs[ORDER:]))
    return LanguageModels(list(found["lang"]), models, np.array([*found["most"]]).reshape(-1, len(LENGTHS)))


def _judge(costs: np.ndarray, models: LanguageModels) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and rejection of texts by their cross-entropies."""
    languages = models.languages
    empty = np.isnan(costs[:, 0]) if languages else np.ones(len(costs), bool)
    names, scores, rejected = [UNKNOWN] * len(costs), np.zeros(len(costs)), np.ones(len(costs), bool)
    rows = np.flatnonzero(~empty)
    if len(rows):
        needs, root = costs[rows, :-1], np.sqrt(costs[rows, -1])
        best = needs.argmin(axis=1)
        least = needs[np.arange(len(rows)), best]
        scores[rows] = 1 / np.exp(-(needs - least[:, None]) * root[:, None]).sum(axis=1)
        for language, most in enumerate(models.most):
            own = best == language
            rejected[rows[own]] = least[own] > np.interp(np.log(root[own] ** 2), np.log(LENGTHS), most) + 1 / root[own]
        for row, language in zip(rows, best):
            names[row] = languages[language]
    return names, scores, rejected


def _scoring(docs: DataFrame, models: LanguageModels):
    """``models`` sent once to each executor, as a function from texts to their judgement."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    scorers: list[LanguageScorer] = []

    def judge(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        if not scorers:
            scorers.append(LanguageScorer(shared.value.models))
        return _judge(scorers[0].costs([text or "" for text in texts]), shared.value)

    return judge


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Each text's most likely language, how clearly it wins, and whether it is rejected.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id, lang_pred, score, rejected``. A text that is
    null or has no letter is ``und`` with score 0 and rejected, as is every text
    when no language was learnt. No rows give no rows.
    """
    judge = _scoring(docs, models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores, rejected = judge(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is not rejected."""
    judge = _scoring(docs, models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(~judge(batch["text"].to_pylist())[2]))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled ones; the others are held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = learn_languages(docs.where(~held_out))
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
