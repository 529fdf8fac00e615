"""Token ids of whole texts with a file of the tokenizers library."""

from __future__ import annotations

import codecs
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from gradeflow.llm.text_scan import hash_words, overlapping_words

#: Environment variable naming the folder of tokenizer files on every machine.
TOKENIZER_DIR = "TOKENIZER_DIR"
_REMEMBERED_WORDS = 500_000
_ID = np.dtype("<u4")
#: Words, in leading letters and the rest, whose ids tell whether a tokenizer can take words in these two parts.
_SAMPLES = [("Ab", "."), ("Été", "'s"), ("naïve", "%%%"), ("x", "-1")]
#: How byte-level tokenizers write each byte: as its Latin-1 character if that is visible, else as the next from 256 on.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_CODED_BYTES = "".join(chr(256 + _HIDDEN_BYTES.index(byte) if byte in _HIDDEN_BYTES else byte) for byte in range(256))
#: Gives the second hash by which equal words are checked.
_CHECK_MIX = np.uint64(0xD6E8FEB86659FD93)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


class _SameHash(Exception):
    """Two different words share a hash."""


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all ranges, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(firsts - before, sizes)


def _distinct(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's number among the distinct ones, then where one of each stands, and its hash and check."""
    eights = overlapping_words(data)
    numbers, keys = pd.factorize(hash_words(data, eights, starts, lengths))
    checks = hash_words(data, eights, starts, lengths, _CHECK_MIX)
    one = np.empty(len(keys), np.int64)
    one[numbers] = np.arange(len(numbers))
    if not np.array_equal(checks[one][numbers], checks):
        raise _SameHash
    return numbers, one, keys, checks[one]


def _letters_first(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's leading letters end, and the text with these letters small where that keeps its length.

    Only Latin letters count that stay one letter in lower case. What follows them
    must be ASCII, which never joins the letter before it; other words have no
    leading letters. A white space or line break follows each word.
    """
    small = data.copy()
    small[(data >= ord("A")) & (data <= ord("Z"))] += 32
    letters = (small >= ord("a")) & (small <= ord("z"))
    # The two-byte code points from À to ʿ.
    leads = np.flatnonzero((data >= 0xC3) & (data <= 0xCA))
    points = (data[leads].astype(np.int64) & 0x1F) << 6 | data[leads + 1] & 0x3F
    latin = (points <= ord("ʯ")) & ~np.isin(points, [ord(c) for c in "×÷İ"])
    letters[leads] = letters[leads + 1] = latin
    small[leads[latin & (points <= ord("Þ"))] + 1] += 32
    others = np.flatnonzero(~letters)
    middles = others[np.searchsorted(others, starts)]
    foreign = np.append(np.flatnonzero(data >= 0x80), len(data))
    return np.where(foreign[np.searchsorted(foreign, middles)] < ends, starts, middles), small


class _WordMemory:
    """The ids of the words met last, found by hash; ``encode`` gives those of new words.

    Everything is held in a few arrays, as most words of a large corpus are rare
    and an object for each would take many times the memory of its ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        # Sorted, with the largest possible key and an empty row at the end, so that every search ends at a row.
        self._keys = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, [("check", np.uint64), ("first", np.int64), ("size", np.int32), ("used", np.int32)])
        self._ids = np.empty(0, _ID)
        self._calls = 0

    def _forget(self) -> None:
        """Drop the half of the words that was not met for longest."""
        kept = self._rows["used"] > np.median(self._rows["used"])
        kept[-1] = True
        self._keys, self._rows = self._keys[kept], self._rows[kept]
        self._ids = self._ids[_ranges(self._rows["first"], self._rows["size"])]
        self._rows["first"] = np.cumsum(self._rows["size"]) - self._rows["size"]

    def _learn(self, words: list[str], keys: np.ndarray, checks: np.ndarray, places: np.ndarray) -> None:
        """Take in new words, whose sorted ``keys`` belong before the rows at ``places``."""
        found = self._encode(words)
        rows = np.zeros(len(words), self._rows.dtype)
        rows["check"], rows["size"] = checks, np.fromiter(map(len, found), np.int32, len(found))
        rows["first"] = len(self._ids) + np.cumsum(rows["size"]) - rows["size"]
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), _ID, rows["size"].sum())])
        self._keys, self._rows = np.insert(self._keys, places, keys), np.insert(self._rows, places, rows)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The memory's ids, and where those of each word start in them and how many they are."""
        if len(self._keys) > _REMEMBERED_WORDS:
            self._forget()
        self._calls += 1
        firsts, sizes = np.zeros((2, len(starts)), np.int64)
        filled = np.flatnonzero(ends > starts)
        starts, lengths = starts[filled], (ends - starts)[filled]
        numbers, one, keys, checks = _distinct(data, starts, lengths)
        # Searches in the order of the keys stay close to one another in memory.
        order = np.argsort(keys)
        one, keys, checks = one[order], keys[order], checks[order]
        places = np.searchsorted(self._keys, keys)
        new = self._keys[places] != keys
        if new.any():
            # The byte after a word may belong to another; a line break takes its place.
            text = data[_ranges(starts[one[new]], lengths[one[new]] + 1)]
            text[np.cumsum(lengths[one[new]] + 1) - 1] = ord("\n")
            self._learn(text.tobytes().decode().split("\n")[:-1], keys[new], checks[new], places[new])
            places += np.cumsum(new) - new
        rows = self._rows[places]
        if not np.array_equal(rows["check"], checks):
            raise _SameHash
        self._rows["used"][places] = self._calls
        row_of = np.empty(len(order), np.int64)
        row_of[order] = np.arange(len(order))
        firsts[filled], sizes[filled] = rows["first"][row_of[numbers]], rows["size"][row_of[numbers]]
        return self._ids, firsts, sizes


class TextEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    The tokenizer must drop white space between words, so that a text's ids are
    its words' ids one after another. Each word is then encoded once and
    remembered by its hash, with a second hash as a check: texts with words that
    fail it are encoded whole. A tokenizer that lower-cases, parts letters from what
    follows them and codes bytes gets each word in two parts: fewer are new, and
    letters go straight to the model.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._end = np.array([end_id], _ID).tobytes()
        runs, others = zip(*_SAMPLES)
        in_parts = [run + other for run, other in zip(self._encode_letters(runs), self._encode(others))]
        self._in_parts = self._encode(["".join(parts) for parts in _SAMPLES]) == in_parts
        self._letters, self._others = _WordMemory(self._encode_letters), _WordMemory(self._encode)

    def _encode(self, words: list[str]) -> list[list[int]]:
        encoded = []
        for start in range(0, len(words), 10_000):
            found = self._tokenizer.encode_batch_fast(words[start : start + 10_000], add_special_tokens=False)
            encoded += [e.ids for e in found]
        return encoded

    def _encode_letters(self, runs: list[str]) -> list[list[int]]:
        """The ids of runs of letters, which need no rewriting but lower case, and no splitting."""
        coded = codecs.charmap_decode(" ".join(runs).lower().encode(), "strict", _CODED_BYTES)[0].split(_CODED_BYTES[ord(" ")])
        tokenize = self._model.tokenize
        return [[token.id for token in tokenize(run)] for run in coded]

    def _encode_by_words(self, texts: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(part for text in texts for part in (text, b"\n")), np.uint8)
        inside = np.concatenate([[False], (data != ord(" ")) & (data != ord("\n"))])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        numbers, one, _, _ = _distinct(data, starts, ends - starts)
        lows, highs = starts[one], ends[one]
        middles, small = _letters_first(data, lows, highs) if self._in_parts else (lows, data)
        letters, *letter_places = self._letters.look_up(small, lows, middles)
        others, *other_places = self._others.look_up(data, middles, highs)
        other_places[0] += len(letters)
        firsts, sizes = (np.column_stack(both)[numbers] for both in zip(letter_places, other_places))
        ids = np.concatenate([letters, others])[_ranges(firsts.ravel(), sizes.ravel())].tobytes()
        before = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
        borders = np.cumsum([len(text) + 1 for text in texts])
        cuts = [0, *(before[np.searchsorted(starts, borders)] * _ID.itemsize).tolist()]
        return [ids[low:high] + self._end for low, high in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null counts as empty), each ended by the end id."""
        texts = [text or "" for text in texts]
        try:
            return self._encode_by_words([text.encode() for text in texts])
        except _SameHash:
            return [np.array(ids, _ID).tobytes() + self._end for ids in self._encode(texts)]


@lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """This worker's encoder; it lives as long as the worker."""
    return TextEncoder(path, end_id)
