"""Counts of a text's words, capitals, code points and symbols from one pass over its bytes.

The pass is a two-state transducer on UTF-8: it is inside a word or between
words. Its state after a byte depends on that byte alone, so numpy looks up all
steps of a batch of texts at once. Finished words go into a hash table that
compares bytes before it calls two words equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"
#: Bits that the transducer puts out for a byte; a continued code point started at an earlier byte.
IN_WORD, CAPITAL, CONTINUED, SYMBOL = 1, 2, 4, 8
#: Longer words are hashed one by one.
SHORT_WORD = 64
#: Bytes of text scanned together; a longer text is scanned alone.
BLOCK_BYTES = 1_000_000

_OUTPUT = np.array(
    [
        (byte not in SPACES) * IN_WORD
        | (65 <= byte <= 90) * CAPITAL
        | (byte & 0xC0 == 0x80) * CONTINUED
        | (byte in SYMBOLS) * SYMBOL
        for byte in range(256)
    ],
    np.uint8,
)
#: Masks that keep the first 0 to 8 bytes of a little-endian integer.
_KEEP = np.array([(1 << 8 * kept) - 1 for kept in range(9)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def transduced(data: np.ndarray) -> np.ndarray:
    """What the transducer puts out for each byte."""
    return _OUTPUT[data]


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _eight_bytes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes from each start as one integer, bytes past the length zero."""
    return words[starts] & _KEEP[np.minimum(lengths, 8)]


def overlapping_words(data: np.ndarray) -> np.ndarray:
    """Integers of eight bytes each; entry i reads the bytes from i on, zero past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", buffer=padded, strides=(1,))


def hash_words(data: np.ndarray, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, mix: np.uint64 = _MIX) -> np.ndarray:
    """A 64-bit hash of each word's bytes and length; ``words`` are the data's ``overlapping_words``.

    Each odd ``mix`` gives another hash function.
    """
    hashes = _eight_bytes(words, starts, lengths) * mix + lengths.astype(np.uint64)
    longer = np.flatnonzero((lengths > 8) & (lengths <= SHORT_WORD))
    done = 8
    while len(longer):
        mixed = hashes[longer] ^ (hashes[longer] >> np.uint64(29))
        hashes[longer] = (mixed + _eight_bytes(words, starts[longer] + done, lengths[longer] - done)) * mix
        done += 8
        longer = longer[lengths[longer] > done]
    for i in np.flatnonzero(lengths > SHORT_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]], seed=int(mix))
    return hashes ^ (hashes >> np.uint64(32))


def _same_words(data: np.ndarray, words: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words that start at ``a`` and ``b``, of equal lengths, have the same bytes."""
    same = _eight_bytes(words, a, lengths) == _eight_bytes(words, b, lengths)
    open_, done = np.flatnonzero(same & (lengths > 8) & (lengths <= SHORT_WORD)), 8
    while len(open_):
        rest = lengths[open_] - done
        same[open_] = _eight_bytes(words, a[open_] + done, rest) == _eight_bytes(words, b[open_] + done, rest)
        done += 8
        open_ = open_[same[open_] & (lengths[open_] > done)]
    for i in np.flatnonzero(same & (lengths > SHORT_WORD)):
        same[i] = np.array_equal(data[a[i] : a[i] + lengths[i]], data[b[i] : b[i] + lengths[i]])
    return same


def distinct_words(data: np.ndarray, texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray, count: int) -> np.ndarray:
    """How many different words each of ``count`` texts has.

    ``texts`` numbers the text of each word. All words are put into one open
    hash table at once: a free slot takes one of the words sent to it, words
    equal to their slot's are settled, and the others move on to the next slot.
    """
    words = overlapping_words(data)
    slots = np.full(1 << max(4, int(2 * len(starts)).bit_length()), -1, np.int64)
    last = np.uint64(len(slots) - 1)
    spread = (texts.astype(np.uint64) + np.uint64(1)) * _MIX
    places = ((hash_words(data, words, starts, lengths) + spread) & last).astype(np.int64)
    different = np.zeros(count, np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = places[waiting]
        free = slots[at] < 0
        slots[at[free]] = waiting[free]
        held = slots[at]
        new = held == waiting
        different += np.bincount(texts[waiting[new]], minlength=count)
        alike = (texts[held] == texts[waiting]) & (lengths[held] == lengths[waiting]) & ~new
        close = np.flatnonzero(alike)
        settled = new.copy()
        settled[close] = _same_words(
            data, words, lengths[waiting[close]], starts[held[close]], starts[waiting[close]]
        )
        waiting = waiting[~settled]
        places[waiting] = (places[waiting] + 1) & int(last)
    return different


def scan(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Measures of the texts that lie between neighbouring ``bounds`` of the UTF-8 bytes ``data``."""
    output = transduced(data)
    inside = (output & IN_WORD).astype(bool)
    starting, ending = inside.copy(), inside.copy()
    starting[1:] &= ~inside[:-1]
    ending[:-1] &= ~inside[1:]
    # A word also ends where its text does.
    edges = np.unique(bounds)
    first, last = edges[edges < len(data)], edges[edges > 0] - 1
    starting[first] = inside[first]
    ending[last] = inside[last]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    texts = np.searchsorted(bounds, starts, side="right") - 1
    count = len(bounds) - 1
    return {
        "words": np.bincount(texts, minlength=count),
        "distinct_words": distinct_words(data, texts, starts, ends - starts, count),
        "capitals": _sums(output & CAPITAL, bounds),
        "code_points": np.diff(bounds) - _sums(output & CONTINUED, bounds),
        "symbols": _sums(output & SYMBOL, bounds),
    }


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of non-null texts in blocks of about ``BLOCK_BYTES``, each with its texts' bounds."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    cuts = np.searchsorted(offsets, np.arange(offsets[0], offsets[-1], BLOCK_BYTES)) if len(texts) else []
    edges = np.unique([0, *cuts, len(texts)])
    for first, last in zip(edges[:-1], edges[1:]):
        bounds = offsets[first : last + 1]
        yield data[bounds[0] : bounds[-1]], bounds - bounds[0]
