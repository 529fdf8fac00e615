"""Elias-Fano sequences and files of arrays that are memory-mapped when read.

An ascending sequence is stored as its values' low bytes, one after another,
and their high parts in unary: one set bit per value and one clear bit per
step of the high part. That is close to the least space a sorted set can take,
and any value is found without unpacking the rest.
"""

from __future__ import annotations

import json
import os
import uuid

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles


def _each_byte(value: int) -> np.uint64:
    return np.uint64(int.from_bytes(bytes([value]) * 8, "little"))


#: Place of the n-th set bit of each byte.
_BIT_PLACES = np.array([([bit for bit in range(8) if byte >> bit & 1] + [0] * 8)[:8] for byte in range(256)], np.int64)
_ONES, _TOPS = _each_byte(1), _each_byte(128)
_FIFTHS, _THIRDS, _NIBBLES = _each_byte(0x55), _each_byte(0x33), _each_byte(0x0F)


def set_bit_places(words: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Place of the set bit with this number, counted from 0, in each 64-bit word."""
    one, two, four, eight = (np.uint64(n) for n in (1, 2, 4, 8))
    sums = words - ((words >> one) & _FIFTHS)
    sums = (sums & _THIRDS) + ((sums >> two) & _THIRDS)
    sums = ((sums + (sums >> four)) & _NIBBLES) * _ONES
    # Each byte of sums now counts the bits up to and with that byte.
    number = number.astype(np.uint64)
    byte = np.bitwise_count((number * _ONES | _TOPS) - sums & _TOPS).astype(np.uint64) * eight
    left = number - (sums << eight >> byte & np.uint64(255))
    return byte.astype(np.int64) + _BIT_PLACES[words >> byte & np.uint64(255), left]


def elias_fano(values: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of an ascending sequence of unsigned 64-bit integers."""
    values = values.astype(np.uint64)
    count, top = len(values), int(values[-1]) if len(values) else 0
    low_bytes = min(((top // max(count, 1)).bit_length() + 3) // 8, 7)
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
    bits = np.zeros(-(-(count + (int(high[-1]) if count else 0) + 2) // 64) * 64, np.uint8)
    bits[high + np.arange(count)] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    clear = np.cumsum(64 - np.bitwise_count(words).astype(np.int64))
    low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes]
    return {"low": np.ascontiguousarray(low), "high": words, "clear": np.concatenate([[0], clear[:-1]])}


class EliasFano:
    """Reads a sequence made by ``elias_fano``; its parts may be memory-mapped."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self._low, self._high, self._clear = parts["low"], parts["high"], parts["clear"]
        self._set = 64 * np.arange(len(self._high)) - self._clear
        self._shift = np.uint64(8 * self._low.shape[1])
        self._steps = len(self._high) * 64 - len(self._low)

    def _clear_bit(self, number: np.ndarray) -> np.ndarray:
        """Place of each clear bit, counted from 0; -1 for number -1."""
        word = np.maximum(np.searchsorted(self._clear, number, side="right") - 1, 0)
        place = set_bit_places(~self._high[word], np.maximum(number, 0) - self._clear[word])
        return np.where(number < 0, -1, 64 * word + place)

    def _low_part(self, at: np.ndarray) -> np.ndarray:
        if not self._low.shape[1]:
            return np.zeros(len(at), np.uint64)
        padded = np.zeros((len(at), 8), np.uint8)
        padded[:, : self._low.shape[1]] = self._low[at]
        return padded.view("<u8").ravel()

    def at(self, places: np.ndarray) -> np.ndarray:
        """The sequence's values at ascending places."""
        word = np.searchsorted(self._set, places, side="right") - 1
        high = 64 * word + set_bit_places(self._high[word], places - self._set[word]) - places
        return high.astype(np.uint64) << self._shift | self._low_part(places)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, -1 for those that it lacks."""
        result = np.full(len(values), -1, np.int64)
        high = (values >> self._shift).astype(np.int64)
        asked = np.flatnonzero(high < self._steps)
        high = high[asked]
        first, last = self._clear_bit(high - 1) + 1 - high, self._clear_bit(high) - high
        wanted = values[asked] & ((np.uint64(1) << self._shift) - np.uint64(1))
        end = last.copy()
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) // 2
            below = self._low_part(middle) < wanted[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
            open_ = open_[first[open_] < last[open_]]
        inside = np.flatnonzero(first < end)
        held = inside[self._low_part(first[inside]) == wanted[inside]]
        result[asked[held]] = first[held]
        return result


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write the arrays to a new file in ``folder``, any store pyarrow can open, and return its path."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name, places, at = uuid.uuid4().hex, {}, 0
    for key, array in arrays.items():
        places[key] = (array.dtype.str, array.shape, at)
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(places).encode()
    head += b" " * (-len(head) % 8)
    with store.open_output_stream(f"{path}/{name}") as file:
        file.write(len(head).to_bytes(8, "little") + head)
        for array in arrays.values():
            file.write(array.tobytes() + b"\0" * (-array.nbytes % 8))
    return f"{folder}/{name}"


def _local_copy(store: fs.FileSystem, path: str) -> str:
    """A copy in the executor's own folder, which its tasks share and Spark removes with the executor."""
    local = os.path.join(SparkFiles.getRootDirectory(), os.path.basename(path))
    if not os.path.exists(local):
        part = f"{local}-{uuid.uuid4().hex}"
        fs.copy_files(path, part, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        os.replace(part, local)
    return local


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped. A file in a store that cannot be mapped is copied once per executor."""
    store, path = fs.FileSystem.from_uri(uri)
    if not isinstance(store, fs.LocalFileSystem):
        path = _local_copy(store, path)
    with open(path, "rb") as file:
        size = int.from_bytes(file.read(8), "little")
        places = json.loads(file.read(size))
    whole = np.asarray(np.memmap(path, np.uint8, "r"))
    return {
        key: np.ndarray(tuple(shape), kind, whole, 8 + size + at) if 0 not in shape else np.empty(shape, kind)
        for key, (kind, shape, at) in places.items()
    }
