"""Patched frame-of-reference coding of token ids, in blocks that can be read alone.

A coded array is, in order and little-endian:

* ``u64`` number of ids and ``u64`` number of exceptions,
* per block its least id (``u32``), packed width in bits (``u8``) and, with one
  entry more than there are blocks, where its packed bytes start (``u64``) and
  its exceptions start (``u64``),
* per exception its place in the block (``u8``) and its difference (``u32``),
* the packed bytes.

Each block holds the differences to its least id, packed at the width that
fits most of them. Those that need more bits are exceptions, stored in full.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Share of a block's differences that must fit its packed width.
FITTING = 0.9


def encode_ids(ids: np.ndarray) -> bytes:
    """The coded form of an array of ids below 2**32."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint32)
    padded[:count] = ids
    padded[count:] = ids[-1] if count else 0
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1) if blocks else np.empty(0, np.uint32)
    rest = table - least[:, None]
    place = int(np.ceil(FITTING * BLOCK)) - 1
    typical = np.partition(rest, place, axis=1)[:, place] if blocks else least
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    too_wide = (rest.astype(np.uint64) >> widths[:, None].astype(np.uint64)) > 0
    block_of, places = np.nonzero(too_wide)
    values = rest[too_wide]
    rest[too_wide] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint64) * (BLOCK // 8))]).astype("<u8")
    patches = np.searchsorted(block_of, np.arange(blocks + 1)).astype("<u8")
    packed = np.empty(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[chosen].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
        data = np.packbits(bits.reshape(len(chosen), -1), axis=1)
        packed[starts[chosen].astype(np.int64)[:, None] + np.arange(data.shape[1])] = data
    head = np.array([count, len(values)], "<u8")
    return b"".join(
        part.tobytes()
        for part in (head, least.astype("<u4"), widths, starts, patches, places.astype(np.uint8), values.astype("<u4"), packed)
    )


def decode_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a coded array; only their blocks are unpacked."""
    count, exceptions = (int(n) for n in np.frombuffer(data, "<u8", 2))
    blocks = -(-count // BLOCK)
    at = 16

    def take(kind: str, length: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, length, at)
        at += part.nbytes
        return part

    least, widths = take("<u4", blocks), take("u1", blocks)
    starts, patches = take("<u8", blocks + 1).astype(np.int64), take("<u8", blocks + 1).astype(np.int64)
    places, values = take("u1", exceptions), take("<u4", exceptions)
    packed = np.frombuffer(data, np.uint8, offset=at)
    stop = count if stop is None else min(stop, count)
    first, last = start // BLOCK, -(-stop // BLOCK)
    table = np.zeros((max(last - first, 0), BLOCK), np.uint32)
    for width in np.unique(widths[first:last]):
        if width:
            chosen = first + np.flatnonzero(widths[first:last] == width)
            raw = packed[starts[chosen][:, None] + np.arange(int(width) * BLOCK // 8)]
            bits = np.zeros((len(chosen) * BLOCK, 32), np.uint8)
            bits[:, 32 - width :] = np.unpackbits(raw, axis=1).reshape(-1, width)
            table[chosen - first] = np.packbits(bits, axis=1).view(">u4").reshape(-1, BLOCK)
    if len(table):
        patched = slice(patches[first], patches[last])
        rows = np.repeat(np.arange(last - first), np.diff(patches[first : last + 1]))
        table[rows, places[patched]] = values[patched]
        table += least[first:last, None]
    return table.reshape(-1)[start - first * BLOCK : stop - first * BLOCK]
