"""SentencePiece ids of whole texts, each with the bytes of the text it stands for.

Before it looks for pieces, a SentencePiece model rewrites the text: the longest
prefix that its character map knows is replaced, again and again, and white
space becomes a visible mark. Here that step also records which original byte
each rewritten one comes from, so every piece leads back to its source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from gradeflow.llm.storage import slices

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_REMEMBERED_WORDS = 300_000


class CharacterMap:
    """A model's compiled map from byte sequences to their replacements.

    The compiled form is the size of a double-array trie, the trie's 32-bit
    units, then all replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known sequence at ``start``."""
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        found, node = None, step(self._units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            if node >= len(self._units) or self._units[node] & 0x800000FF != text[at]:
                break
            unit = self._units[node]
            node ^= step(unit)
            if unit >> 8 & 1:
                found = at + 1 - start, self._units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, place = found
        return length, self._texts[place : self._texts.index(b"\0", place)]


class OffsetEncoder:
    """Encodes texts with a SentencePiece model and keeps the pieces' places."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        self._rules = sentencepiece_model_pb2.NormalizerSpec()
        self._rules.CopyFrom(model.normalizer_spec)
        self._map = CharacterMap(self._rules.precompiled_charsmap)
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put white space after words are not supported")
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self._sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces], np.uint16)
        symbols = sorted((p.piece.encode() for p in model.pieces if p.type == kinds.USER_DEFINED), key=len, reverse=True)
        self._symbols = re.compile(b"|".join(map(re.escape, symbols))) if symbols else None
        self._by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in model.pieces)
        self._ids: dict[str, bytes] = {}
        self._lengths: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The rewritten text and, for each of its bytes and its end, the original byte."""
        source = text.encode()
        if self._map:
            parts, origins, at = [], [], 0
            while at < len(source):
                symbol = self._symbols and self._symbols.match(source, at)
                length, new = (0, b"") if symbol else self._map.longest(source, at) or (0, b"")
                if not length:
                    # A symbol of the model's own stays as it is, and so does an unknown character.
                    length = len(symbol[0]) if symbol else 1
                    while not symbol and at + length < len(source) and source[at + length] & 0xC0 == 0x80:
                        length += 1
                    new = source[at : at + length]
                    origins.extend(range(at, at + length))
                else:
                    origins.extend([at] * len(new))
                parts.append(new)
                at += length
            changed, origin = np.frombuffer(b"".join(parts), np.uint8), np.array([*origins, at], np.int64)
        else:
            changed, origin = np.frombuffer(source, np.uint8), np.arange(len(source) + 1)
        if self._rules.remove_extra_whitespaces:
            space = changed == 32
            inside = np.flatnonzero(~space)
            keep = ~space | ~np.concatenate([[True], space[:-1]])[: len(space)]
            if len(inside):
                keep[inside[-1] + 1 :] = False
            changed, origin = changed[keep], np.append(origin[:-1][keep], origin[inside[-1] + 1] if len(inside) else 0)
        spread = np.where(changed == 32, len(SPACE.encode()), 1) if self._rules.escape_whitespaces else np.ones(len(changed), int)
        origin = np.append(np.repeat(origin[:-1], spread), origin[-1])
        result = changed.tobytes().decode()
        mark = SPACE if self._rules.escape_whitespaces else " "
        result = result.replace(" ", mark)
        if self._rules.remove_extra_whitespaces:
            ended = len(result.encode())
            result = result.rstrip(mark)
            origin = origin[: len(origin) - (ended - len(result.encode()))]
        if self._rules.add_dummy_prefix and result:
            result, origin = mark + result, np.concatenate([np.full(len(mark.encode()), origin[0]), origin])
        return result, origin

    def _learn(self, words: list[str]) -> None:
        unknown = self._pieces.unk_id()
        for word, ids in zip(words, self._pieces.encode(words, num_threads=1)):
            if unknown in ids:
                # Unknown characters come back as they are.
                lengths = np.array([len(piece.encode()) for piece in self._pieces.encode(word, out_type=str)], np.uint16)
            else:
                lengths = self._sizes[ids]
            self._ids[word], self._lengths[word] = np.array(ids, "<u4").tobytes(), lengths.tobytes()

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of each text and where in its bytes each id's part ends, both as ``u32``.

        An id's part starts where the one before ends. Where no piece spans two
        words, each word is encoded once and remembered until memory is full.
        """
        rewritten = [self.normalise(text) for text in texts]
        split = [_WORD.findall(text) if self._by_word else [text] * bool(text) for text, _ in rewritten]
        if len(self._ids) > _REMEMBERED_WORDS or not self._by_word:
            self._ids.clear(), self._lengths.clear()
        self._learn(list(set().union(*split).difference(self._ids)))
        results = []
        for words, (_, origin) in zip(split, rewritten):
            lengths = np.frombuffer(b"".join(map(self._lengths.__getitem__, words)), np.uint16)
            ends = origin[np.cumsum(lengths, dtype=np.int64)]
            results.append((b"".join(map(self._ids.__getitem__, words)), ends.astype("<u4").tobytes()))
        return results


@lru_cache(maxsize=1)
def offset_encoder(path: str) -> OffsetEncoder:
    """This worker's encoder; it lives as long as the worker."""
    return OffsetEncoder(path)


@lru_cache(maxsize=1)
def _decoder(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Each text's ids between the begin and end id, and its bytes' share in each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row with ``doc_id``, ``ids`` and ``ends``, both binary with
    unsigned 32-bit little-endian integers. ``ends`` says before which byte of the
    UTF-8 text an id's part ends; the begin and end id have empty parts. Null
    and empty texts have those two ids alone; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _decoder(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (own.bos_id(), own.eos_id()))
        for batch in slices(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            found = offset_encoder(model).encode(texts)
            ids = [begin + part + end for part, _ in found]
            ends = [b"\0\0\0\0" + part + (part[-4:] or b"\0\0\0\0") for _, part in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["doc_id", "ids", "ends"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary, ends binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that the model reads from its ``ids``."""

    @F.pandas_udf("string")
    def text_of(ids):
        return ids.map(lambda part: _decoder(model).decode(np.frombuffer(part, "<u4").tolist()))

    return encoded.withColumn("text", text_of("ids"))
