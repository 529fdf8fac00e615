"""Suffix sorting of texts larger than memory, by induction through queues on disk.

A suffix's place follows from the next suffix's place and its own first byte.
So once the suffixes at local minima of the text are sorted, one ascending pass
places those that start a descent, and one descending pass places all others.
Each pass takes suffixes in order from one queue per first byte and puts each
one's predecessor into the queue of its own first byte. Within a queue, order of
arrival is order of suffixes, so the queues together are a priority queue that
lives on disk and is read and written from end to end. Every entry carries how
many bytes it shares with the entry before it, up to the length that matters.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, repeat, takewhile

import numpy as np

CHUNK = 1 << 17
#: At most about so many suffixes are sorted in memory at once.
RUN = 1 << 20
_ENTRY = np.dtype([("at", "<i8"), ("common", "<i2")])


class _DiskQueue:
    """Entries in order of arrival; all but the latest are on disk."""

    def __init__(self, path: str):
        self._path, self._tail, self._waiting = path, [], 0
        self.written, self._read = 0, 0

    def push(self, entries: np.ndarray) -> None:
        self._tail.append(entries)
        self._waiting += len(entries)
        if self._waiting >= CHUNK:
            self.flush()

    def flush(self) -> None:
        if self._tail:
            with open(self._path, "ab") as file:
                np.concatenate(self._tail).tofile(file)
            self.written, self._tail, self._waiting = self.written + self._waiting, [], 0

    def remove(self) -> None:
        """Give the disk space back once all entries were taken."""
        if self.written:
            os.remove(self._path)

    def read(self, start: int, count: int) -> np.ndarray:
        return np.fromfile(self._path, _ENTRY, count, offset=start * _ENTRY.itemsize)

    def pop(self) -> np.ndarray | None:
        """The next entries, or None while nothing waits."""
        if self._read < self.written:
            entries = self.read(self._read, min(CHUNK, self.written - self._read))
            self._read += len(entries)
            return entries
        if not self._tail:
            return None
        entries, self._tail, self._waiting = np.concatenate(self._tail), [], 0
        return entries


def _range_least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair; every range holds something."""
    spans = last - first + 1
    power = np.frexp(spans.astype(np.float64))[1] - 1
    found = np.empty(len(first), values.dtype)
    level = values
    for p in range(int(power.max(initial=0)) + 1):
        if p:
            half = 1 << (p - 1)
            level = np.minimum(level[:-half], level[half:])
        here = power == p
        found[here] = np.minimum(level[first[here]], level[last[here] - (1 << p) + 1])
    return found


class SuffixSorter:
    """Sorts the suffixes of ``text`` by their first ``depth`` bytes.

    ``text`` may be a memory-mapped file and needs ``depth`` + 8 spare bytes at
    its end, the first of them 0xFF, which valid UTF-8 never contains.
    ``folder`` takes the queues; the caller removes it.
    """

    def __init__(self, text: np.ndarray, folder: str, depth: int):
        self.text, self.folder, self.depth = text, folder, depth
        self.size = len(text) - depth - 7
        self._dealt = 0

    def _queues(self, name: str) -> list[_DiskQueue]:
        return [_DiskQueue(os.path.join(self.folder, f"{name}-{byte}")) for byte in range(256)]

    def _minima(self) -> list[_DiskQueue]:
        """Where the text, run by run, is lower than before and after; by first byte."""
        queues = self._queues("minima")
        run_start, before, last = 0, 0, int(self.text[0])
        for low in range(0, self.size, CHUNK):
            part = np.asarray(self.text[low : min(low + CHUNK, self.size)])
            new = np.flatnonzero(np.diff(part, prepend=np.uint8(last)) != 0)
            if not len(new):
                continue
            starts = np.concatenate([[run_start], low + new])
            bytes_ = np.concatenate([[before, last], part[new]]).astype(np.int64)
            lowest = np.flatnonzero((bytes_[:-2] > bytes_[1:-1]) & (bytes_[1:-1] < bytes_[2:]))
            found, kinds = starts[lowest], bytes_[1 + lowest]
            for byte in np.unique(kinds):
                chosen = found[kinds == byte]
                entries = np.zeros(len(chosen), _ENTRY)
                entries["at"] = chosen
                queues[byte].push(entries)
            run_start, before, last = int(starts[-1]), int(bytes_[-2]), int(bytes_[-1])
        return queues

    def _words(self, at: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.text[at[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)

    def _sorted(self, at: np.ndarray) -> np.ndarray:
        """Suffixes in order with their common prefixes, eight bytes at a time; only ties go on."""
        common = np.zeros(len(at), np.int16)
        active, group = np.arange(len(at)), np.zeros(len(at), np.int64)
        for depth in range(0, self.depth, 8):
            words = self._words(at[active] + depth)
            order = np.lexsort((words, group))
            at[active], words = at[active[order]], words[order]
            differ = words[1:] ^ words[:-1]
            together = group[1:] == group[:-1]
            bits = 64 - np.frexp(differ.astype(np.float64))[1]
            # Rounding to a float may carry into the next bit; the byte count must not follow it.
            bits = np.where(differ == 0, 64, np.clip(bits, 0, 63))
            carried = (differ != 0) & ((differ >> (63 - bits).astype(np.uint64)) == 0)
            shared = (bits + carried) // 8
            common[active[1:][together]] = (depth + shared[together]).astype(np.int16)
            tied = together & (differ == 0)
            stays = np.concatenate([[False], tied]) | np.concatenate([tied, [False]])
            group = np.cumsum(np.concatenate([[True], ~tied]))[stays]
            active = active[stays]
            if not len(active):
                break
        entries = np.empty(len(at), _ENTRY)
        entries["at"], entries["common"] = at, np.minimum(common, self.depth)
        return entries

    def _in_runs(self, queue: _DiskQueue, shared: int) -> Iterator[np.ndarray]:
        """A queue's suffixes, alike in their first ``shared`` bytes, in order and in runs that fit into memory.

        Too many for one run are dealt to further queues by their next byte. Each
        run's first entry lacks what it shares with the run before.
        """
        waiting, size = [], 0
        while size <= RUN and (entries := queue.pop()) is not None:
            waiting.append(entries)
            size += len(entries)
        if size <= RUN:
            queue.remove()
            if waiting:
                yield self._sorted(np.concatenate(waiting)["at"].copy())
            return
        rest = chain(waiting, takewhile(lambda entries: entries is not None, map(_DiskQueue.pop, repeat(queue))))
        del waiting
        if shared == self.depth:
            for entries in rest:
                entries["common"] = self.depth
                yield entries
            queue.remove()
            return
        self._dealt += 1
        queues = self._queues(f"run-{self._dealt}")
        for entries in rest:
            bytes_ = self.text[entries["at"] + shared]
            for byte in np.unique(bytes_):
                queues[byte].push(entries[bytes_ == byte])
        queue.remove()
        for further in queues:
            further.flush()
        for further in queues:
            yield from self._in_runs(further, shared + 1)

    def _common(self, one: int, other: int) -> int:
        """How many bytes two suffixes share."""
        differ = np.flatnonzero(self.text[one : one + self.depth] != self.text[other : other + self.depth])
        return int(differ[0]) if len(differ) else self.depth

    def _induce(self, entries: np.ndarray, wanted: np.ndarray, queues: list[_DiskQueue], least: np.ndarray) -> None:
        """Queue the wanted entries' predecessors; ``least``: what each queue's last source shares with all since."""
        common = entries["common"]
        source = np.flatnonzero(wanted)
        if len(source):
            bytes_ = self.text[entries["at"][source] - 1]
            order = np.argsort(bytes_, kind="stable")
            source, bytes_ = source[order], bytes_[order]
            first = np.concatenate([[True], bytes_[1:] != bytes_[:-1]])
            start = np.where(first, 0, np.concatenate([[0], source[:-1] + 1]))
            shared = _range_least(common, start, source)
            shared[first] = np.minimum(shared[first], least[bytes_[first]])
            made = np.empty(len(source), _ENTRY)
            made["at"], made["common"] = entries["at"][source] - 1, np.minimum(shared + 1, self.depth)
            cuts = np.append(np.flatnonzero(first), len(source))
            for low, high in zip(cuts[:-1], cuts[1:]):
                queues[bytes_[low]].push(made[low:high])
        np.minimum(least, common.min(), out=least)
        if len(source):
            ends = source[cuts[1:] - 1]
            rest = np.full(len(ends), self.depth, np.int16)
            inner = ends < len(common) - 1
            rest[inner] = _range_least(common, ends[inner] + 1, np.full(int(inner.sum()), len(common) - 1))
            least[bytes_[cuts[:-1]]] = rest

    def _predecessors(self, entries: np.ndarray) -> np.ndarray:
        """The byte before each suffix, -1 at the start of the text."""
        at = entries["at"]
        return np.where(at > 0, self.text[np.maximum(at, 1) - 1].astype(np.int16), -1)

    def descending(self) -> Iterator[np.ndarray]:
        """All suffixes from the greatest to the least, in chunks of ``at, common``.

        ``common`` counts the bytes shared with the suffix before, at most ``depth``.
        """
        minima, falling, placed = self._minima(), self._queues("falling"), self._queues("placed")
        least = np.full(256, -1, np.int16)
        end = np.zeros(1, _ENTRY)
        end["at"] = self.size
        self._induce(end, np.array([self.size > 0]), falling, least)
        for byte in range(256):
            last = None
            while (entries := falling[byte].pop()) is not None:
                placed[byte].push(entries)
                last = int(entries["at"][-1])
                self._induce(entries, self._predecessors(entries) >= byte, falling, least)
            for entries in self._in_runs(minima[byte], 1):
                if last is not None:
                    entries["common"][0] = self._common(last, int(entries["at"][0]))
                last = int(entries["at"][-1])
                for low in range(0, len(entries), CHUNK):
                    part = entries[low : low + CHUNK]
                    self._induce(part, self._predecessors(part) > byte, falling, least)

        rising = self._queues("rising")
        least = np.full(256, -1, np.int16)
        for byte in range(255, -1, -1):
            last = None
            while (entries := rising[byte].pop()) is not None:
                yield entries
                last = int(entries["at"][-1])
                before = self._predecessors(entries)
                self._induce(entries, (before >= 0) & (before <= byte), rising, least)
            placed[byte].flush()
            following = None
            for high in range(placed[byte].written, 0, -CHUNK):
                low = max(high - CHUNK, 0)
                stored = placed[byte].read(low, high - low)[::-1]
                entries = stored.copy()
                entries["common"][1:] = stored["common"][:-1]
                if following is None:
                    following = 0 if last is None else self._common(last, int(stored["at"][0]))
                entries["common"][0], following = following, int(stored["common"][-1])
                yield entries
                before = self._predecessors(entries)
                self._induce(entries, (before >= 0) & (before < byte), rising, least)
