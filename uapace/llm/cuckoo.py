"""A cuckoo filter: a compact set of 128-bit keys that also supports deletion.

Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom"
(2014). Each key leaves a 16-bit mark in one of two buckets of four; a key that was added is
always found, another one is found in about one case of 8,000.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOVES = 500
MIX = 0x5BD1E995


class CuckooFilter:
    """Keys are bytes of at least 10; add a key once, and remove only keys that were added."""

    def __init__(self, capacity: int) -> None:
        buckets = 1
        while buckets * SLOTS * 0.9 < capacity:
            buckets *= 2
        self.marks = np.zeros((buckets, SLOTS), np.uint16)

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter of ``keys``, with as much room as they need."""
        room = max(SLOTS, len(keys))
        while True:
            made = cls(room)
            if all(map(made.add, keys)):
                return made
            room *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        made = cls(0)
        made.marks = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        return made

    def dump(self) -> bytes:
        return self.marks.tobytes()

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") or 1
        first = int.from_bytes(key[2:10], "little") % len(self.marks)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * MIX)) % len(self.marks)

    def _put(self, bucket: int, mark: int) -> bool:
        free = np.flatnonzero(self.marks[bucket] == 0)
        if len(free):
            self.marks[bucket, free[0]] = mark
        return len(free) > 0

    def add(self, key: bytes) -> bool:
        """Add ``key``; False where the filter is full and must be built anew with more room."""
        mark, first, second = self._places(key)
        if self._put(first, mark) or self._put(second, mark):
            return True
        bucket = second
        for move in range(MOVES):
            slot = move % SLOTS
            mark, self.marks[bucket, slot] = int(self.marks[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark):
                return True
        return False

    def remove(self, key: bytes) -> bool:
        """Remove ``key``; False where it was not in the filter."""
        mark, *places = self._places(key)
        for bucket in places:
            held = np.flatnonzero(self.marks[bucket] == mark)
            if len(held):
                self.marks[bucket, held[0]] = 0
                return True
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which rows of ``keys`` (n x 16 bytes) may be in the set."""
        marks = np.maximum(np.ascontiguousarray(keys[:, :2]).view("<u2")[:, 0], 1).astype(np.uint64)
        size = np.uint64(len(self.marks))
        first = np.ascontiguousarray(keys[:, 2:10]).view("<u8")[:, 0] % size
        second = (first ^ (marks * np.uint64(MIX))) % size
        marks = marks.astype(np.uint16)[:, None]
        return ((self.marks[first] == marks) | (self.marks[second] == marks)).any(axis=1)
