"""A log-frequency Bloom filter: approximate counts of many keys in a few bits each.

Talbot and Osborne, "Randomised Language Modelling for Statistical Machine Translation" (2007).
A key's count is rounded down to a step of a logarithmic scale, and the key is entered once for
each step up to its own. Reading a count means asking for one step after another until one is
missing. The filter consists of equal segments, one for each range of keys, so that separate
tasks can build it.
"""

from __future__ import annotations

import numpy as np

HASHES = 8
BITS_A_KEY = 16  # an absent key is found in 1 of 1,700 cases
BASE = 1.5  # ratio of neighbouring steps
MAX_STEPS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(27))


def steps(counts: np.ndarray, least: float) -> np.ndarray:
    """Step of each count: 1 from ``least`` on, one more for each factor ``BASE``; 0 below it."""
    scaled = np.log(np.maximum(counts, 1e-9) / least) / np.log(BASE)
    return np.clip(np.floor(scaled + 1e-9) + 1, 0, MAX_STEPS).astype(np.int64)


def _place(keys: np.ndarray, step: int, k: int, bits: int) -> np.ndarray:
    """The ``k``-th of the bits that stand for each key at a step."""
    first = _mixed(keys * MIX + np.uint64(step))
    return (first + np.uint64(k) * (_mixed(first) | np.uint64(1))) % np.uint64(bits)


def build_segment(keys: np.ndarray, top: np.ndarray, size: int) -> np.ndarray:
    """``size`` bytes in which each key is entered at steps 1 to its ``top``."""
    segment = np.zeros(size * 8, bool)
    for step in range(1, int(top.max(initial=0)) + 1):
        for k in range(HASHES):
            segment[_place(keys[top >= step], step, k, size * 8)] = True
    return np.packbits(segment, bitorder="little")


class FrequencyFilter:
    """Reads counts from ``segments`` (segments x bytes); counts below ``least`` read as 0."""

    def __init__(self, segments: np.ndarray, least: float) -> None:
        self.segments, self.least = segments, least

    def counts(self, segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The rounded-down count of each key; rarely, a larger one."""
        found, left = np.zeros(len(keys)), np.arange(len(keys))
        size, flat = self.segments.shape[1], self.segments.ravel()
        for step in range(1, MAX_STEPS + 1):
            for k in range(HASHES):
                place = _place(keys[left], step, k, size * 8)
                at = segment[left] * size + (place >> np.uint64(3)).astype(np.int64)
                left = left[(flat[at] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                if not len(left):
                    return found
            found[left] = self.least * BASE ** (step - 1)
        return found
