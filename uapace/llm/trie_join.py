"""Links between 64-bit fingerprints of small Hamming distance, by a binary trie joined to itself.

A trie node is a range of the sorted fingerprints that share their leading bits. Pairs of
nodes are walked together from the root, one bit a level; a pair whose prefixes already differ
in more bits than allowed is dropped with everything below it.
"""

from __future__ import annotations

import numpy as np

BITS = 64
WIDEST = 1 << 18  # node pairs held at once; a wider front is walked in parts
DIRECT = 8  # node pairs of at most so many fingerprint pairs are compared outright


class _Groups:
    """Which fingerprints are linked already; the smallest index stands for its group."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)
        self._index()

    def _index(self) -> None:
        ends = np.append(np.flatnonzero(np.diff(self.root)) + 1, len(self.root))
        self.run_end = ends[np.searchsorted(ends, np.arange(len(self.root)), side="right")]

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
        self._index()

    def one(self, lo1, hi1, lo2, hi2) -> np.ndarray:
        """Whether both ranges lie wholly in the same group."""
        same = self.root[lo1] == self.root[lo2]
        return same & (self.run_end[lo1] >= hi1) & (self.run_end[lo2] >= hi2)


def _compare(values, groups, lo1, hi1, lo2, hi2, distance) -> None:
    """Link the fingerprints of small node pairs that are within ``distance``."""
    n2 = hi2 - lo2
    total = (hi1 - lo1) * n2
    pair = np.repeat(np.arange(len(lo1)), total)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(total) - total, total)
    a, b = lo1[pair] + k // n2[pair], lo2[pair] + k % n2[pair]
    near = (np.bitwise_count(values[a] ^ values[b]) <= distance) & (a != b)
    if near.any():
        groups.link(a[near], b[near])


def _walk(values, ones, groups, start, distance, leading) -> None:
    """Walk node pairs down from ``start`` (two ranges), linking what is near.

    ``leading``: most differing bits allowed in the first half of the fingerprint.
    """
    first = [np.array([x]) for x in start]
    stack = [(0, *first, np.zeros(1, np.int64))]
    while stack:
        depth, lo1, hi1, lo2, hi2, wrong = stack.pop()
        todo = ~groups.one(lo1, hi1, lo2, hi2)
        small = (hi1 - lo1) * (hi2 - lo2) <= DIRECT
        if depth == BITS:
            small[:] = True
        if (now := todo & small).any():
            _compare(values, groups, lo1[now], hi1[now], lo2[now], hi2[now], distance)
        if not (todo := todo & ~small).any():
            continue
        lo1, hi1, lo2, hi2, wrong = (x[todo] for x in (lo1, hi1, lo2, hi2, wrong))
        count = ones(depth)
        mid1, mid2 = hi1 - (count[hi1] - count[lo1]), hi2 - (count[hi2] - count[lo2])
        most = leading if depth < BITS // 2 else distance
        itself, far = lo1 == lo2, wrong + 1
        parts = [
            (lo1, mid1, lo2, mid2, wrong, wrong <= most),
            (mid1, hi1, mid2, hi2, wrong, wrong <= most),
            (lo1, mid1, mid2, hi2, far, far <= most),
            (mid1, hi1, lo2, mid2, far, (far <= most) & ~itself),
        ]
        kept = [p[5] & (p[0] < p[1]) & (p[2] < p[3]) for p in parts]
        front = [np.concatenate([p[i][k] for p, k in zip(parts, kept, strict=True)]) for i in range(5)]
        for at in range(0, len(front[0]), WIDEST):
            stack.append((depth + 1, *(x[at : at + WIDEST] for x in front)))


def near_links(
    values: np.ndarray, split: int | None, distance: int, leading: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links (two index arrays) that join all ``values`` within ``distance`` differing bits.

    ``values``: sorted different unsigned 64-bit fingerprints. With ``split``, only pairs of
    one before that index and one from it on are looked for. Only pairs with at most
    ``leading`` differing bits in the first 32 need be found. A group is returned as links to its first
    member, so there are fewer links than fingerprints however dense the group is.
    """
    n = len(values)
    groups = _Groups(n)
    cached: dict[int, np.ndarray] = {}

    def ones(depth: int) -> np.ndarray:
        if depth not in cached:
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            cached[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        return cached[depth]

    # Dense groups join up at distance one, after which their node pairs need no more visits.
    if distance > 1:
        _walk(values, ones, groups, (0, n, 0, n), 1, 1)
    start = (0, n, 0, n) if split is None else (0, split, split, n)
    if start[0] < start[1] and start[2] < start[3]:
        _walk(values, ones, groups, start, distance, leading)
    linked = np.flatnonzero(groups.root != np.arange(n))
    return linked, groups.root[linked]
