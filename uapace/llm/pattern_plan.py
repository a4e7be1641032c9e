"""Which lengths share a sequence: a plan made from the histogram of lengths alone.

Patterns of one to three lengths that fill a sequence are fitted to the histogram by
non-negative least squares: first of the most frequent lengths as they are, then of all lengths
rounded up to a few sizes. What the rounded repeat counts leave over is packed best-fit, longest
first, into the gaps of those sequences and into new ones. The work and the plan's size
depend on the number of different lengths, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations_with_replacement

import numpy as np

STEPS = 128  # lengths are rounded up to so many sizes for the patterns
FREQUENT = 64  # lengths whose patterns are fitted without rounding


def patterns(steps: int) -> np.ndarray:
    """Counts per size (1 to ``steps``) of all patterns of at most three sizes that fill a sequence."""
    found = [(steps,)]
    found += [(a, steps - a) for a in range(1, steps // 2 + 1)]
    found += [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    out = np.zeros((steps + 1, len(found)))
    for k, sizes in enumerate(found):
        np.add.at(out[:, k], list(sizes), 1)
    return out[1:]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x`` >= 0 that makes ``a @ x`` nearest to ``b`` (Lawson and Hanson, 1974)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    slack = 1e-9 * max(1.0, float(np.abs(a.T @ b).max()))
    for _ in range(10 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= slack:
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (trial[active] > 0).all():
                break
            low = active & (trial <= 0)
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                return x
        x = trial
    return x


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Counts per length of all patterns of at most three ``lengths`` that leave less than a size's step free."""
    several = [(k,) for k in range(len(lengths))]
    several += list(combinations_with_replacement(range(len(lengths)), 2))
    several += list(combinations_with_replacement(range(len(lengths)), 3))
    free = [capacity - sum(int(lengths[k]) for k in x) for x in several]
    found = [x for x, left in zip(several, free, strict=True) if 0 <= left < max(1, capacity // STEPS)]
    out = np.zeros((len(lengths), len(found)))
    for k, members in enumerate(found):
        np.add.at(out[:, k], list(members), 1)
    return out


def _fit_frequent(left: np.ndarray, capacity: int, sequences: _Sequences) -> None:
    """Take out of ``left`` what patterns of the most frequent lengths hold."""
    lengths = np.argsort(-left * np.arange(capacity + 1), kind="stable")[:FREQUENT]
    lengths = np.sort(lengths[left[lengths] > 0])
    table = exact_patterns(lengths, capacity)
    if not table.size:
        return
    weight = lengths[:, None] ** 0.5
    repeats = np.floor(nonnegative_least_squares(table * weight, left[lengths] * weight[:, 0]) + 1e-6)
    for k in np.argsort(-repeats, kind="stable"):
        inside = [(int(n), int(each)) for n, each in zip(lengths, table[:, k], strict=True) if each]
        many = min(int(repeats[k]), *(int(left[n]) // each for n, each in inside))
        if many:
            for n, each in inside:
                left[n] -= each * many
            sequences.put(capacity - sum(n * each for n, each in inside), many, tuple(inside))


class _Sequences:
    """Kinds of sequences by the room they have left: how many, and the lengths in each."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.rooms, self.kinds, self.done = capacity, [], {}, []

    def put(self, room: int, many: int, inside: tuple) -> None:
        if not room:
            self.done.append((many, inside))
            return
        if room not in self.kinds:
            insort(self.rooms, room)
            self.kinds[room] = []
        self.kinds[room].append((many, inside))

    def take(self, length: int, most: int) -> tuple[int, int, tuple]:
        """Sequences of one kind with the least room for ``length``: no more than ``most`` documents fill up."""
        at = bisect_left(self.rooms, length)
        room = self.rooms[at] if at < len(self.rooms) else self.capacity
        most = max(1, most // (room // length))
        if at == len(self.rooms):
            return room, most, ()
        many, inside = self.kinds[room].pop()
        if many > most:
            self.kinds[room].append((many - most, inside))
        if not self.kinds[room]:
            del self.kinds[room], self.rooms[at]
        return room, min(many, most), inside

    def fill(self, length: int, count: int) -> None:
        """Put ``count`` documents of ``length`` where they fit best."""
        while count:
            room, many, inside = self.take(length, count)
            each = min(room // length, count // many)
            self.put(room - each * length, many, (*inside, (length, each)))
            count -= each * many

    def all(self) -> list[tuple[int, tuple]]:
        return self.done + [kind for kinds in self.kinds.values() for kind in kinds]


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """Sequences for ``counts[n]`` documents of each length n (1 to ``capacity``).

    Returns (number of sequences, ((length, documents of it), ...)) for each kind.
    """
    left, sequences = counts.astype(np.int64).copy(), _Sequences(capacity)
    _fit_frequent(left, capacity, sequences)
    steps = min(STEPS, capacity)
    size = -(-np.arange(capacity + 1) * steps // capacity)
    wanted = np.bincount(size, weights=left, minlength=steps + 1)[1:]
    table = patterns(steps)
    # Long documents are the hard ones to place, so misfits weigh by length.
    weight = np.arange(1, steps + 1)[:, None] ** 0.5
    repeats = np.floor(nonnegative_least_squares(table * weight, wanted * weight[:, 0]) + 1e-6)
    for k in np.flatnonzero(repeats):
        sizes = np.repeat(np.arange(steps) + 1, table[:, k].astype(int))
        todo = int(repeats[k])
        while todo:
            chosen: list[int] = []
            for nth, one in enumerate(sizes, 1):
                free = left - np.bincount(chosen, minlength=capacity + 1) > 0
                # The last one may be longer than its size, if that fills the sequence up.
                fits = np.arange(capacity + 1) <= capacity - sum(chosen) if nth == len(sizes) else size == one
                lengths = np.flatnonzero(free & fits)
                if len(lengths) and size[lengths[-1]] >= one:
                    chosen.append(int(lengths[-1]))
            if len(chosen) < len(sizes):  # the fit asked for more of a size than there are
                break
            inside = [(n, chosen.count(n)) for n in dict.fromkeys(chosen)]
            many = min(todo, *(int(left[n]) // m for n, m in inside))
            for n, m in inside:
                left[n] -= m * many
            sequences.put(capacity - sum(chosen), many, tuple(inside))
            todo -= many
    for length in np.flatnonzero(left)[::-1]:
        sequences.fill(int(length), int(left[length]))
    return sequences.all()
