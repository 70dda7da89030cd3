"""Packing token sequences into as few fixed-length bins as possible.

Which documents share a bin depends only on their lengths, and there are at most
as many different lengths as a bin has places. So the search works on the count
of each length, a summary whose size does not grow with the corpus, and yields
patterns of lengths with the number of bins that follow them. Documents then find
their place by their rank among the documents of the same length, in parallel.

The search is bin completion: take the largest length left, complete its bin, and
branch on how. The first descent takes the best fit each time and serves as
incumbent. From its last bins back, every completion is then tried that no other one
dominates and that wastes no more than a better packing may waste in all. The search
ends when nothing is left to try, when the packing meets the volume bound, or after a
given number of steps, and returns the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Filling = tuple[int, ...]


@dataclass(frozen=True)
class Pattern:
    """``bins`` bins that hold these lengths, largest first."""

    lengths: Filling
    bins: int


def _best_pairs(lengths: np.ndarray, left: np.ndarray, room: int, most: int) -> list[Filling]:
    """The fullest fillings of one or two lengths (ascending, with ``left`` of each) for ``room``."""
    size = int(np.searchsorted(lengths, room, "right"))
    if not size:
        return []
    first = lengths[:size]
    at = np.searchsorted(lengths, np.minimum(room - first, first), "right") - 1
    single = (at >= 0) & (lengths[np.maximum(at, 0)] == first) & (left[:size] < 2)
    at = at - single
    second = np.where(at >= 0, lengths[np.maximum(at, 0)], 0)
    total = first + second
    chosen = np.lexsort((-first, -total))[:most]
    return [(int(first[i]), int(second[i])) if second[i] else (int(first[i]),) for i in chosen]


def best_fit(counts: np.ndarray, room: int) -> Filling:
    """The fullest filling for ``room`` by a quick search; ``counts[n]`` pieces of length n are left.

    While the room takes several of the largest lengths, these go in first; the
    last places, up to three lengths, are searched.
    """
    lengths = np.flatnonzero(counts)
    prefix: list[int] = []
    left = counts[lengths].copy()
    while len(lengths):
        top = int(np.searchsorted(lengths, room, "right"))
        if not top or 3 * int(lengths[top - 1]) > room:
            break
        copies = min(int(left[top - 1]), max(1, room // int(lengths[top - 1]) - 2))
        prefix += [int(lengths[top - 1])] * copies
        room -= copies * int(lengths[top - 1])
        left[top - 1] -= copies
        keep = left > 0
        lengths, left = lengths[keep], left[keep]
    found = []
    for head in _best_pairs(lengths, left, room, 16):
        if sum(head) < room:  # a third length may fit
            rest = left.copy()
            for n in head:
                rest[np.searchsorted(lengths, n)] -= 1
            more = _best_pairs(lengths[rest > 0], rest[rest > 0], room - sum(head), 1)
            head = (*head, *(more[0] if more else ()))
        found.append(tuple(sorted((*prefix, *head), reverse=True)))
    return max(found, key=lambda f: (sum(f), f)) if found else tuple(prefix)


def _dominated(filling: list[tuple[int, int]], spare: int, outside: int) -> bool:
    """Whether a length outside could replace some of ``filling``, or join it, and leave less or easier pieces over.

    Sets of lengths are the bits of a number. A length replaces lengths that add up
    to no more than itself and at most ``spare`` less; one equal length is no change.
    """
    sums, of_several = 1, 0
    for length, copies in filling:
        for _ in range(copies):
            of_several |= (of_several | (sums & ~1)) << length
            sums |= sums << length
    reach, width = sums << 1 if spare else 0, 1
    while width < spare:
        step = min(width, spare - width)
        reach |= reach << step
        width += step
    return bool((reach | of_several) & outside)


def undominated(counts: np.ndarray, room: int, waste: int) -> Iterator[Filling | None]:
    """Every undominated filling of ``room`` that leaves at most ``waste``, larger lengths first.

    Gives None for each step that led to no filling, so that the caller can stop.
    """
    lengths = [int(n) for n in np.flatnonzero(counts[: room + 1])[::-1]]
    have = [int(counts[n]) for n in lengths]
    below = np.append(np.cumsum((np.array(lengths, np.int64) * have)[::-1])[::-1], 0).tolist()
    everything = sum(1 << n for n in lengths)

    def extend(begin: int, chosen: list[tuple[int, int]], left: int) -> Iterator[Filling | None]:
        for i in range(max(begin, bisect_left(lengths, -left, key=lambda n: -n)), len(lengths)):
            if below[i] < left - waste:
                break
            for copies in range(min(have[i], left // lengths[i]), 0, -1):
                yield from extend(i + 1, [*chosen, (lengths[i], copies)], left - copies * lengths[i])
        outside = everything
        for length, copies in chosen:
            if copies == counts_of[length]:
                outside &= ~(1 << length)
        good = left <= waste and not _dominated(chosen, left, outside)
        yield tuple(n for n, copies in chosen for _ in range(copies)) if good else None

    counts_of = dict(zip(lengths, have))
    return extend(0, [], room)


class _Search:
    """The bins taken so far, as (filling, bins in a row, other completions not yet tried)."""

    def __init__(self, counts: np.ndarray, size: int):
        self.counts, self.size = np.array(counts, np.int64), size
        self.counts[0] = 0
        self.volume = int((self.counts * np.arange(len(self.counts))).sum())
        self.bins = 0
        self.path: list[tuple[Filling, int, Iterator[Filling | None] | None]] = []

    def bound(self) -> int:
        return self.bins + -(-self.volume // self.size)

    def _change(self, filling: Filling, bins: int) -> None:
        used, copies = np.unique(filling, return_counts=True)
        self.counts[used] -= bins * copies
        self.bins += bins
        self.volume -= bins * sum(filling)

    def take(self, filling: Filling, bins: int, others: Iterator[Filling | None] | None = None) -> None:
        self._change(filling, bins)
        self.path.append((filling, bins, others))

    def take_best_fit(self) -> None:
        """Complete the largest length's bin by best fit, as many times as the pieces allow."""
        largest = int(np.flatnonzero(self.counts)[-1])
        self.counts[largest] -= 1
        filling = (largest, *best_fit(self.counts, self.size - largest))
        self.counts[largest] += 1
        used, copies = np.unique(filling, return_counts=True)
        self.take(filling, int((self.counts[used] // copies).min()))

    def undo(self) -> tuple[Filling, Iterator[Filling | None] | None]:
        """Take back the last bin."""
        filling, bins, others = self.path.pop()
        self._change(filling, -1)
        if bins > 1:
            self.path.append((filling, bins - 1, None))
        return filling, others

    def completions(self, waste: int) -> Iterator[Filling | None]:
        largest = int(np.flatnonzero(self.counts)[-1])
        left = self.counts.copy()
        left[largest] -= 1
        return (f if f is None else (largest, *f) for f in undominated(left, self.size - largest, waste))


def plan_bins(counts: np.ndarray, size: int, budget: int = 20_000) -> list[Pattern]:
    """Patterns that hold all pieces; ``counts[n]`` is the number of pieces of length n (1 to ``size``).

    ``budget`` bounds the steps after the first complete packing. Within it the
    number of bins is the smallest possible.
    """
    search = _Search(counts, size)
    least = search.bound()
    while search.volume:
        search.take_best_fit()
    best, best_bins, steps = [Pattern(f, n) for f, n, _ in search.path], search.bins, 0
    while best_bins > least and search.path:
        tried, others = search.undo()
        if search.bound() >= best_bins:
            continue
        if others is None:
            waste = (best_bins - 1 - search.bins) * size - search.volume
            others = (f for f in search.completions(waste) if f is None or sorted(f) != sorted(tried))
        for filling in others:
            steps += 1
            if filling or steps > budget:
                break
        else:
            continue
        if steps > budget:
            break
        search.take(filling, 1, others)
        while search.volume and search.bound() < best_bins:
            search.take_best_fit()
            steps += 1
        if not search.volume and search.bins < best_bins:
            best, best_bins = [Pattern(f, n) for f, n, _ in search.path], search.bins
    return best


class Places:
    """Finds (bin, offset) by a piece's length and its rank among the pieces of that length."""

    def __init__(self, patterns: list[Pattern]):
        rows, ranks, first_bin = [], {}, 0
        for pattern in patterns:
            offset = 0
            lengths, copies = np.unique(np.array(pattern.lengths), return_counts=True)
            for length, n in zip(lengths[::-1].tolist(), copies[::-1].tolist()):
                rank = ranks.get(length, 0)
                rows.append((length << 40 | rank, rank, first_bin, n, offset))
                ranks[length] = rank + n * pattern.bins
                offset += n * length
            first_bin += pattern.bins
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys, self.rank, self.bin, self.copies, self.offset = np.ascontiguousarray(table.T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.keys, length << 40 | rank, "right") - 1
        behind = rank - self.rank[row]
        return self.bin[row] + behind // self.copies[row], self.offset[row] + behind % self.copies[row] * length
