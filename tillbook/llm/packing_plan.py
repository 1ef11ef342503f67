"""Plan which chunk lengths are packed into the same sequence, using only the length histogram.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination", 2021: enumerate the patterns of a few lengths that fill a sequence, solve for
their repeat counts by non-negative least squares, round, and pack the remainder by best fit.

Long sequences would have too many exact-length patterns, so patterns are fitted on length buckets,
and the last two slots of each are then filled with the best-fitting exact lengths. Run time, memory
and plan size depend on the sequence length, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

NUM_LENGTH_BUCKETS = 128
MAX_CHUNKS_PER_PATTERN = 4


class Layout(NamedTuple):
    """``repeats`` sequences with the same (length, chunk count) runs and ``room`` unused tokens."""

    room: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot for every chunk in a {length: count} histogram."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    pool = _ChunkPool(histogram)
    layouts = [
        layout
        for pattern, repeats in fit_patterns(histogram, capacity)
        for layout in _fill_pattern(pattern, repeats, pool, capacity)
    ]
    return _best_fit_decreasing(pool.counts, layouts, capacity)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[range], int]]:
    """Return (length buckets, repeats) for the mix of patterns that best fits the histogram.

    Residuals are weighted by length, since short leftover chunks are easier to pack than long ones.
    """
    n_buckets = min(NUM_LENGTH_BUCKETS, capacity)
    midpoints = np.arange(1, n_buckets + 2) * capacity / n_buckets
    edges = np.ceil(midpoints - capacity / n_buckets / 2).astype(int).tolist()
    buckets = [range(low, high) for low, high in zip(edges, edges[1:])]
    patterns = list(_integer_partitions(n_buckets, n_buckets, MAX_CHUNKS_PER_PATTERN))
    weights = np.sqrt(midpoints[:-1])
    packing_matrix = np.zeros((n_buckets, len(patterns)))
    for index, sizes in enumerate(patterns):
        packing_matrix[:, index] = (
            np.bincount(sizes, minlength=n_buckets + 1)[1:] * weights
        )
    bucket_counts = np.array(
        [sum(histogram.get(length, 0) for length in bucket) for bucket in buckets]
    )
    repeats = np.floor(
        non_negative_least_squares(packing_matrix, bucket_counts * weights) + 1e-6
    )
    return [
        ([buckets[size - 1] for size in patterns[index]], int(repeats[index]))
        for index in np.flatnonzero(repeats)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise |matrix @ x - target| subject to x >= 0 with the Lawson-Hanson active set method."""
    active, values = np.empty(0, int), np.empty(0)
    tolerance = 1e-9 * np.abs(target @ matrix).max()
    for _ in range(20 * len(target)):
        gradient = (target - matrix[:, active] @ values) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active, values = np.append(active, gradient.argmax()), np.append(values, 0)
        while (
            unconstrained := np.linalg.lstsq(matrix[:, active], target)[0]
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            steps = values[infeasible] / (
                values[infeasible] - unconstrained[infeasible]
            )
            values = np.maximum(values + steps.min() * (unconstrained - values), 0)
            active, values = (
                np.delete(x, infeasible[steps.argmin()]) for x in (active, values)
            )
        values = unconstrained
    return np.bincount(active, values, matrix.shape[1])


class _ChunkPool:
    """Counts, by length, of the chunks not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = {length: count for length, count in histogram.items() if count}
        self._lengths = sorted(self.counts)

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the largest length up to ``max_length`` with an unreserved chunk, or 0 if none."""
        for position in reversed(range(bisect_right(self._lengths, max_length))):
            if self.counts[length := self._lengths[position]] > reserved[length]:
                return length
        return 0

    def best_pair(
        self, bucket: range, free_space: int, reserved: Counter
    ) -> tuple[int, ...]:
        """Return the pair of available lengths that best fills ``free_space``.

        The first comes from ``bucket``. The second can be any length, and is 0 if none fits.
        """
        pairs = (
            (length, self.longest(free_space - length, reserved + Counter([length])))
            for length in reversed(bucket)
            if length <= free_space and self.counts.get(length, 0) > reserved[length]
        )
        return max(pairs, key=sum, default=())

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` chunks of the given length from the pool."""
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length]
            self._lengths.remove(length)


def _integer_partitions(
    total: int, max_value: int, max_parts: int
) -> Iterator[tuple[int, ...]]:
    """Yield the descending partitions of ``total`` with at most ``max_parts`` parts.

    No part exceeds ``max_value``.
    """
    if total == 0:
        yield ()
    elif total <= max_value * max_parts:
        for first in range(min(total, max_value), 0, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, first, max_parts - 1)
            )


def _fill_pattern(
    pattern: list[range], repeats: int, pool: _ChunkPool, capacity: int
) -> Iterator[Layout]:
    """Yield layouts that fill a pattern up to ``repeats`` times, while suitable chunks remain."""
    while repeats:
        selected, free_space = Counter(), capacity
        for bucket in pattern[:-2]:
            if length := pool.longest(min(bucket[-1], free_space), selected):
                selected[length] += 1
                free_space -= length
        last_pair = pool.best_pair(pattern[-2:][0], free_space, selected)
        selected.update(filter(None, last_pair))
        free_space -= sum(last_pair)
        if not last_pair or max(selected) < pattern[0].start:
            return
        n_sequences = min(
            repeats, *(pool.counts[length] // n for length, n in selected.items())
        )
        for length, n in selected.items():
            pool.take(length, n * n_sequences)
        repeats -= n_sequences
        yield Layout(free_space, n_sequences, tuple(selected.items()))


def _best_fit_decreasing(
    remaining: Mapping[int, int], layouts: list[Layout], capacity: int
) -> list[Layout]:
    """Pack the remaining chunks by best-fit decreasing, filling identical sequences in bulk."""
    layouts = sorted(layouts)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            position = bisect_left(layouts, length, key=lambda layout: layout.room)
            is_new = position == len(layouts)
            target = Layout(capacity, count, ()) if is_new else layouts.pop(position)
            per_sequence = min(target.room // length, count)
            n_sequences = min(target.repeats, count // per_sequence)
            insort(
                layouts,
                Layout(
                    target.room - per_sequence * length,
                    n_sequences,
                    (*target.runs, (length, per_sequence)),
                ),
            )
            if not is_new and n_sequences < target.repeats:
                insort(layouts, target._replace(repeats=target.repeats - n_sequences))
            count -= per_sequence * n_sequences
    return layouts
