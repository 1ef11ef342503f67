"""A Bloom filter over the windows (word n-grams) of test items, used to skip texts with no match.

It needs a few bytes per item word, compared with eighty for a suffix automaton, so one filter can
prefilter for many automata. There are no false negatives; an undersized filter only has a higher
false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

from tillbook.llm.texts import Words

FILTER_PARTS_SCHEMA = "start long, bits binary, sizes array<long>"

_PART_BYTES = 2**16
_BITS_PER_WINDOW = 12
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


class WindowFilter:
    """A Bloom filter of word n-grams with a fixed size of ``n_bytes`` bytes."""

    def __init__(self, n_bytes: int):
        self._bytes = np.zeros(n_bytes, np.uint8)
        self._sizes: set[int] = set()

    def add(self, items: Words, window_sizes: Sequence[int]) -> None:
        """Add every n-gram of ``window_sizes[i]`` words from each item ``i``."""
        window_size_by_word = np.repeat(window_sizes, np.diff(items.bounds))
        self._sizes.update(np.unique(window_size_by_word).tolist())
        for size, starts, hashes in self._runs(items):
            hashes = hashes[window_size_by_word[starts] == size]
            for _ in range(_BITS_PER_WINDOW):
                hashes = hash_array(hashes)
                np.bitwise_or.at(self._bytes, *self._places(hashes))

    def parts(self) -> pa.RecordBatch:
        """Serialise the filter as rows matching ``FILTER_PARTS_SCHEMA``."""
        starts = range(0, len(self._bytes), _PART_BYTES)
        bits = [self._bytes[start : start + _PART_BYTES].tobytes() for start in starts]
        sizes = pa.array([sorted(self._sizes)] * len(starts), pa.list_(pa.int64()))
        return pa.record_batch({"start": starts, "bits": bits, "sizes": sizes})

    def add_part(self, start: int, bits: bytes, sizes: Sequence[int]) -> None:
        """Merge in one row of :meth:`parts` from a filter of the same size."""
        self._bytes[start : start + len(bits)] |= np.frombuffer(bits, np.uint8)
        self._sizes.update(sizes)

    def suspects(self, texts: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an n-gram from the filter."""
        is_candidate = np.zeros(len(texts.bounds) - 1, bool)
        for _, starts, hashes in self._runs(texts):
            for _ in range(_BITS_PER_WINDOW):
                hashes = hash_array(hashes)
                byte_indices, bit_masks = self._places(hashes)
                is_set = (self._bytes[byte_indices] & bit_masks) > 0
                starts, hashes = starts[is_set], hashes[is_set]
            is_candidate[np.searchsorted(texts.bounds, starts, side="right") - 1] = True
        return is_candidate

    def _runs(self, texts: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, starts, hashes) per window size in use, for n-grams within a single text."""
        word_hashes = hash_array(texts.vocabulary.to_numpy(False), categorize=False)[
            texts.codes
        ]
        remaining_words = texts.bounds[1:][texts.owners] - np.arange(len(word_hashes))
        hashes = word_hashes
        for size in range(1, max(self._sizes, default=0) + 1):
            if size in self._sizes:
                starts = np.flatnonzero(remaining_words >= size)
                yield size, starts, hashes[starts]
            hashes = hashes[:-1] * _ROLLING_HASH_MULTIPLIER + word_hashes[size:]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 3) % len(self._bytes), 1 << (hashes & 7).astype(np.uint8)


def merged_parts(parts: pa.Table) -> pa.Table:
    """Merge filter parts with the same ``start`` into a single row using bitwise OR."""
    bits = np.bitwise_or.reduce(
        [np.frombuffer(x, np.uint8) for x in parts["bits"].to_pylist()]
    )
    sizes = sorted(set().union(*parts["sizes"].to_pylist()))
    return pa.table(
        [parts["start"][:1], [bits.tobytes()], [sizes]], schema=parts.schema
    )
