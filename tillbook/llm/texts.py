"""Vectorised tokenisation of text batches into words and character n-grams.

Ragged arrays are stored as a flat array plus ``bounds`` offsets: segment ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between(
        cls, data: np.ndarray, text_bounds: np.ndarray, split_offsets: np.ndarray
    ) -> Words:
        """Split into words at ascending byte offsets, which must include the text bounds."""
        return cls._of(
            from_utf8_buffers(data, split_offsets),
            text_bounds,
            split_offsets[:-1],
            split_offsets[1:],
        )

    @classmethod
    def where(
        cls, data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Extract each maximal run of bytes selected by ``word_mask`` as a word."""
        starts, ends = runs(word_mask, text_bounds)
        words_and_gaps = from_utf8_buffers(
            data, np.append(np.stack([starts, ends], axis=1), len(data))
        )
        return cls._of(
            words_and_gaps.take(2 * np.arange(len(starts))), text_bounds, starts, ends
        )

    @classmethod
    def _of(
        cls,
        words: pa.Array,
        text_bounds: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Words:
        encoded = words.dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.bounds)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and bounds of an array of non-null strings."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_utf8_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and bounds; the inverse of :func:`to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the given byte ranges as a string array."""
    positions, bounds = expand_ranges(starts, ends)
    return from_utf8_buffers(data[positions], bounds)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to their bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into a flat array of integers and its bounds."""
    bounds = lengths_to_bounds(ends - starts)
    positions = np.repeat(starts - bounds[:-1], ends - starts)
    positions += np.arange(bounds[-1])
    return positions, bounds


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values within each segment."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to character offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(_is_continuation_byte(data)), byte_offsets
    )


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, defined as runs of letters and combining marks."""
    lowercased = pc.utf8_lower(texts)
    data, bounds = to_utf8_buffers(lowercased)
    word_mask = (data >= ord("a")) & (data <= ord("z"))
    is_multibyte = data >= 0x80
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    word_mask[is_multibyte] = np.repeat(
        _letter_and_mark_mask()[code_points], byte_widths
    )
    return Words.where(data, bounds, word_mask)


def character_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of words padded with a space at each end, and each n-gram's word index."""
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    data, bounds = to_utf8_buffers(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    char_starts = np.append(np.flatnonzero(~_is_continuation_byte(data)), len(data))
    bounds = byte_to_char_offsets(data, bounds)
    ngram_starts, ngram_bounds = expand_ranges(
        bounds[:-1], np.maximum(bounds[1:] - n + 1, bounds[:-1])
    )
    return extract_substrings(
        data, char_starts[ngram_starts], char_starts[ngram_starts + n]
    ), owners(ngram_bounds)


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each string's index in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=vocabulary.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@cache
def _letter_and_mark_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)
