"""Encode full texts with a ``tokenizers`` file, caching the tokens of each distinct word.

Common tokenizers never emit a token that crosses the start of a word, so a text can be split there
and its encoding assembled from cached per-word results. This gives the same ids and offsets several
times faster. Splitting is disabled if a probe text shows that it changes the tokenizer's output.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.corpus import prepare_workers
from tillbook.llm.texts import (
    SPACE,
    Words,
    byte_to_char_offsets,
    lookup_indices,
    expand_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)

# Per-worker cache size limit. Above it, the newer half is evicted, as those words are rarer.
REMEMBERED_BYTES = 48 * 2**20

# The tokenizer uses about 1 KB of memory per word passed in a single call.
_WORDS_PER_CALL = 1024

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = (
    "It's  one, two.\n\nThree 1234 ,\t  été.Σ ΟΣ.Σ ́x!\r\n  e.g. 'll 漢字 。 end. "
)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, where text ``i`` covers ``bounds[i]:bounds[i + 1]``.

    ``spans`` holds (start, end) character offsets relative to the start of the batch.
    """

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_with(self, end_id: int) -> Tokens:
        """Return the token ids with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return Tokens(ids, self.bounds + np.arange(len(self.bounds)))


class Encoder:
    """A tokenizer loaded from JSON, with special tokens, padding and truncation disabled."""

    def __init__(self, definition: bytes, with_spans: bool = False):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._memory = _WordTokenCache(self._tokenizer, with_spans)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in added_tokens),
            ]
        ] = False
        self._cuts_words = True
        self._cuts_words = self._encodes_like_tokenizer(
            "  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts."""
        data, text_bounds = to_utf8_buffers(texts)
        words = Words.between(data, text_bounds, self._cuts(data, text_bounds))
        tokens = self._memory.tokens_of(words)
        if tokens.spans is not None:
            word_starts = byte_to_char_offsets(data, words.starts)
            tokens.spans[:] += np.repeat(word_starts, np.diff(tokens.bounds))[:, None]
        return Tokens(tokens.ids, tokens.bounds[words.bounds], tokens.spans)

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets that split the texts into independently encoded segments."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            previous, current = data[:-1], data[1:]
            is_whitespace = (current == SPACE) | (current == ord("\n"))
            is_punctuation = (current == ord(".")) | (current == ord(","))
            is_boundary[1:-1] = is_whitespace & (previous > SPACE) & (previous < 0x7F)
            is_boundary[1:-1] |= (
                is_punctuation & (previous >= ord("a")) & (previous <= ord("z"))
            )
            is_boundary[:-2] |= (previous == SPACE) & self._opens_word[current]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _encodes_like_tokenizer(self, text: str) -> bool:
        actual = self.encode(pa.array([text]))
        expected = self._tokenizer.encode(text, add_special_tokens=False)
        spans_match = actual.spans is None or np.array_equal(
            actual.spans, expected.offsets
        )
        return spans_match and actual.ids.tolist() == expected.ids


class _WordTokenCache:
    """Per-worker cache of words and their tokens, stored in flat arrays that grow in place."""

    def __init__(self, tokenizer: Tokenizer, with_spans: bool):
        self._tokenizer = tokenizer
        self._with_spans = with_spans
        self._text = array("B")
        self._text_bounds = array("q", [0])
        self._ids = array("I")
        self._spans = array("i")
        self._bounds = array("q", [0])

    def tokens_of(self, words: Words) -> Tokens:
        """Return the tokens of each word, with spans relative to the start of that word."""
        cache_indices = self._entries(words.vocabulary)[words.codes]
        token_indices, bounds = expand_ranges(
            *np.asarray(self._bounds)[[cache_indices, cache_indices + 1]]
        )
        spans = (
            np.asarray(self._spans).reshape(-1, 2).take(token_indices, 0)
            if self._with_spans
            else None
        )
        return Tokens(np.asarray(self._ids)[token_indices], bounds, spans)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        buffers = self._text, self._text_bounds, self._ids, self._spans, self._bounds
        if sum(len(buffer) * buffer.itemsize for buffer in buffers) > REMEMBERED_BYTES:
            self._keep_first(len(self._bounds) // 2)
        # Hashing the batch's words is cheaper than hashing the whole cache.
        batch_indices = lookup_indices(
            from_utf8_buffers(self._text, self._text_bounds), words
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(batch_indices) + np.arange(len(misses))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            self._add(words.take(misses[start : start + _WORDS_PER_CALL]))
        return cache_indices

    def _add(self, words: pa.Array) -> None:
        encoding = self._tokenizer.encode(
            words.to_numpy(False).tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        data, bounds = to_utf8_buffers(words)
        self._text_bounds.frombytes((len(self._text) + bounds[1:]).tobytes())
        self._text.frombytes(data.tobytes())
        self._bounds.frombytes((len(self._ids) + token_counts.cumsum()).tobytes())
        self._ids.fromlist(encoding.ids)
        if self._with_spans:
            self._spans.extend(chain.from_iterable(encoding.offsets))

    def _keep_first(self, count: int) -> None:
        del self._text_bounds[count + 1 :], self._bounds[count + 1 :]
        del self._text[self._text_bounds[-1] :], self._ids[self._bounds[-1] :]
        del self._spans[2 * self._bounds[-1] :]


@dataclass
class _DistributedTokenizer:
    """A broadcast tokenizer definition that is lazily loaded once per worker."""

    definition: bytes
    with_spans: bool

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition, self.with_spans)


def shared_encoder(
    spark: SparkSession, path: str, with_spans: bool = False
) -> Callable[[], Encoder]:
    """Return a getter for the worker's :class:`Encoder`. Only the driver reads the file."""
    prepare_workers(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        _DistributedTokenizer(Path(path).read_bytes(), with_spans)
    )
    return lambda: broadcast_tokenizer.value.encoder


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def ids_as_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise ragged token ids as binary values of little-endian unsigned 32-bit integers."""
    return from_utf8_buffers(ids.astype("<u4", copy=False), bounds * 4).cast(
        pa.binary()
    )
