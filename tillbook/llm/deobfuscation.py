"""Restore words obfuscated by leetspeak, letter spacing or elongation.

Obfuscation is modelled as a noisy channel over the intended characters. Each suspicious token is
expanded into a lattice of candidates, and the Viterbi algorithm finds the most likely path under
the channel model and a character language model trained on the corpus. Any other token has a
single-path lattice and passes through unchanged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.llm.frequencies import ngram_counts, word_counts
from tillbook.llm.texts import (
    SPACE,
    Words,
    byte_to_char_offsets,
    runs,
    from_utf8_buffers,
    to_utf8_buffers,
)

NGRAM_ORDER = 5

# Maps each digit or symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Channel model costs, as negative log probabilities.
HOMOGLYPH_COST = 2.0
SYMBOL_INSERTION_COST = 6.0
DOUBLING_COST = 5.0
ELONGATION_COST = 2.0
LETTER_SPACING_COST = 0.5
WORD_SPLIT_COST = 5.0

_SEPARATORS = " .-_*~/"
_MIN_SPACED_LETTERS = 3
_CACHE_SIZE = 300_000
# A homoglyph before a letter, a non-punctuation homoglyph after one, or a separator in a word.
_OBFUSCATION_PATTERN = r"[0-9@$€!|+(*]\pL|\pL[0-9@$€]|[\pL0-9@$€][ .\-_*~/]+[\pL@$€]"
_AMBIGUOUS_RUN_PATTERN = re.compile(r"(.)\1+|[\W\d_]", re.DOTALL)

Candidate = tuple[str, float]


class Decoder:
    """A Viterbi decoder backed by a character n-gram model with back-off."""

    def __init__(self, counts: Mapping[str, int], order: int = NGRAM_ORDER):
        self._counts, self._order = dict(counts), order
        history_counts = Counter()
        distinct_successors = Counter()
        for ngram, count in counts.items():
            history_counts[ngram[:-1]] += count
            distinct_successors[ngram[:-1]] += 1
        # Witten-Bell smoothing: a history's back-off weight is its number of distinct successors.
        self._histories = {
            h: (distinct_successors[h], total + distinct_successors[h])
            for h, total in history_counts.items()
        }
        self._steps: dict[str, tuple[float, str]] = {}
        self._decoded: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts, which must be non-null, and decode every suspicious token."""
        data, bounds = to_utf8_buffers(pc.utf8_lower(texts))
        tokens = Words.between(data, bounds, _find_token_boundaries(data, bounds))
        is_suspicious = _is_possibly_obfuscated(tokens.vocabulary)
        decoded = map(
            self.decode, tokens.vocabulary.filter(is_suspicious).to_numpy(False)
        )
        decoded = pa.array(list(decoded), tokens.vocabulary.type)
        restored = pc.replace_with_mask(tokens.vocabulary, is_suspicious, decoded)
        data, token_bounds = to_utf8_buffers(restored.take(tokens.codes))
        return from_utf8_buffers(data, token_bounds[tokens.bounds])

    def decode(self, token: str) -> str:
        """Return the most likely decoding of a lowercase token, keeping trailing whitespace."""
        if (decoded := self._decoded.get(token)) is None:
            if len(self._decoded) > _CACHE_SIZE:
                self._decoded.clear()
            stripped = token.rstrip()
            decoded = self._viterbi(stripped) + token[len(stripped) :]
            if len(token) < 64:
                self._decoded[token] = decoded
        return decoded

    def cost(self, text: str) -> float:
        """Return the negative log probability of the words in a text."""
        return self._advance(" ", f"{text} ")[0]

    def _viterbi(self, token: str) -> str:
        """Decode a token, keeping the lowest-cost path per model state as a linked list."""
        paths: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        for candidates in build_lattice(token):
            if len(paths) == len(candidates) == 1 and candidates[0][0].isalpha():
                # Skip scoring when there is no competing path.
                [(history, (_, path))], [(segment, _)] = paths.items(), candidates
                paths = {(history + segment)[1 - self._order :]: (0.0, (segment, path))}
                continue
            next_paths: dict[str, tuple[float, tuple]] = {}
            for history, (cost, path) in paths.items():
                for segment, channel_cost in candidates:
                    model_cost, state = self._advance(history, segment)
                    total = cost + channel_cost + model_cost
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = (total, (segment, path))
            paths = next_paths
        _, path = paths[
            min(paths, key=lambda h: paths[h][0] + self._advance(h, " ")[0])
        ]
        backtrace = []
        while path:
            segment, path = path
            backtrace.append(segment)
        return "".join(reversed(backtrace))

    def _advance(self, history: str, text: str) -> tuple[float, str]:
        """Return the cost of ``text`` given ``history``, and the updated history."""
        total = 0.0
        for character in text:
            cost, history = self._steps.get(history + character) or self._step(
                history, character
            )
            total += cost
        return total, history

    def _step(self, history: str, character: str) -> tuple[float, str]:
        """Compute and cache one character's (cost, next history). Non-letters end the word."""
        if character.isalpha():
            ngram = history + character
            transition = -math.log(self._probability(ngram)), ngram[1 - self._order :]
        else:
            transition = (
                0.0 if history == " " else -math.log(self._probability(f"{history} "))
            ), " "
        if len(self._steps) > _CACHE_SIZE:
            self._steps.clear()
        self._steps[history + character] = transition
        return transition

    def _probability(self, ngram: str) -> float:
        """Return the smoothed probability of an n-gram's last character given its history."""
        backoff_prob = self._probability(ngram[1:]) if len(ngram) > 1 else 1e-3
        backoff_weight, total = self._histories.get(ngram[:-1], (1, 1))
        return (self._counts.get(ngram, 0) + backoff_weight * backoff_prob) / total


def fit_decoder(docs: DataFrame, order: int = NGRAM_ORDER) -> Decoder:
    """Fit a decoder on the character n-gram counts of all documents, without pruning."""
    ngrams = (
        ngram_counts(word_counts(docs, lit("")), order).select("term", "n").toArrow()
    )
    return Decoder(
        dict(zip(ngrams["term"].to_pylist(), ngrams["n"].to_pylist())), order
    )


def build_lattice(token: str) -> Iterator[Sequence[Candidate]]:
    """Yield the candidate decodings and their channel costs for each segment of a token."""
    pos = 0
    for run in _AMBIGUOUS_RUN_PATTERN.finditer(token):
        start, end = run.span()
        if start > pos:
            yield [(token[pos:start], 0.0)]
        within_token = start > 0 and end < len(token)
        yield _get_run_candidates(
            run[0], within_token, start < 2 or token[start - 2] in _SEPARATORS
        )
        pos = end
    if pos < len(token):
        yield [(token[pos:], 0.0)]


@lru_cache(maxsize=1024)
def _get_run_candidates(
    run: str, within_token: bool, after_single_letter: bool
) -> Sequence[Candidate]:
    """Return the candidates for a repeated letter, or for a run of one digit or symbol."""
    character = run[0]
    if character.isalpha():
        return _get_repetition_candidates(character, len(run), 0.0)
    is_insertion = character in HOMOGLYPHS and (within_token or character not in "!(*")
    candidates = [(run, SYMBOL_INSERTION_COST if is_insertion else 0.0)]
    for letter in HOMOGLYPHS.get(character, ""):
        candidates += _get_repetition_candidates(
            letter, len(run), HOMOGLYPH_COST * len(run)
        )
    if within_token and character in _SEPARATORS:
        candidates.append(
            ("", LETTER_SPACING_COST if after_single_letter else WORD_SPLIT_COST)
        )
    return candidates


def _get_repetition_candidates(
    letter: str, run_length: int, cost: float
) -> list[Candidate]:
    """Return candidates that keep a letter run as is or collapse it to two letters or one."""
    penalty = DOUBLING_COST if run_length == 2 else ELONGATION_COST
    return [
        (letter * run_length, cost),
        *((letter * n, cost + penalty) for n in (2, 1) if n < run_length),
    ]


def _find_token_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of token boundaries.

    Tokens include their trailing whitespace, and a letter-spaced word ("w o r d") is one token.
    """
    starts, ends = runs(data > SPACE, bounds)
    is_single_char = (
        byte_to_char_offsets(data, ends) - byte_to_char_offsets(data, starts) == 1
    )
    joins_next = (
        is_single_char[1:] & is_single_char[:-1] & (data[starts[1:] - 1] == SPACE)
    )
    run_starts, run_ends = runs(joins_next, np.array([0]))
    joins_next[joins_next] = np.repeat(
        run_ends - run_starts >= _MIN_SPACED_LETTERS - 1, run_ends - run_starts
    )
    # The last letter of a letter-spaced word may be followed by punctuation.
    is_punctuated_char = (ends - starts == 2) & np.isin(data[ends - 1], list(b".,;:!?"))
    joins_next[1:] |= joins_next[:-1] & is_punctuated_char[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts] = True
    is_boundary[starts[1:][joins_next]] = False
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _is_possibly_obfuscated(tokens: pa.Array) -> pa.Array:
    """Return a mask of tokens that match the obfuscation pattern or repeat a letter."""
    data, bounds = to_utf8_buffers(tokens)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_repeat = np.append(
        False, (code_points[1:] == code_points[:-1]) & (code_points[1:] >= ord("a"))
    )
    starts = byte_to_char_offsets(data, bounds[:-1])
    is_repeat[starts] = False
    has_repeat = pa.array(np.logical_or.reduceat(is_repeat, starts))
    return pc.or_(has_repeat, pc.match_substring_regex(tokens, _OBFUSCATION_PATTERN))
