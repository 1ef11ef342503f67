"""A word-level generalised suffix automaton over benchmark items.

The automaton accepts every contiguous word sequence that occurs in any item (Blumer et al., "The
smallest automaton recognizing the subwords of a text", 1985). Streaming a text through it yields
the longest match ending at each word, in amortised constant time per word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT_STATE = 0


class SuffixAutomaton:
    """Finds item *windows* in texts. Items and texts are both sequences of word IDs.

    The windows of item ``i`` are its word n-grams of length ``window_sizes[i]``. Once built, the
    automaton is stored in flat arrays that take about 80 bytes per item word.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        transitions, links, lengths = _build_automaton(items)
        self._links = array("i", links)
        self._lengths = array("i", lengths)
        self._first_move, self._words, self._targets = _flatten(
            [edges.items() for edges in transitions]
        )

        windows: dict[int, set[tuple[int, int]]] = {}
        for item_idx, (words, size) in enumerate(zip(items, window_sizes)):
            for state, match_len in self.longest_matches(words, limit=size):
                if match_len == size:
                    windows.setdefault(state, set()).add((size, item_idx))
        states = range(len(transitions))
        windows_by_state = [windows.get(state, ()) for state in states]
        self._first_window, self._sizes, self._items = _flatten(windows_by_state)

        # For each state, the nearest state on its suffix-link path (inclusive) that has a window.
        self._with_window = array("i", [_ROOT_STATE]) * len(transitions)
        for state in sorted(states, key=lengths.__getitem__)[1:]:
            nearest = state if state in windows else self._with_window[links[state]]
            self._with_window[state] = nearest

    def longest_matches(
        self, words: Iterable[int], limit: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield (state, length) of the longest match ending at each word, capped at ``limit``."""
        links, lengths = self._links, self._lengths
        edge_offsets = self._first_move
        edge_words = self._words
        state = match_len = 0
        for word in words:
            if match_len == limit:
                match_len -= 1
                state = links[state] if lengths[links[state]] == match_len else state
            while True:
                end = edge_offsets[state + 1]
                edge_idx = bisect_left(edge_words, word, edge_offsets[state], end)
                if edge_idx < end and edge_words[edge_idx] == word:
                    state = self._targets[edge_idx]
                    match_len = match_len + 1
                    break
                if state == _ROOT_STATE:
                    break
                state = links[state]
                match_len = lengths[state]
            yield state, match_len

    def find_windows(
        self, words: Iterable[int]
    ) -> tuple[list[tuple[int, int]], set[int]]:
        """Return (start, end) of the longest window ending at each word, and all matched items."""
        spans, matched_ranges = [], {}
        for end, (state, match_len) in enumerate(self.longest_matches(words), start=1):
            longest = 0
            while (state := self._with_window[state]) != _ROOT_STATE:
                lo, hi = self._first_window[state], self._first_window[state + 1]
                if (stop := bisect_right(self._sizes, match_len, lo, hi)) > lo:
                    longest = longest or self._sizes[stop - 1]
                    matched_ranges[lo] = max(matched_ranges.get(lo, 0), stop)
                state = self._links[state]
            if longest:
                spans.append((end - longest, end))
        return spans, {
            item_idx
            for lo, stop in matched_ranges.items()
            for item_idx in self._items[lo:stop]
        }


def _build_automaton(
    items: Iterable[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's transitions by word, suffix link and longest substring length."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]

    def add_state(edges: dict[int, int], link: int, length: int) -> int:
        transitions.append(edges)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def follow_or_clone(state: int, word: int) -> int:
        """Follow a transition, cloning its target if that also represents longer substrings."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word], state = clone, links[state]
        return clone

    for words in items:
        last = _ROOT_STATE
        for word in words:
            if word in transitions[last]:
                last = follow_or_clone(last, word)
                continue
            state, last = last, add_state({}, _ROOT_STATE, lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word], state = last, links[state]
            if state >= 0:
                links[last] = follow_or_clone(state, word)
    return transitions, links, lengths


def _flatten(
    pairs_by_state: Sequence[Iterable[tuple[int, int]]],
) -> tuple[array, array, array]:
    """Flatten each state's sorted pairs into CSR layout: offsets and two parallel arrays."""
    keys, values = array("i"), array("i")
    for pairs in pairs_by_state:
        for key, value in sorted(pairs):
            keys.append(key)
            values.append(value)
    return array("i", accumulate(map(len, pairs_by_state), initial=0)), keys, values
