"""A word-level generalised suffix automaton over benchmark items (Blumer et al., 1987)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from lendlake.llm.spans import Span


class BenchmarkItem(NamedTuple):
    """A benchmark item. A text containing any `window` consecutive words of it is contaminated."""

    item_id: str
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """Match every word n-gram of every item, using at most two states per word.

    A state represents the n-grams that share the same set of end positions. Its suffix link points
    to the state of their longest suffix that also ends at other positions.
    """

    def __init__(self, items: Sequence[BenchmarkItem]) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)
        self._owners = self._window_owners(items)
        self._windows = self._windows_by_state()

    def scan(self, words: Iterable[bytes]) -> tuple[int, list[Span], set[str]]:
        """Return the longest match length, word spans of matched windows, and matched item ids."""
        transitions = self._moves
        link = self._link
        max_length = self._longest
        windows = self._windows
        vocabulary = transitions[0]
        state = length = longest_match = 0
        spans, matched_windows = [], set()
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                length = max_length[state]
            state = transitions[state][word]
            length += 1
            if length > longest_match:
                longest_match = length
            for window in windows[state]:
                if window[1] <= length:
                    spans.append((end - window[1], end))
                    matched_windows.add(window)
        return (
            longest_match,
            spans,
            set().union(*(self._owners[window] for window in matched_windows)),
        )

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the current prefix by `word` and return its state, creating it if needed."""
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Follow a transition, cloning the target state if it also represents longer n-grams."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _window_owners(
        self, items: Sequence[BenchmarkItem]
    ) -> dict[tuple[int, int], list[str]]:
        """Map each window, identified by (state, length), to the ids of the items containing it."""
        item_ids_by_window = defaultdict(list)
        for item in items:
            state, window_states = 0, set()
            for words_read, word in enumerate(item.words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= item.window:
                    state = self._link[state]
                if words_read >= item.window:
                    window_states.add(state)
            for state in window_states:
                item_ids_by_window[state, item.window].append(item.item_id)
        return dict(item_ids_by_window)

    def _windows_by_state(self) -> list[tuple[tuple[int, int], ...]]:
        """Return each state's windows, including those inherited through suffix links."""
        windows: list[tuple] = [()] * len(self._link)
        for window in self._owners:
            windows[window[0]] += (window,)
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            windows[state] += windows[self._link[state]]
        return windows
