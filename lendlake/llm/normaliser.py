"""SentencePiece text normalisation that tracks the source offset of each byte."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lendlake.llm.batches import ranges

SPACE = ord(" ")
SPACE_MARK = np.frombuffer("▁".encode(), np.uint8)


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie of patterns, then replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(
        self, text: bytes, protected: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the rules by leftmost-longest match, leaving `protected` strings unchanged.

        Returns the rewritten bytes and the source offset of each.
        """
        data = np.frombuffer(text, np.uint8)
        starts, widths = _locate_characters(data)
        match_lengths, repl_starts = self._longest_rules(data, starts)
        for symbol in sorted(protected, key=len):
            for index in np.flatnonzero(data[starts] == symbol[0]):
                if text.startswith(symbol, starts[index]):
                    match_lengths[index], repl_starts[index] = len(symbol), -1
        match_lengths = np.maximum(match_lengths, widths)

        selected = np.ones(len(starts), bool)
        for index in np.flatnonzero(match_lengths > widths):
            if selected[index]:
                selected[
                    index
                    + 1 : np.searchsorted(starts, starts[index] + match_lengths[index])
                ] = False
        starts = starts[selected]
        match_lengths = match_lengths[selected]
        repl_starts = repl_starts[selected]

        is_replaced = repl_starts >= 0
        repl_ends = self._terminators[np.searchsorted(self._terminators, repl_starts)]
        sizes = np.where(is_replaced, repl_ends - repl_starts, match_lengths)
        buffer = np.concatenate([data, self._replacements])
        byte_indices = ranges(
            np.where(is_replaced, len(data) + repl_starts, starts), sizes
        )
        return buffer[byte_indices], np.repeat(starts, sizes)

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest matching rule at each start offset with a vectorised trie traversal.

        Returns the match lengths in bytes and the replacement offsets (-1 if no rule matches).
        """
        match_lengths = np.zeros(len(starts), np.int64)
        repl_starts = np.full(len(starts), -1)
        active = np.arange(len(starts))
        base = np.full(len(starts), self._children[0])
        depth = 0
        while len(active):
            position = starts[active] + depth
            byte = data.take(position, mode="clip")
            node = base ^ byte
            has_transition = (
                (position < len(data)) & (byte > 0) & (self._label[node] == byte)
            )
            active = active[has_transition]
            node = node[has_transition]
            depth = depth + 1
            base = self._children[node]
            is_terminal = self._ends_rule[node]
            match_lengths[active[is_terminal]] = depth
            repl_starts[active[is_terminal]] = self._value[base[is_terminal]]
        return match_lengths, repl_starts


@dataclass(frozen=True)
class Normaliser:
    """A model's character map and whitespace rules."""

    character_map: CharacterMap | None
    protected: Sequence[bytes]
    add_space: bool
    space_last: bool
    trim_spaces: bool
    mark_spaces: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset."""
        if self.character_map:
            data, alignment = self.character_map.rewrite(text, self.protected)
        else:
            data = np.frombuffer(text, np.uint8)
            alignment = np.repeat(*_locate_characters(data))
        alignment = np.append(alignment, len(text))
        content_start = 0
        if self.trim_spaces:
            content_start = _skip_leading_spaces(text, data, alignment)
            data, alignment = self._without_extra_spaces(data, alignment)
        if self.add_space and (len(data) if self.trim_spaces else text):
            index, source_offset = (
                (len(data), alignment[-1]) if self.space_last else (0, content_start)
            )
            data = np.insert(data, index, SPACE)
            alignment = np.insert(alignment, index, source_offset)
        if not self.mark_spaces:
            return data.tobytes(), alignment
        widths = np.append(np.where(data == SPACE, len(SPACE_MARK), 1), 1)
        escaped = data.tobytes().replace(b" ", SPACE_MARK.tobytes())
        return escaped, np.repeat(alignment.astype(np.int32), widths)

    def _without_extra_spaces(
        self, data: np.ndarray, alignment: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Trim and collapse spaces. With `mark_spaces`, also strip trailing whitespace markers."""
        is_space = data == SPACE
        keep_mask = ~(is_space & np.append(True, is_space)[:-1])
        data = data[keep_mask]
        alignment = alignment[np.append(keep_mask, True)]
        strip_chars = " ▁" if self.mark_spaces else " "
        length = len(data.tobytes().decode().rstrip(strip_chars).encode())
        return data[:length], alignment[: length + 1]


def _skip_leading_spaces(text: bytes, data: np.ndarray, alignment: np.ndarray) -> int:
    """Return the source offset of the first character not normalised to exactly one space."""
    starts = np.append(_locate_characters(np.frombuffer(text, np.uint8))[0], len(text))[
        : len(alignment)
    ]
    data = data[: len(starts) - 1]
    alignment = alignment[: len(starts)]
    is_single_space = (
        (data == SPACE) & (alignment[:-1] == starts[:-1]) & (np.diff(alignment) > 0)
    )
    return starts[np.append(is_single_space, False).argmin()]


def _locate_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and width of each UTF-8 character."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return starts, np.diff(starts, append=len(data))
