"""Utilities for half-open [start, end) spans within a text."""

from __future__ import annotations

from collections.abc import Iterable
from typing import AnyStr

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: AnyStr, spans: Iterable[Span], replacement: AnyStr) -> AnyStr:
    """Replace each span with `replacement`. `spans` must be sorted and non-overlapping."""
    segments, position = [], 0
    for start, end in spans:
        segments.append(text[position:start])
        position = end
    return replacement.join([*segments, text[position:]])
