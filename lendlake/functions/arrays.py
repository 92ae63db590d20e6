"""Expressions that build arrays and maps without looping over their elements."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the per-element JVM calls of `lit`."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(values: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys, sent to the JVM as one JSON string."""
    return from_json(lit(json.dumps(dict(values))), f"map<string, {value_type}>")


def one_hot(position: Column, width: int) -> Column:
    """One-hot encode a 1-based `position` as an array of length `width`. Position 0 is all zeros.

    The result is a slice of a constant array containing a single 1 padded with zeros on both sides.
    """
    padded = expr(
        f"concat(array_repeat(0d, {width}), array(1d), array_repeat(0d, {width}))"
    )
    return F.slice(padded, width + 2 - position.cast("int"), width)
