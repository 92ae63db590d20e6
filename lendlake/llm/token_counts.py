"""Incremental token counting that avoids re-encoding whole documents after edits.

A byte-level BPE tokenizer never merges across pre-tokens, so token counts are additive over chunks
split at pre-token boundaries. Each document keeps a segment tree over these chunks, with character
and token totals in every node. An edit locates the affected leaves by character offset, re-encodes
only those leaves, and updates their ancestors.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlake.llm.batches import annotate, make_row_kernel, sanitise_text

# Pre-token pattern for byte-level BPE. The tokenizer stores a backtracking state for each step
# through whitespace and fails after a million, so long runs are matched in atomic groups of 1,000.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?>\s{1000}(?=\s\s))*\s+(?!\S)|\s+"
)

# Pre-token boundaries that hold regardless of wider context: before whitespace that follows
# non-whitespace, and before punctuation that follows a letter or digit.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])")

LEAF_CHARS = 256

_TREE_SCHEMA = "tree_chars array<int>, tree_tokens array<int>, n_tokens long"


def load_byte_pair_encoding(path: str) -> tiktoken.Encoding:
    """Load a BPE encoding from a file with one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(path).name, pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )


class SumTree:
    """An array-backed segment tree: node `i` sums nodes `2i` and `2i + 1`; node 1 is the root."""

    def __init__(self, nodes: list[int]) -> None:
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: Sequence[int]) -> SumTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * width + [*leaves] + [0] * (width - len(leaves))
        for node in range(width - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    @property
    def total(self) -> int:
        return self.nodes[1]

    @property
    def leaves(self) -> list[int]:
        return self.nodes[len(self.nodes) // 2 :]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index of the leaf containing `position` and the sum of preceding leaves."""
        node = 1
        prefix_sum = 0
        width = len(self.nodes) // 2
        while node < width:
            node *= 2
            if position >= prefix_sum + self.nodes[node]:
                prefix_sum += self.nodes[node]
                node += 1
        return node - width, prefix_sum

    def replace(self, start: int, stop: int, values: Sequence[int]) -> None:
        """Replace a range of leaves, rebuilding the tree only if the leaf count changes."""
        if len(values) != stop - start:
            leaves = [*self.leaves[:start], *values, *filter(None, self.leaves[stop:])]
            self.nodes = SumTree.over(leaves).nodes
            return
        for node, value in enumerate(values, len(self.nodes) // 2 + start):
            delta = value - self.nodes[node]
            while node:
                self.nodes[node] += delta
                node //= 2


def count_tokens(
    docs: DataFrame, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add `n_tokens` and the trees `tree_chars` and `tree_tokens`, to be stored for `apply_edits`.

    Null or empty text has zero tokens, and special tokens are treated as ordinary text. Each row is
    counted independently and in full. Existing columns with the output names are overwritten.
    """

    def count_row_tokens(text: str) -> tuple:
        char_tree, token_tree = _build_trees(text, encoding, leaf_chars)
        return char_tree.nodes, token_tree.nodes, token_tree.total

    return annotate(
        docs, make_row_kernel(count_row_tokens), _TREE_SCHEMA, sanitise_text()
    )


def apply_edits(
    counted_docs: DataFrame, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply the `edits` column to `count_tokens` output, updating text, trees and `n_tokens`.

    Edits are structs of `start`, `end` and `replacement`, applied in order. Offsets are code points
    in the result of the previous edit and are clamped to the text. An end before the start inserts,
    and a null replacement deletes. A null list, edit or offset is a no-op. Null text is treated as
    empty, and missing trees are built. Also adds `n_reencoded`, the number of re-encoded
    characters. The result can be stored and edited further.
    """
    kernel = make_row_kernel(partial(_apply_row_edits, encoding, leaf_chars))
    inputs = sanitise_text(), col("tree_chars"), col("tree_tokens"), col("edits")
    return annotate(
        counted_docs, kernel, f"text string, {_TREE_SCHEMA}, n_reencoded long", *inputs
    )


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text at safe boundaries into leaves of at least `leaf_chars`, where possible."""
    leaves, start = [], 0
    while len(text) - start >= 2 * leaf_chars:
        boundary = SAFE_BOUNDARY.search(text, start + leaf_chars)
        if not boundary:
            break
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _build_trees(
    text: str, encoding: tiktoken.Encoding, leaf_chars: int
) -> tuple[SumTree, SumTree]:
    leaves = _split_into_leaves(text, leaf_chars)
    counts = [len(encoding.encode_ordinary(leaf)) for leaf in leaves]
    return SumTree.over([len(leaf) for leaf in leaves]), SumTree.over(counts)


def _apply_row_edits(
    encoding: tiktoken.Encoding,
    leaf_chars: int,
    text: str,
    char_nodes: list[int] | None,
    token_nodes: list[int] | None,
    edits: list[dict | None] | None,
) -> tuple:
    if char_nodes and token_nodes:
        char_tree = SumTree(char_nodes)
        token_tree = SumTree(token_nodes)
        n_reencoded = 0
    else:
        (char_tree, token_tree), n_reencoded = _build_trees(
            text, encoding, leaf_chars
        ), len(text)
    if char_tree.total != len(text):
        raise ValueError("A text has been changed since its tokens were counted.")

    for edit in edits or ():
        if not edit or edit["start"] is None or edit["end"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["end"], start), len(text))
        # A boundary depends on both adjacent characters, so extend the range by one on each side.
        first_leaf, region_start = char_tree.locate(max(start - 1, 0) if text else -1)
        last_leaf, last_start = char_tree.locate(min(end, len(text) - 1))
        suffix_length = (
            len(text)
            - last_start
            - char_tree.nodes[len(char_tree.nodes) // 2 + last_leaf]
        )
        text = text[:start] + (edit["replacement"] or "") + text[end:]
        region = text[region_start : len(text) - suffix_length]

        leaves = _split_into_leaves(region, leaf_chars)
        leaves += [""] * (last_leaf + 1 - first_leaf - len(leaves))
        char_tree.replace(first_leaf, last_leaf + 1, [len(leaf) for leaf in leaves])
        token_tree.replace(
            first_leaf,
            last_leaf + 1,
            [len(encoding.encode_ordinary(leaf)) for leaf in leaves],
        )
        n_reencoded += len(region)
    return text, char_tree.nodes, token_tree.nodes, token_tree.total, n_reencoded
