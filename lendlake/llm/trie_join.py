"""Self-join of 64-bit fingerprints by Hamming distance, using pairs of binary trie nodes.

The traversal starts at (root, root) and descends into pairs of children, counting the bits in which
the two paths differ and pruning a pair once it exceeds the error budget. Spark expands the top
levels until every node pair fits in a task. Each task then traverses the remaining levels locally.

Two fingerprints within `d` bits differ in at most `d // 2` bits of one of their halves. There are
therefore two tries, one starting with each half, and the first 32 levels use that smaller budget.
For `d` = 3, a node at depth `n` is then paired with `n + 1` nodes instead of about `n ** 3 / 6`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from lendlake.llm.components import EDGE_SCHEMA, star_edges, union_sets
from lendlake.operators.joins import union_all
from lendlake.session import get_shuffle_partitions
from lendlake.sources.scratch import materialize

PAIR_ROWS = 65_536
LEVELS_PER_STEP = 8
FRONTIER_PAIRS = 1 << 16

_PAIR_KEY = ["swapped", "depth", "low", "high"]
_HIGH_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_pair_rows: int = PAIR_ROWS
) -> DataFrame:
    """Return edges (`node`, `parent`) spanning the connected components of matching fingerprints.

    Fingerprints match if they differ in at most `max_distance` bits. The `fingerprint` column must
    be unique. Each task returns a spanning forest of its matches, so a dense cluster does not
    produce a quadratic number of rows. No task receives a node pair with more than `max_pair_rows`
    fingerprints.
    """
    if max_pair_rows < 2:
        raise ValueError("A node pair must be allowed two fingerprints.")
    halves_swapped = shiftleft("fingerprint", 32).bitwiseOR(
        shiftrightunsigned("fingerprint", 32)
    )
    members = fingerprints.select(
        posexplode(array("fingerprint", halves_swapped)).alias("swapped", "path"),
        lit(0).cast("long").alias("differing"),
    )
    within_limit_dfs = []
    for depth in range(LEVELS_PER_STEP, 65, LEVELS_PER_STEP):
        members = _expand_node_pairs(members, depth, max_distance)
        pair_sizes = members.groupBy(*_PAIR_KEY).agg(
            count("*").alias("rows"),
            (F.min("is_high") != F.max("is_high")).alias("two_sided"),
        )
        oversized_pairs = materialize(pair_sizes.filter(col("rows") > max_pair_rows))
        within_limit_dfs.append(members.join(oversized_pairs, _PAIR_KEY, "left_anti"))
        if oversized_pairs.isEmpty():
            break
        members = members.join(
            oversized_pairs.filter("two_sided OR low = high"), _PAIR_KEY, "left_semi"
        )

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_pair(batches, max_pair_rows):
            yield _spanning_forest(table, max_distance)

    return (
        union_all(within_limit_dfs)
        .select(*_PAIR_KEY, "is_high", "path")
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), *_PAIR_KEY)
        .sortWithinPartitions(*_PAIR_KEY, "is_high", "path")
        .mapInArrow(traverse_partition, EDGE_SCHEMA)
    )


def _expand_node_pairs(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Explode each node pair member into the descendant pairs at `depth` that are within budget."""
    budget = max_distance // 2 if depth <= 32 else max_distance
    flip_masks = [
        mask for mask in range(1 << LEVELS_PER_STEP) if mask.bit_count() <= budget
    ]
    prefix = shiftrightunsigned("path", 64 - depth)
    other_prefix = prefix.bitwiseXOR(col("differing"))
    return (
        members.select(
            "swapped", "path", "differing", explode(lit(flip_masks)).alias("flip")
        )
        .withColumn(
            "differing", shiftleft("differing", LEVELS_PER_STEP).bitwiseOR(col("flip"))
        )
        .filter(bit_count("differing") <= budget)
        .withColumns(
            {
                "depth": lit(depth),
                "low": least(prefix, other_prefix),
                "high": greatest(prefix, other_prefix),
                "is_high": prefix > other_prefix,
            }
        )
    )


def _pair_starts(table: pa.Table) -> np.ndarray:
    key_changes = [np.diff(table[name].to_numpy()) != 0 for name in _PAIR_KEY]
    return np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)


def _rebatch_by_pair(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch sorted members into tables of about `target_rows` without splitting a node pair."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > target_rows:
            table = pa.Table.from_batches(buffered)
            last_pair_start = _pair_starts(table)[-1]
            yield table[:last_pair_start]
            buffered = table[last_pair_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _spanning_forest(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    paths = table["path"].to_numpy().view(np.uint64)
    starts = _pair_starts(table)
    stops = np.append(starts[1:], len(paths))
    splits = stops - np.add.reduceat(
        table["is_high"].to_numpy().astype(np.int64), starts
    )
    is_self_pair = (table["low"].to_numpy() == table["high"].to_numpy())[starts]
    pairs = np.stack([starts, splits, np.where(is_self_pair, starts, splits), stops])

    unswapped = np.where(table["swapped"].to_numpy(), paths << 32 | paths >> 32, paths)
    fingerprints, fingerprint_ids = np.unique(
        unswapped.view(np.int64), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    non_empty = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])
    for left, right in find_close_leaves(paths, pairs[:, non_empty], max_distance):
        union_sets(roots, fingerprint_ids[left], fingerprint_ids[right])
    return star_edges(fingerprints, roots)


def find_close_leaves(
    paths: np.ndarray, pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs and yield the leaf pairs that are within the error budget.

    A node is a range of the sorted `paths`, and a column of `pairs` holds the bounds of two nodes.
    Non-branching levels are skipped in one step. The frontier is processed depth-first in chunks
    to bound memory use.
    """
    bits = np.unpackbits(paths.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
    bit_prefix_sums = np.zeros((len(paths) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, dtype=np.int32, out=bit_prefix_sums[1:])

    stack = [pairs]
    while stack:
        pairs = stack.pop()
        mask_a, mask_b = (
            _undecided_bits_mask(paths[pairs[i]] ^ paths[pairs[i + 1] - 1])
            for i in (0, 2)
        )
        undecided_mask = mask_a | mask_b
        differing_bits = (paths[pairs[0]] ^ paths[pairs[2]]) & ~undecided_mask
        within_budget = np.bitwise_count(differing_bits) <= max_distance
        within_budget &= (
            np.bitwise_count(differing_bits & _HIGH_BITS_MASK) <= max_distance // 2
        )
        is_leaf_pair = within_budget & (undecided_mask == 0) & (pairs[0] != pairs[2])
        yield pairs[0, is_leaf_pair], pairs[2, is_leaf_pair]

        needs_split = within_budget & (undecided_mask > 0)
        # Split the node that branches first. For a self-pair, split both sides.
        start, stop, other_start, other_stop = np.where(
            mask_a >= mask_b, pairs, pairs[[2, 3, 0, 1]]
        )[:, needs_split]
        split_bit = np.bitwise_count(undecided_mask[needs_split]) - 1
        split = stop - (
            bit_prefix_sums[stop, split_bit] - bit_prefix_sums[start, split_bit]
        )
        is_self_pair = start == other_start
        children = np.hstack(
            [
                [start, split, other_start, np.where(is_self_pair, split, other_stop)],
                [split, stop, np.where(is_self_pair, split, other_start), other_stop],
                [
                    start[is_self_pair],
                    split[is_self_pair],
                    split[is_self_pair],
                    stop[is_self_pair],
                ],
            ]
        )
        for offset in range(0, children.shape[1], FRONTIER_PAIRS):
            stack.append(children[:, offset : offset + FRONTIER_PAIRS])


def _undecided_bits_mask(bits: np.ndarray) -> np.ndarray:
    """Return a mask from the highest set bit down, covering the bits after a node's prefix."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits |= bits >> shift
    return bits
