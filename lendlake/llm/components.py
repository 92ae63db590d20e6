"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from lendlake.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"

# Number of edges a task buffers before contracting them.
MAX_EDGES_PER_CONTRACTION = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of sets in place. `roots` maps each element to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge between each non-root node and its root, with the larger id first."""
    is_non_root = roots != np.arange(len(roots))
    endpoints = nodes[is_non_root], nodes[roots[is_non_root]]
    return pa.record_batch(
        {"node": np.maximum(*endpoints), "parent": np.minimum(*endpoints)}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with `node` > `parent`.

    Root nodes have no output row. Each iteration hooks every node to its smallest neighbour,
    shortcuts the resulting trees and moves the remaining edges towards the roots (Liu and Tarjan,
    2019), and each task contracts its local edges. The edge count never grows, and the iteration
    count is logarithmic in the component size. Both sides of each join are materialized so that
    adaptive query execution can split partitions skewed by high-degree nodes.
    """
    edges = materialize(_contract_edges(edges))
    while True:
        hooks = materialize(edges.groupBy("node").agg(F.min("parent").alias("hook")))
        joined = edges.join(hooks, "node").join(
            hooks.toDF("parent", "above"), "parent", "left"
        )
        is_hook = col("parent") == col("hook")
        if joined.filter(~is_hook | col("above").isNotNull()).isEmpty():
            return hooks.toDF("node", "parent")
        source_node = when(is_hook, col("node")).otherwise(col("hook"))
        endpoints = source_node, coalesce("above", "parent")
        next_edges = joined.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
        )
        edges = materialize(_contract_edges(next_edges))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Rebalance edges by `node` and contract each partition's edges into star graphs."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, MAX_EDGES_PER_CONTRACTION):
            endpoints = np.concatenate([column.to_numpy() for column in table.columns])
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            union_sets(roots, *node_indices.reshape(2, -1))
            yield star_edges(nodes, roots)

    return edges.hint("rebalance", "node").mapInArrow(contract_partition, EDGE_SCHEMA)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
