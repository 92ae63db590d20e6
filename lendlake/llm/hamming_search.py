"""Exact nearest neighbour search on binary codes using multi-index hashing (Norouzi et al., 2012).

Codes are split into `m` segments, each indexed by a hash table. Two codes within Hamming distance
`d` differ by at most `d // m` bits in some segment, so probing the tables round-robin with
increasing radii finds all codes within distance 0, 1, 2 and so on. The search stops once that
distance reaches the query's k-th neighbour.

Codes are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
duplicate or similar codes do not cause skew. Each task indexes one shard and searches it for one
block of queries. Only the `k` smallest ids of a duplicated code can win a tie, so further
duplicates add no query cost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    xxhash64,
)

from lendlake.llm.batches import annotate, flatten_to_bytes, ranges
from lendlake.sources.scratch import materialize_all

SHARD_ROWS = 1_000_000
BLOCK_ROWS = 50_000
MAX_SEGMENT_BITS = 22


def with_sign_codes(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Add a binary `code` with a bit set per positive component. Null vectors get a null code."""

    def pack_sign_bits(vectors: pa.Array) -> list[list[bytes | None]]:
        signs = (
            row.values.fill_null(0).to_numpy() > 0 if row.is_valid else None
            for row in vectors
        )
        return [
            [None if bits is None else np.packbits(bits).tobytes() for bits in signs]
        ]

    return annotate(
        rows, pack_sign_bits, "code binary", col(vector_col).cast("array<double>")
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `k` nearest codes for each query as (`query_id`, `rank`, `vec_id`, `distance`).

    Both inputs need an integer `vec_id` and a binary `code`; other columns are ignored. Ties go to
    the smaller id, and a query present in `codes` matches itself. Rows with a null id or code are
    dropped, rows are deduplicated, and shorter codes are right-padded with zeros. An id with
    multiple codes is ranked by its minimum distance. With fewer than `k` ids, all are returned.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    inputs = [
        df.select(col("vec_id").cast("long"), "code").dropna()
        for df in (codes, queries)
    ]
    codes, queries = materialize_all(*(df.distinct() for df in inputs))
    (n_codes, code_bytes), (n_queries, query_bytes) = (
        df.agg(count("*"), F.max(length("code"))).first() for df in (codes, queries)
    )
    width = max(code_bytes or 1, query_bytes or 1)
    min_splits = math.ceil(
        math.sqrt(codes.sparkSession.sparkContext.defaultParallelism)
    )
    n_shards = max(min_splits, math.ceil(n_codes / shard_rows))
    n_blocks = max(min_splits, math.ceil(n_queries / block_rows))

    def assign_cells(
        df: DataFrame, shard: Column, block: Column, is_query: bool
    ) -> DataFrame:
        padded_code = rpad("code", width, lit(b"\0")).alias("code")
        assigned = df.select(
            "vec_id", padded_code, shard.alias("shard"), block.alias("block")
        )
        cell_id = (col("shard") * n_blocks + col("block")).cast("int")
        return assigned.select(
            cell_id.alias("cell"), lit(is_query).alias("asks"), "vec_id", "code"
        )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, width, k)

    rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        assign_cells(
            codes,
            _hash_partition_id(n_shards),
            _explode_partition_ids(n_blocks),
            is_query=False,
        )
        .union(
            assign_cells(
                queries,
                _explode_partition_ids(n_shards),
                _hash_partition_id(n_blocks),
                is_query=True,
            )
        )
        .repartitionById(n_shards * n_blocks, "cell")
        .groupBy("cell")
        .applyInArrow(search, "query_id long, vec_id long, distance int")
        .select(
            "query_id",
            row_number().over(rank_window).alias("rank"),
            "vec_id",
            "distance",
        )
        .filter(col("rank") <= k)
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


class MultiIndex:
    """An index with one direct-address table per segment of roughly log2(row count) bits."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray) -> None:
        self._ids, self._codes = ids, codes
        n_bits = 8 * codes.shape[1]
        segment_bits = min(max(len(ids).bit_length(), 4), MAX_SEGMENT_BITS)
        self._segments = np.array_split(
            np.arange(n_bits), math.ceil(n_bits / segment_bits)
        )
        self._tables = []
        for segment, keys in zip(self._segments, self.keys(codes).T):
            bucket_sizes = np.bincount(keys, minlength=1 << len(segment))
            self._tables.append(
                (np.argsort(keys), np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes)
            )
        self._flips = {}
        for width in {len(segment) for segment in self._segments}:
            popcounts = np.bitwise_count(np.arange(1 << width))
            self._flips[width] = [
                np.flatnonzero(popcounts == radius) for radius in range(width + 1)
            ]

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the integer lookup key for each segment of each code."""
        keys = np.zeros((len(codes), len(self._segments)), np.int32)
        for column, segment in zip(keys.T, self._segments):
            for bit in segment.tolist():
                column[:] = column << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return keys

    def nearest(
        self, code: np.ndarray, keys: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and Hamming distances of the `k` nearest codes."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0, np.int32)
        for search_radius in range(8 * len(code) + 1):
            segment_radius, table_index = divmod(search_radius, len(self._tables))
            flip_masks = self._flips[len(self._segments[table_index])]
            if segment_radius == len(flip_masks):
                break
            order, bucket_starts, bucket_sizes = self._tables[table_index]
            probes = keys[table_index] ^ flip_masks[segment_radius]
            candidates = order[ranges(bucket_starts[probes], bucket_sizes[probes])]
            candidate_distances = np.bitwise_count(self._codes[candidates] ^ code).sum(
                axis=1, dtype=np.int32
            )
            within_bound = candidate_distances <= (
                distances[-1] if len(ids) == k else 8 * len(code)
            )
            if within_bound.any():
                ids = np.append(ids, self._ids[candidates[within_bound]])
                ids, distances = _top_k(
                    ids, np.append(distances, candidate_distances[within_bound]), k
                )
            if len(ids) == k and distances[-1] <= search_radius:
                break
        return ids, distances


def _top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids and their distances, ordered by distance and then id."""
    order = np.lexsort((ids, distances))
    selected = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[selected], distances[selected]


def _limit_duplicate_codes(
    ids: np.ndarray, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `k` smallest ids per distinct code, since they outrank its other duplicates."""
    group_ids = np.unique(
        codes.view(f"V{codes.shape[1]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    is_duplicate = (np.diff(group_ids[order]) == 0) & (np.diff(ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate))
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    selected = order[rank_in_group < k]
    return ids[selected], codes[selected]


def _search_cell(cell: pa.Table, width: int, k: int) -> pa.Table:
    ids = cell["vec_id"].to_numpy()
    is_query = cell["asks"].to_numpy()
    codes = flatten_to_bytes(cell["code"].combine_chunks())[0].reshape(-1, width)
    index = MultiIndex(*_limit_duplicate_codes(ids[~is_query], codes[~is_query], k))
    unique_queries, inverse = np.unique(codes[is_query], axis=0, return_inverse=True)
    unique_results = [
        index.nearest(code, keys, k)
        for code, keys in zip(unique_queries, index.keys(unique_queries))
    ]
    results = [unique_results[i] for i in inverse.ravel()]
    return pa.table(
        {
            "query_id": np.repeat(
                ids[is_query], np.array([len(hits) for hits, _ in results], np.int64)
            ),
            "vec_id": np.concatenate(
                [np.empty(0, np.int64), *(hits for hits, _ in results)]
            ),
            "distance": np.concatenate(
                [np.empty(0, np.int32), *(distances for _, distances in results)]
            ),
        }
    )
