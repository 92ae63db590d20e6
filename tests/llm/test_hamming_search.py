"""Tests that compare multi-index hashing with brute-force Hamming search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import hamming_search
from lendlake.llm.hamming_search import MultiIndex, find_nearest_codes
from lendlake.llm.queries import nearest_embeddings
from lendlake.llm.sql import NEAREST_EMBEDDINGS_SQL
from lendlake.sources.scratch import create_small_dataframe
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force_search(codes, queries, k):
    min_distances = {}
    for query_id, query in queries:
        for vec_id, code in codes:
            if None not in (query_id, query, vec_id, code):
                distance = (
                    int.from_bytes(query, "little") ^ int.from_bytes(code, "little")
                ).bit_count()
                distances = min_distances.setdefault(query_id, {})
                distances[vec_id] = min(distance, distances.get(vec_id, distance))
    return [
        (query_id, rank, vec_id, distance)
        for query_id, distances in min_distances.items()
        for rank, (distance, vec_id) in enumerate(
            sorted(zip(distances.values(), distances))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    ("rows", "width", "k"), [(0, 8, 3), (5, 1, 9), (3000, 8, 10), (700, 13, 4)]
)
def test_index_returns_exact_nearest_neighbours(rows, width, k):
    codes = np.random.default_rng(rows).integers(0, 256, (rows + 20, width), np.uint8)
    index = MultiIndex(np.arange(rows), codes[:rows])
    for code, keys in zip(codes[-30:], index.keys(codes[-30:])):
        distances = np.bitwise_count(codes[:rows] ^ code).sum(axis=1)
        assert (
            index.nearest(code, keys, k)[0].tolist()
            == np.argsort(distances, kind="stable")[:k].tolist()
        )


def test_query_with_close_neighbours_checks_few_candidates(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (50_000, 8), np.uint8)
    codes[:8] = codes[0] ^ np.eye(8, dtype=np.uint8) * 3
    index = MultiIndex(np.arange(len(codes)), codes)
    candidate_counts = []
    original_ranges = hamming_search.ranges
    monkeypatch.setattr(
        hamming_search,
        "ranges",
        lambda *args: candidate_counts.append(args[1].sum()) or original_ranges(*args),
    )
    assert index.nearest(codes[0], index.keys(codes[:1])[0], 8)[0].tolist() == list(
        range(8)
    )
    assert sum(candidate_counts) < 200


def test_search_prunes_heavily_duplicated_codes(monkeypatch):
    rng = random.Random(5)
    codes = [
        (i // 2, b"same" if i % 6 < 2 else rng.randbytes(4)) for i in range(30_000)
    ][::-1]
    queries = [(0, b"same"), (1, b"sama")]
    cell = pa.table(dict(zip(("vec_id", "code"), zip(*queries, *codes))))
    cell = cell.append_column("asks", pa.array(np.arange(len(cell)) < len(queries)))
    candidate_counts = []
    original_ranges = hamming_search.ranges
    monkeypatch.setattr(
        hamming_search,
        "ranges",
        lambda *args: candidate_counts.append(args[1].sum()) or original_ranges(*args),
    )
    actual = hamming_search._search_cell(cell, width=4, k=5).to_pydict()
    expected = [
        (query_id, vec_id, distance)
        for query_id, _, vec_id, distance in brute_force_search(codes, queries, 5)
    ]
    assert list(zip(*actual.values())) == expected
    assert sum(candidate_counts) < 200


def test_sharded_search_handles_ties_nulls_duplicates_and_skew(spark):
    rng = random.Random(3)
    codes = [
        (i, b"\x0f\xf0\x55" if i % 3 == 0 else rng.randbytes(3)) for i in range(400)
    ]
    codes += [
        (7, codes[7][1]),
        (8, b"\x0f\xf0\x54"),
        (None, b"abc"),
        (500, None),
        (501, b""),
        (502, b"\x0f"),
    ]
    queries = codes[::37] + codes[-6:]
    input_dfs = [
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "vec_id long, code binary"),
            ["cell", "rank", "distance"],
        )
        for rows in (codes, queries)
    ]
    actual = find_nearest_codes(*input_dfs, k=6, shard_rows=90, block_rows=8)
    assert_same_rows(actual, brute_force_search(codes, queries, 6))


@pytest.mark.parametrize("corpus", ["large_books", "odd_corpus", "empty_corpus"])
def test_nearest_embeddings_matches_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = run_sql(data_dir, NEAREST_EMBEDDINGS_SQL, "embeddings")
    assert_same_rows(nearest_embeddings(spark, data_dir), expected)
