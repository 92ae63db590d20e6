"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from lendlake.operators import joins, neighbours
from lendlake.operators.cells import KDTree, build_kd_tree, nearest
from lendlake.operators.neighbours import find_nearest_neighbours
from lendlake.plans.training_sets import (
    APPROXIMATE_POINTS_PER_CELL,
    APPROXIMATE_REACH,
    approx_minority_neighbours,
    minority_neighbours,
)
from lendlake.sources.scratch import create_small_dataframe
from tests.support import assert_same_rows, expected_frame, sorted_rows


def brute_force_neighbours(
    keys: list[tuple], vectors: np.ndarray, k: int = 5
) -> list[tuple]:
    """Return the k nearest neighbours. `keys` must be ascending so the stable sort breaks ties by key."""
    results = []
    for i, vector in enumerate(vectors):
        distances = np.sqrt(np.square(vectors - vector).sum(axis=1))
        closest = np.argsort(distances, kind="stable")[: k + 1]
        neighbour_indexes = [j for j in closest if j != i]
        for rank, j in enumerate(neighbour_indexes[:k], start=1):
            results.append((*keys[i], rank, *keys[j], float(distances[j])))
    return results


def make_points_df(spark, vectors: np.ndarray):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), "k bigint, v array<double>"
    )


def assert_matches_brute_force(spark, vectors: np.ndarray, **options) -> None:
    actual_df = find_nearest_neighbours(
        make_points_df(spark, vectors).repartition(5), ["k"], "v", **options
    )
    keys = [(key,) for key in range(len(vectors))]
    assert_same_rows(
        actual_df, brute_force_neighbours(keys, vectors, options.get("count", 5))
    )


def _make_point_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    blob = rng.normal(size=(900, 6))
    return {
        "blob": blob,
        "a third are copies": np.where(rng.random((900, 1)) < 1 / 3, blob[0], blob),
        "groups of six and seven copies": np.repeat(
            blob[:120], [6, 7, 5, 1] * 30, axis=0
        ),
        "such groups beside a crowd": np.repeat(
            blob[:121], [6, 7, 5, 1] * 30 + [65], axis=0
        ),
        "the most copies that are searched": np.repeat(
            blob[:12], [64, 63, 1] * 4, axis=0
        ),
        "lattice full of ties": rng.integers(0, 5, size=(900, 4)).astype(float),
        "tiny gaps beside huge values": blob * 1e-3
        + rng.choice([0, 1e12], size=(900, 1)),
        "outliers": blob * np.where(rng.random((900, 6)) < 0.005, 1e9, 1),
        "indicators that allow no cut": np.eye(150),
        "all the same": np.ones((300, 3)),
    }


@pytest.mark.parametrize("shape", _make_point_distributions())
def test_search_is_exact(spark, shape):
    assert_matches_brute_force(spark, _make_point_distributions()[shape])


@pytest.mark.parametrize("size", [0, 1, 2, 5, 6])
def test_small_input_returns_all_other_points(spark, size):
    assert_matches_brute_force(
        spark, np.arange(size * 2, dtype=float).reshape(size, 2) ** 2
    )


def test_search_is_exact_when_duplicate_groups_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
    assert_matches_brute_force(
        spark, _make_point_distributions()["such groups beside a crowd"]
    )


def test_search_is_exact_with_multiple_split_passes_and_tasks_per_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_SAMPLES_PER_TASK", 256)
    vectors = np.random.default_rng(4).normal(size=(4000, 3))
    assert_matches_brute_force(
        spark, vectors, count=3, points_per_cell=80, visitors_per_task=20
    )


def test_kd_tree_is_balanced_and_most_points_probe_only_their_own_cell():
    vectors = np.random.default_rng(5).normal(size=(8000, 20)) * 10.0 ** -np.arange(20)
    salts = np.zeros(len(vectors))
    subtree, sizes = build_kd_tree(vectors, salts, most=256, least=6)
    tree, offsets = KDTree.uncut().refined({0: subtree})
    assert offsets == {0: 0}
    assert np.array_equal(
        np.bincount(tree.cells_of(vectors, salts), minlength=len(sizes)), sizes
    )
    assert set(sizes) == {0, 250}
    query_indexes, _ = tree.cells_near(vectors, np.full(len(vectors), 0.02))
    assert len(query_indexes) < 1.5 * len(vectors)


def test_unsplittable_cell_is_sharded_and_all_shards_are_probed():
    vectors = np.eye(400)
    salts = np.random.default_rng(6).random(400)
    tree, _ = build_kd_tree(vectors, salts, most=64, least=6)
    assert set(np.bincount(tree.cells_of(vectors, salts))) == {0, 50}
    assert len(tree.cells_near(vectors, np.zeros(400))[0]) == 400 * 8


def test_approximate_search_compares_far_fewer_pairs_than_exact_search():
    rng = np.random.default_rng(7)
    vectors = rng.lognormal(size=(32_768, 8)) * 4.0 ** -np.arange(8)
    salts = rng.random(32_768)

    def count_comparisons(cell_size: int, radius_factor: float) -> int:
        tree, sizes = build_kd_tree(vectors, salts, cell_size, least=6)
        cell_ids = tree.cells_of(vectors, salts)
        pair_count = 0
        for points in (vectors[cell_ids == cell] for cell in np.flatnonzero(sizes)):
            pair_count += sizes[
                tree.cells_near(
                    points, radius_factor * nearest(points, points, 5)[2][4::5]
                )[1]
            ].sum()
        return pair_count

    exact_comparisons = count_comparisons(neighbours.POINTS_PER_CELL, 1.0)
    assert (
        count_comparisons(APPROXIMATE_POINTS_PER_CELL, APPROXIMATE_REACH)
        < exact_comparisons / 5
    )


def brute_force_minority_neighbours(data_dir: str) -> list[tuple]:
    frame = expected_frame(data_dir)
    labels = [label for label, _ in frame.values()]
    minority_label = int(labels.count(1) <= labels.count(0))
    keys = sorted(key for key, (label, _) in frame.items() if label == minority_label)
    return brute_force_neighbours(keys, np.array([frame[key][1] for key in keys]))


def test_minority_neighbours_match_brute_force(spark, any_books):
    assert_same_rows(
        minority_neighbours(spark, any_books),
        brute_force_minority_neighbours(any_books),
    )


@pytest.mark.parametrize("books", ["awkward_books", "large_books"])
def test_approximate_neighbours_have_high_recall_and_bounded_distance_error(
    spark, request, books
):
    books = request.getfixturevalue(books)
    frame = expected_frame(books)
    exact = brute_force_minority_neighbours(books)
    actual = sorted_rows(approx_minority_neighbours(spark, books))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert len({row[:2] + row[3:5] for row in actual if row[:2] != row[3:5]}) == len(
        actual
    )

    distances, exact_distances = (
        np.array([row[5] for row in rows]).reshape(-1, 5) for rows in (actual, exact)
    )
    recomputed = [
        np.linalg.norm(frame[row[:2]][1] - frame[row[3:5]][1]) for row in actual
    ]
    assert np.allclose(distances.ravel(), recomputed, rtol=1e-12)
    assert np.all(distances <= 2 * exact_distances * (1 + 1e-9))
    assert np.mean(distances <= exact_distances[:, 4:] * (1 + 1e-9)) > 0.97
