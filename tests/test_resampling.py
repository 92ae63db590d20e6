"""Test class balancing and splitting for exact sizes, uniformity and partition independence."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from lendlake.operators import joins, resampling
from lendlake.operators.resampling import LabelledRows, oversample, smote, undersample
from lendlake.plans.model_frame import train_test_split
from lendlake.plans.training_sets import (
    oversample_minority,
    smote_rebalance,
    undersample_majority,
)
from tests.support import assert_same_rows, expected_frame, get_final_plan, sorted_rows
from tests.test_neighbours import brute_force_minority_neighbours

RESAMPLERS = [undersample, oversample, smote]


def labelled(spark, num_negative: int, num_positive: int) -> LabelledRows:
    df = spark.range(num_negative + num_positive).selectExpr(
        "id AS k",
        f"int(id >= {num_negative}) AS y",
        "array(sin(id), double(id % 3)) AS x",
    )
    return LabelledRows(df, ("k",), "y", "x")


def class_sizes(df) -> dict[int, int]:
    return dict(df.groupBy("y").count().collect())


@pytest.mark.parametrize(("zeros", "ones"), [(90, 10), (3, 40), (25, 1)])
@pytest.mark.parametrize("resample", RESAMPLERS)
def test_resampling_balances_classes_exactly(spark, resample, zeros, ones):
    size = (min if resample is undersample else max)(zeros, ones)
    assert class_sizes(resample(labelled(spark, zeros, ones), 42)) == {0: size, 1: size}


@pytest.mark.parametrize(("zeros", "ones"), [(8, 8), (8, 0), (0, 8), (0, 0)])
@pytest.mark.parametrize("resample", RESAMPLERS)
def test_balanced_or_single_class_input_is_unchanged(spark, resample, zeros, ones):
    data = labelled(spark, zeros, ones)
    assert_same_rows(resample(data, 42).select(data.rows.columns), data.rows)


@pytest.mark.parametrize("resample", RESAMPLERS)
def test_resampling_depends_on_seed_not_partitioning(spark, resample):
    data = labelled(spark, 900, 200)
    shuffled = replace(data, rows=data.rows.orderBy(desc("k")).repartition(13))
    baseline = sorted_rows(resample(data, 42))
    assert sorted_rows(resample(shuffled, 42)) == baseline
    assert sorted_rows(resample(data, 43)) != baseline


@pytest.mark.parametrize("resample", [oversample, smote])
def test_results_match_when_minority_exceeds_broadcast_limit(
    spark, monkeypatch, resample
):
    data = labelled(spark, 90, 20)
    expected = sorted_rows(resample(data, 42))
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 10)
    df = resample(data, 42)
    assert "SortMergeJoin" in get_final_plan(df) and sorted_rows(df) == expected


def test_rejects_non_binary_labels(spark):
    data = labelled(spark, 5, 5)
    with pytest.raises(ValueError, match="other than 0 or 1"):
        undersample(
            replace(data, rows=data.rows.withColumn("y", expr("nullif(y, 1)"))), 42
        )


def test_undersampling_is_uniform_and_avoids_shuffle(spark, monkeypatch):
    data = labelled(spark, 40_000, 4000)
    sampled_df = undersample(data, 42)
    assert "Exchange" not in get_final_plan(sampled_df)
    keys = sorted(key for key, in sampled_df.filter("y = 0").select("k").collect())
    assert np.abs(np.bincount(np.array(keys) // 4000) - 400).max() < 80

    monkeypatch.setattr(resampling, "_BITS_PER_PASS", 3)
    assert_same_rows(undersample(data, 42), sampled_df)


def test_oversampling_draws_independently_with_replacement(spark):
    counts_df = (
        oversample(labelled(spark, 22_000, 2000), 42)
        .filter("y = 1")
        .groupBy("k")
        .count()
    )
    draw_counts = np.array([count - 1 for _, count in counts_df.collect()])
    assert draw_counts.mean() == 10
    assert draw_counts.var() == pytest.approx(10, rel=0.15)


def test_single_minority_row_is_its_own_neighbour(spark):
    data = labelled(spark, 4, 1)
    [(key, _, vector)] = data.minority.collect()
    synthetic_df = (
        smote(data, 42)
        .filter("synthetic_no > 0")
        .select("synthetic_no", "neighbour_k", "x")
    )
    assert_same_rows(
        synthetic_df, [(synthetic_no, key, vector) for synthetic_no in (1, 2, 3)]
    )


def assert_originals_and_gapless_numbers(
    rows: list, sequence_col: str, frame: dict
) -> None:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.loan_id, row.row_no].append(row[sequence_col])
        assert row.defaulter == frame[row.loan_id, row.row_no][0]
    assert sequences.keys() == frame.keys()
    assert all(
        sorted(sequence) == list(range(len(sequence)))
        for sequence in sequences.values()
    )
    majority_count = max(
        Counter(label for label, _ in frame.values()).values(), default=0
    )
    assert len(rows) == 2 * majority_count == 2 * sum(row.defaulter for row in rows)


def test_undersample_majority_returns_balanced_subset(spark, any_books):
    frame = expected_frame(any_books)
    rows = undersample_majority(spark, any_books).collect()
    minority_count = min(
        Counter(label for label, _ in frame.values()).values(), default=0
    )
    assert len({row[:2] for row in rows}) == len(rows) == 2 * minority_count
    assert sum(row.defaulter for row in rows) == minority_count
    for row in rows:
        label, vector = frame[row[:2]]
        assert (row.defaulter, row.features) == (label, vector.tolist())


def test_oversample_minority_balances_by_duplicating_rows(spark, any_books):
    frame = expected_frame(any_books)
    rows = oversample_minority(spark, any_books).collect()
    assert_originals_and_gapless_numbers(rows, "copy_no", frame)
    assert all(row.features == frame[row[:2]][1].tolist() for row in rows)


def test_smote_interpolates_between_row_and_neighbour(spark, any_books):
    frame = expected_frame(any_books)
    rows = smote_rebalance(spark, any_books).collect()
    assert_originals_and_gapless_numbers(rows, "synthetic_no", frame)
    ranks = {
        row[:2] + row[3:5]: row[2] for row in brute_force_minority_neighbours(any_books)
    }
    gaps, rank_counts = [], Counter()
    for row in rows:
        base = frame[row[:2]][1]
        if row.synthetic_no == 0:
            assert row[3:6] == (None, None, None) and row.features == base.tolist()
        else:
            assert 0 <= row.gap < 1
            assert (
                row.features == (base + row.gap * (frame[row[3:5]][1] - base)).tolist()
            )
            gaps.append(row.gap)
            rank_counts[ranks[row[:2] + row[3:5]]] += 1
    if gaps:
        assert abs(np.mean(gaps) - 0.5) < 1.5 / len(gaps) ** 0.5
        assert all(
            abs(rank_counts[rank] - len(gaps) / 5) < 2 * len(gaps) ** 0.5
            for rank in range(1, 6)
        )


def test_split_assigns_seventy_percent_of_each_class_to_train(spark, any_books):
    frame = expected_frame(any_books)
    rows = train_test_split(spark, any_books).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, row[0]) for key, row in frame.items()
    )
    for label in (0, 1):
        splits = [row.split for row in rows if row.defaulter == label]
        assert splits.count("train") + splits.count("test") == len(splits)
        assert abs(splits.count("train") - 0.7 * len(splits)) <= 2 * len(splits) ** 0.5
