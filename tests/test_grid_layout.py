"""Tests that resampled training rows become sparse vectors before being shuffled for fitting."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import VectorUDT

from lendlake.operators import classifiers
from lendlake.plans import model_grid
from lendlake.plans.training_sets import TrainingSets
from lendlake.sources.workspace import Workspace


@pytest.fixture
def compact_layouts(monkeypatch) -> list[bool]:
    """Record whether the input to each `laid_out` call already has a Spark ML vector column."""
    original_laid_out = classifiers.laid_out
    vectorized_flags = []

    def laid_out_spy(dataset, size):
        vectorized_flags.append(
            any(isinstance(field.dataType, VectorUDT) for field in dataset.rows.schema)
        )
        return original_laid_out(dataset, size)

    for module in (classifiers, model_grid):
        monkeypatch.setattr(module, "laid_out", laid_out_spy)
    monkeypatch.setattr(
        classifiers, "all_classifiers", lambda _: [classifiers.decision_tree(7)]
    )
    return vectorized_flags


def test_stored_resampled_sets_are_vectorized_before_shuffle(
    spark, small_books, compact_layouts
):
    workspace = Workspace(spark)
    TrainingSets.write(small_books, workspace, seed=42)
    model_grid.score_training_sets(workspace, split_seed=1, model_seed=7)
    assert sorted(compact_layouts) == [False, True, True, True]


def test_sets_resampled_after_split_are_vectorized_before_shuffle(
    spark, small_books, compact_layouts
):
    model_grid.model_grid_without_leakage(spark, small_books)
    assert sorted(compact_layouts) == [False, True, True, True]
