"""Test that the grid vectorizes shared rows once and that sparse handling preserves results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector, Vector

from lendlake.operators import classifiers
from lendlake.operators.vectors import to_compressed_vectors
from lendlake.plans import model_grid
from lendlake.plans.model_frame import ModelFrame, flatten
from lendlake.plans.training_sets import RESAMPLERS, TrainingSets
from lendlake.sources.scratch import create_small_dataframe
from lendlake.sources.workspace import Workspace


@pytest.mark.parametrize(
    "grid", [model_grid.train_model_grid, model_grid.model_grid_without_leakage]
)
def test_transformers_are_fitted_on_same_sparse_dataframe(
    spark, small_books, monkeypatch, grid
):
    fit_inputs = []

    def fit(rows, features):
        fit_inputs.append(rows)
        return lambda df: df

    monkeypatch.setattr(
        model_grid, "TRANSFORMED", dict.fromkeys(model_grid.TRANSFORMED, fit)
    )
    monkeypatch.setattr(
        classifiers, "all_classifiers", lambda _: [classifiers.decision_tree(7)]
    )
    grid(spark, small_books)
    assert [df is fit_inputs[0] for df in fit_inputs] == [True] * 3
    assert isinstance(fit_inputs[0].first().features, SparseVector)


@pytest.mark.parametrize("dataset", model_grid.TRANSFORMED)
def test_vectors_and_arrays_transform_identically(spark, dataset):
    rng = np.random.default_rng(8)
    numeric = rng.normal(size=(200, 9)) * np.logspace(-2, 7, 9)
    features = np.column_stack(
        [numeric, np.ones(200), np.eye(41)[rng.integers(0, 40, 200)]]
    )
    array_df = create_small_dataframe(
        spark, enumerate(features.tolist()), "k int, x array<double>"
    ).coalesce(1)

    def fit_transform(df):
        rows = model_grid.TRANSFORMED[dataset](df, "x")(df).collect()
        return {
            k: x.toArray().tolist() if isinstance(x, Vector) else x for k, x in rows
        }

    assert fit_transform(to_compressed_vectors(array_df, "x", 51)) == fit_transform(
        array_df
    )


@pytest.mark.parametrize(
    ("name", "indicator_type"), [("rus", "int"), ("rsm", "double")]
)
def test_training_sets_are_written_with_explicit_zeros(
    spark, small_books, tmp_path, name, indicator_type
):
    workspace = Workspace(spark, tmp_path)
    frame = ModelFrame.build(spark, small_books)
    data = frame.labelled()
    TrainingSets.begin(workspace, frame.vocabulary).write_set(name, data, seed=42)
    flattened_df = flatten(RESAMPLERS[name](data, 42), frame.vocabulary, indicator_type)
    workspace.write_csv("printed", name, flattened_df)

    def read_data_lines(subdir):
        part_files = tmp_path.glob(f"{subdir}/{name}/*.csv")
        return sorted(
            line for path in part_files for line in path.read_bytes().splitlines()[1:]
        )

    assert read_data_lines("training_sets") == read_data_lines("printed") != []
