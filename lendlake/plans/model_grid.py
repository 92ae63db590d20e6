"""Compare four loan default classifiers across seven variants of the model frame."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from lendlake.operators.classifiers import (
    laid_out,
    predicted_label,
    with_all_probabilities,
)
from lendlake.operators.encoding import FEATURES, NullPolicy
from lendlake.operators.metrics import CONFUSION_CELLS, confusion_matrices, with_scores
from lendlake.operators.resampling import LabelledRows, in_training
from lendlake.operators.vectors import (
    to_compressed_vectors,
    get_feature_count,
    fit_projection,
    fit_scaler,
)
from lendlake.plans.features import LABEL, ROW_KEY
from lendlake.plans.model_frame import SPLIT_SEED, ModelFrame, assign_split
from lendlake.plans.predictions import MODEL_SEED
from lendlake.plans.training_sets import (
    MAIN_SET,
    OVERSAMPLED_SET,
    RESAMPLERS,
    RESAMPLING_SEED,
    SYNTHETIC_SET,
    UNDERSAMPLED_SET,
    TrainingSets,
)
from lendlake.session import map_concurrently, locked_cached_property
from lendlake.sources.bank import Source
from lendlake.sources.scratch import checkpoint_rows, create_small_dataframe
from lendlake.sources.workspace import Workspace

SCORES = "scores"
SCORE_TABLE = "final_model_result"

# Up to this size a frame cannot saturate a cluster, so all datasets are trained concurrently.
# Above it they run sequentially, so one dataset's shuffles do not evict another's cached data.
MAX_ROWS_FOR_CONCURRENT_FITS = 5_000_000

MAIN_DATASET = "df_main"

# Datasets with transformed features, mapped to the function that fits the transformation.
TRANSFORMED = {
    "df_pca": fit_projection,
    "StandardScaler": partial(fit_scaler, StandardScaler),
    "MinMaxScaler": partial(fit_scaler, MinMaxScaler),
}

# Class-balanced datasets, mapped to the stored training set and the key of its resampled rows.
RESAMPLED_DATASETS = {
    "df_rus": (UNDERSAMPLED_SET, ROW_KEY),
    "df_ros": (OVERSAMPLED_SET, (*ROW_KEY, "copy_no")),
    "df_rsm": (SYNTHETIC_SET, (*ROW_KEY, "synthetic_no")),
}

DATASETS = (MAIN_DATASET, *RESAMPLED_DATASETS, *TRANSFORMED)


def _evaluate_classifiers(
    training: LabelledRows, test: DataFrame, seed: int
) -> list[Row]:
    """Fit the four classifiers and compute their confusion matrices in one pass over `test`."""
    scored, model_names = with_all_probabilities(test, training, seed)
    predictions = {name: predicted_label(col(name)) for name in model_names}
    return confusion_matrices(scored, col(LABEL), predictions, "model").collect()


def _materialize_training_vectors(training: LabelledRows) -> LabelledRows:
    """Partition and checkpoint the rows, so they and their transformations need no further shuffle.

    Features are stored as ML vectors, which the scalers and classifiers read without conversion.
    """
    feature_count = get_feature_count(training.rows, FEATURES)
    training = laid_out(training, training.rows.count())
    return replace(
        training,
        rows=checkpoint_rows(
            to_compressed_vectors(training.rows, FEATURES, feature_count)
        ),
    )


def _split_train_test(
    data: LabelledRows, is_train: Column
) -> tuple[LabelledRows, DataFrame, int]:
    """Return the training set, the test rows, and the total row count."""
    return (
        replace(data, rows=data.rows.filter(is_train)),
        data.rows.filter(~is_train),
        data.rows.count(),
    )


def _run_grid(
    spark: SparkSession,
    experiment: Callable[[str], tuple[Mapping[str, int], list[Row]]],
    frame_rows: int,
) -> DataFrame:
    """Run `experiment` per dataset. It returns named row counts and a confusion matrix per model."""
    concurrency = len(DATASETS) if frame_rows <= MAX_ROWS_FOR_CONCURRENT_FITS else 1
    results = map_concurrently(spark, experiment, DATASETS, concurrency)
    rows = [
        (model, dataset, *row_counts.values(), *confusion_counts)
        for dataset, (row_counts, matrices) in zip(DATASETS, results)
        for model, *confusion_counts in matrices
    ]
    count_fields = ", ".join(
        f"{name} bigint" for name in (*results[0][0], *CONFUSION_CELLS)
    )
    scores = create_small_dataframe(
        spark, rows, f"model string, dataset string, {count_fields}"
    )
    return with_scores(scores).coalesce(1)


@dataclass
class _RowSplitGrid:
    """The model grid with a row-level train/test split.

    Each training set is requested once, by the first experiment that needs it. Models can therefore
    be fitted on one set while a slower set is still being built.
    """

    workspace: Workspace
    training_set: Callable[[str], LabelledRows]
    split_seed: int
    model_seed: int

    @locked_cached_property
    def main(self) -> LabelledRows:
        return self.training_set(MAIN_SET)

    @locked_cached_property
    def main_split(self) -> tuple[LabelledRows, DataFrame, int]:
        training, test, row_count = self._split_rows(self.main)
        return _materialize_training_vectors(training), test, row_count

    @locked_cached_property
    def main_vectors(self) -> DataFrame:
        """The full main set, checkpointed for the five passes that fit PCA and the scalers."""
        rows = self.main.rows
        return checkpoint_rows(
            to_compressed_vectors(rows, FEATURES, get_feature_count(rows, FEATURES))
        )

    def store_scores(self, frame_rows: int) -> DataFrame:
        scores = _run_grid(self.workspace.spark, self._experiment, frame_rows)
        self.workspace.write_csv(SCORES, SCORE_TABLE, scores)
        return self.workspace.write_table(SCORE_TABLE, scores)

    def _split_rows(self, data: LabelledRows) -> tuple[LabelledRows, DataFrame, int]:
        return _split_train_test(data, in_training(self.split_seed, *data.key))

    def _experiment(self, dataset: str) -> tuple[dict[str, int], list[Row]]:
        if dataset in RESAMPLED_DATASETS:
            name, _ = RESAMPLED_DATASETS[dataset]
            training, test, row_count = self._split_rows(self.training_set(name))
        else:
            training, test, row_count = self.main_split
        if dataset in TRANSFORMED:
            transform = TRANSFORMED[dataset](self.main_vectors, FEATURES)
            training = replace(training, rows=transform(training.rows))
            test = transform(test)
        return {"dataset_rows": row_count}, _evaluate_classifiers(
            training, test, self.model_seed
        )


def score_training_sets(
    workspace: Workspace, split_seed: int, model_seed: int
) -> DataFrame:
    """Run the grid on the workspace's training sets, and overwrite the score table and its CSV."""
    grid = _RowSplitGrid(
        workspace, TrainingSets.open(workspace).read, split_seed, model_seed
    )
    *_, frame_rows = grid.main_split
    return grid.store_scores(frame_rows)


def train_model_grid(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    resampling_seed: int = RESAMPLING_SEED,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
    match_amounts: bool = True,
    nulls: NullPolicy = "zero",
) -> DataFrame:
    """Write the training sets, fit the 28 models on them, and store their test scores.

    Each dataset is built from the whole frame before a row-level split. Rows of one loan, and
    copies of one row, end up in both train and test, so data leakage inflates these scores.
    `model_grid_without_leakage` estimates performance on unseen loans.
    """
    workspace = Workspace(spark, output_dir)
    frame = ModelFrame.build(spark, source, match_amounts)
    training_sets = TrainingSets.begin(workspace, frame.vocabulary)
    data = frame.labelled(nulls=nulls)

    def materialize_training_set(name: str) -> LabelledRows:
        training_sets.write_set(name, data, resampling_seed)
        return training_sets.read(name)

    grid = _RowSplitGrid(workspace, materialize_training_set, split_seed, model_seed)
    return grid.store_scores(frame.table.count())


def model_grid_without_leakage(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    resampling_seed: int = RESAMPLING_SEED,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
    match_amounts: bool = True,
    nulls: NullPolicy = "zero",
) -> DataFrame:
    """Evaluate the 28 model and dataset combinations on fully held-out loans.

    The data is split by loan first. Resampling, PCA and scaling are fitted on training rows only,
    and all models are evaluated on the same test rows, which are never resampled. Each loan's split
    assignment is stored with the scores.
    """
    workspace = Workspace(spark, output_dir)
    data = ModelFrame.build(spark, source, match_amounts).labelled(nulls=nulls)
    loans = data.rows.select("loan_id").distinct()
    split = assign_split(split_seed, "loan_id")
    workspace.write_table("loan_split", loans.withColumn("split", split))

    is_train = in_training(split_seed, "loan_id")
    base_training, base_test, frame_rows = _split_train_test(data, is_train)
    base_training = _materialize_training_vectors(base_training)
    resampling_input = replace(data, rows=data.rows.filter(is_train))

    def run_experiment(dataset: str) -> tuple[dict[str, int], list[Row]]:
        training, test = base_training, base_test
        if dataset in RESAMPLED_DATASETS:
            name, key = RESAMPLED_DATASETS[dataset]
            balanced = RESAMPLERS[name](resampling_input, resampling_seed)
            rows = checkpoint_rows(balanced.select(*key, LABEL, FEATURES))
            training = LabelledRows(rows, key, LABEL, FEATURES)
        if dataset in TRANSFORMED:
            transform = TRANSFORMED[dataset](training.rows, FEATURES)
            training = replace(training, rows=transform(training.rows))
            test = transform(test)
        row_counts = {"frame_rows": frame_rows, "train_rows": training.rows.count()}
        return row_counts, _evaluate_classifiers(training, test, model_seed)

    return workspace.write_table(
        "unseen_loan_scores", _run_grid(spark, run_experiment, frame_rows)
    )
