"""Four Spark ML classifiers, trained deterministically for a given dataset and seed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, raise_error, zeroifnull

from lendlake.cache_room import CacheBudget, eviction_safe_cache_bytes
from lendlake.operators.resampling import LabelledRows
from lendlake.operators.vectors import to_compressed_vectors, get_feature_count
from lendlake.session import map_concurrently
from lendlake.sources.scratch import checkpoint_rows

MAX_ROWS_PER_TASK = 200_000
DECISION_THRESHOLD = 0.5

Model = ProbabilisticClassificationModel

_TREE_PARAMS = {"maxDepth": 5, "maxBins": 32}

# A pass over this many rows takes about as long as starting a task and merging its result.
_MIN_ROWS_PER_TASK = 5000

# For each row, tree training caches a bin index per feature plus the label, weights and errors.
_CACHED_FEATURE_BYTES = 4
_CACHED_ROW_BYTES = 200

_FIT_CACHE_BUDGET = CacheBudget()


def decision_tree(seed: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity="gini", seed=seed, **_TREE_PARAMS)


def logistic_regression(
    max_iter: int = 100, tolerance: float = 1e-6
) -> LogisticRegression:
    return LogisticRegression(
        family="binomial", regParam=0.0, maxIter=max_iter, tol=tolerance
    )


def random_forest(seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=20,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        seed=seed,
        **_TREE_PARAMS,
    )


def boosted_trees(seed: int) -> GBTClassifier:
    return GBTClassifier(
        maxIter=20, stepSize=0.1, lossType="logistic", seed=seed, **_TREE_PARAMS
    )


def all_classifiers(seed: int) -> list[Estimator]:
    return [
        decision_tree(seed),
        logistic_regression(),
        random_forest(seed),
        boosted_trees(seed),
    ]


def laid_out(data: LabelledRows, size: int) -> LabelledRows:
    """Repartition evenly and sort, so the layout depends only on the keys and the row count `size`.

    Bootstrap samples and candidate splits are drawn per partition. This layout makes the model
    independent of the input files and the cluster, and lost partitions are recomputed identically.
    Training makes hundreds of passes, so small inputs get few partitions: a pass is fastest when
    the work in one task equals the total overhead of all tasks.
    """
    n_partitions = max(
        math.isqrt(size // _MIN_ROWS_PER_TASK), math.ceil(size / MAX_ROWS_PER_TASK)
    )
    rows = data.rows.repartition(max(n_partitions, 1), *data.key).sortWithinPartitions(
        *data.key
    )
    return replace(data, rows=rows, laid_out_size=size)


def _materialise_examples(data: LabelledRows, size: int, width: int) -> DataFrame:
    """Checkpoint the partitioned rows in Spark ML format, storing mostly-zero vectors as sparse.

    Training validates every stored value on each read, and every task carries the input's lineage.
    Sparse vectors drop the zeros, and checkpointing truncates the lineage.
    """
    compressed = replace(
        data, rows=to_compressed_vectors(data.rows, data.features, width)
    )
    if compressed.laid_out_size is None:
        compressed = laid_out(compressed, size)
    label = col(data.label).cast("double")
    return checkpoint_rows(
        compressed.rows.select(data.features, label).toDF("features", "label")
    )


def fit_classifiers(
    classifiers: Sequence[Estimator], data: LabelledRows
) -> list[Model | None]:
    """Fit the classifiers on one shared checkpoint, returning None for each if `data` is empty.

    Each fit caches its own representation of the rows and scans it up to hundreds of times. Fits
    across all callers therefore run concurrently only while their combined caches fit in memory.
    """
    size = data.rows.count() if data.laid_out_size is None else data.laid_out_size
    if not size:
        return [None] * len(classifiers)
    n_features = get_feature_count(data.rows, data.features)
    spark = data.rows.sparkSession
    examples = _materialise_examples(data, size, n_features)
    cached_bytes = size * (_CACHED_ROW_BYTES + _CACHED_FEATURE_BYTES * n_features)

    def fit(classifier: Estimator) -> Model:
        with _FIT_CACHE_BUDGET.claim(cached_bytes, eviction_safe_cache_bytes(spark)):
            return classifier.fit(examples)

    return map_concurrently(spark, fit, classifiers)


def with_probability(
    rows: DataFrame,
    model: Model | None,
    features_col: str,
    output_col: str = "probability",
) -> DataFrame:
    """Add the predicted probability of label 1. Without a model, scoring any row fails the job."""
    if model is None:
        return rows.withColumn(
            output_col, raise_error("There were no training rows").cast("double")
        )
    column_params = {
        model.featuresCol: "_vector",
        model.probabilityCol: "_chances",
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    scored = model.transform(
        rows.withColumn("_vector", array_to_vector(features_col)), column_params
    )
    # A tree trained without label 1 has no entry for it in the probability vector.
    probability = zeroifnull(get(vector_to_array("_chances"), 1))
    return scored.withColumn(output_col, probability).drop("_vector", "_chances")


def with_probabilities(
    test: DataFrame, training: LabelledRows, classifiers: Mapping[str, Estimator]
) -> DataFrame:
    """Fit the named classifiers and add a probability column to `test` for each.

    If the training set is empty, label 1 was never observed, so every probability is 0.
    """
    for name, model in zip(
        classifiers, fit_classifiers(list(classifiers.values()), training)
    ):
        if model is None:
            test = test.withColumn(name, lit(0.0))
        else:
            test = with_probability(test, model, training.features, name)
    return test


def with_all_probabilities(
    test: DataFrame, training: LabelledRows, seed: int
) -> tuple[DataFrame, list[str]]:
    """Run `with_probabilities` with all four classifiers and also return the new column names."""
    classifiers = {
        type(estimator).__name__: estimator for estimator in all_classifiers(seed)
    }
    return with_probabilities(test, training, classifiers), list(classifiers)


def predicted_label(probability: Column) -> Column:
    return (probability > DECISION_THRESHOLD).cast("int")
