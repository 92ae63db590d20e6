"""Individual loan default models: predictions, feature importance and rule-based baselines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from lendlake.functions.codes import default_label
from lendlake.operators import classifiers
from lendlake.operators.classifiers import (
    Model,
    fit_classifiers,
    predicted_label,
    with_probability,
)
from lendlake.operators.encoding import FEATURES
from lendlake.operators.logistic import fit_to_convergence
from lendlake.operators.metrics import confusion_matrices, with_scores
from lendlake.operators.resampling import LabelledRows, in_training
from lendlake.plans.accounts import account_trans_rollup
from lendlake.plans.features import LABEL, ROW_KEY
from lendlake.plans.loan_level import count_feature_rows_per_loan
from lendlake.plans.model_frame import SPLIT_SEED, ModelFrame, assign_split
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.scratch import create_small_dataframe

MODEL_SEED = 7


def _fit_on_training_rows(
    classifier: Estimator, data: LabelledRows, seed: int
) -> Model | None:
    train_data = replace(data, rows=data.rows.filter(in_training(seed, *data.key)))
    return fit_classifiers([classifier], train_data)[0]


def predict_defaults(
    spark: SparkSession,
    source: Source,
    classifier: Estimator,
    split_seed: int = SPLIT_SEED,
) -> DataFrame:
    """Fit a probabilistic classifier on the training split and score every model frame row."""
    data = ModelFrame.build(spark, source).labelled()
    model = _fit_on_training_rows(classifier, data, split_seed)
    return with_probability(data.rows, model, FEATURES).select(
        *ROW_KEY,
        LABEL,
        assign_split(split_seed, *ROW_KEY).alias("split"),
        "probability",
        predicted_label(col("probability")).alias("prediction"),
    )


def decision_tree_predictions(
    spark: SparkSession,
    source: Source,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Predict each row's default probability using a decision tree of depth 5."""
    return predict_defaults(
        spark, source, classifiers.decision_tree(model_seed), split_seed
    )


def logistic_regression_predictions(
    spark: SparkSession, source: Source, split_seed: int = SPLIT_SEED
) -> DataFrame:
    """Predict each row's default probability using unregularized logistic regression."""
    return predict_defaults(
        spark, source, classifiers.logistic_regression(), split_seed
    )


def random_forest_predictions(
    spark: SparkSession,
    source: Source,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Predict each row's default probability using a random forest of 20 trees."""
    return predict_defaults(
        spark, source, classifiers.random_forest(model_seed), split_seed
    )


def boosted_trees_predictions(
    spark: SparkSession,
    source: Source,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Predict each row's default probability using 20 gradient-boosted trees."""
    return predict_defaults(
        spark, source, classifiers.boosted_trees(model_seed), split_seed
    )


def forest_feature_importance(
    spark: SparkSession,
    source: Source,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Rank features by their normalized, impurity-based importance in the random forest."""
    frame = ModelFrame.build(spark, source)
    names = frame.vocabulary.feature_names
    forest = classifiers.random_forest(model_seed)
    model = _fit_on_training_rows(forest, frame.labelled(), split_seed)
    importances = model.featureImportances.toArray() if model else [0.0] * len(names)
    ranked_indexes = sorted(range(len(names)), key=lambda i: (-importances[i], i))
    return create_small_dataframe(
        spark,
        [
            (i, names[i], importances[i], rank)
            for rank, i in enumerate(ranked_indexes, start=1)
        ],
        "feature_index int, feature_name string, importance double, importance_rank int",
    )


def logistic_risk_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Fit logistic regression to convergence on the full model frame and return its coefficients.

    Coefficients are on the original feature scales, and index -1 is the intercept. Indicator
    features are collinear, so only per-row sums are meaningful. The result is empty unless both
    classes are present.
    """
    schema = "feature_index int, feature_name string, coefficient double"
    frame = ModelFrame.build(spark, source)
    data = frame.labelled()
    if data.balance.minority is None:
        return create_small_dataframe(spark, [], schema)
    intercept, coefficients = fit_to_convergence(data)
    names = ["intercept", *frame.vocabulary.feature_names]
    indexes = range(-1, len(coefficients))
    return create_small_dataframe(
        spark, zip(indexes, names, [intercept, *coefficients], strict=True), schema
    )


def baseline_rule_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute metrics for three baseline rules that a trained model should outperform.

    The rules predict default never, always, or if the account was ever overdrawn. All feature rows
    of a loan share a label and prediction, so weighting loans by their row counts gives row-level
    metrics without building the model frame.
    """
    bank = open_bank(spark, source)
    overdrawn_accounts = (
        account_trans_rollup(
            spark, bank.replacing(trans=bank.trans.filter("balance < 0"))
        )
        .join(bank.account, "account_id", "left_semi")
        .selectExpr("account_id", "1 AS overdrawn")
    )
    loans = count_feature_rows_per_loan(bank).join(
        overdrawn_accounts, "account_id", "left"
    )
    rules = {
        "never_default": lit(0),
        "always_default": lit(1),
        "ever_overdrawn": zeroifnull("overdrawn"),
    }
    weight = col("loans") * col("rows_per_loan")
    label = default_label(col("status"))
    return with_scores(confusion_matrices(loans, label, rules, "rule", weight))
