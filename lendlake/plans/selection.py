"""Loan default model selection: compare classifiers, hyperparameters and feature options."""

from __future__ import annotations

from itertools import product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, expr, lit, when

from lendlake.functions.codes import default_label
from lendlake.functions.draws import random_index
from lendlake.operators.classifiers import (
    all_classifiers,
    boosted_trees,
    with_probabilities,
)
from lendlake.operators.encoding import NullPolicy, Vocabulary
from lendlake.operators.joins import union_all
from lendlake.operators.metrics import ranking_scores
from lendlake.operators.resampling import LabelledRows
from lendlake.plans.features import LABEL, loan_feature_table
from lendlake.plans.model_frame import (
    NEW_LOANS_CUTOFF_DATE,
    SPLIT_SEED,
    ModelFrame,
    get_feature_roles,
    is_old_loan,
)
from lendlake.plans.model_grid import MAX_ROWS_FOR_CONCURRENT_FITS
from lendlake.plans.predictions import MODEL_SEED
from lendlake.plans.scoring import MODELS, RiskModel, mean_probability
from lendlake.session import map_concurrently
from lendlake.sources.bank import Source
from lendlake.sources.scratch import materialize, create_small_dataframe
from lendlake.sources.workspace import Workspace

FOLDS = (1, 2, 3)
MAX_DEPTHS = (3, 5, 7)
L2_PENALTIES = (0.0, 0.01, 0.1)

TUNED_MODEL = "tuned"


def _candidates(seed: int) -> dict[tuple[str, float], Estimator]:
    """Build the search grid, keyed and sorted by (classifier name, hyperparameter value)."""
    grid = {}
    for base in all_classifiers(seed):
        param, values = (
            (base.maxDepth, MAX_DEPTHS)
            if base.hasParam("maxDepth")
            else (base.regParam, L2_PENALTIES)
        )
        grid |= {
            (type(base).__name__, float(value)): base.copy({param: value})
            for value in values
        }
    return dict(sorted(grid.items()))


def _evaluate_loan_level_auc(
    classifiers: list[Estimator], train: LabelledRows, test: DataFrame
) -> list[tuple[int, int, float | None]]:
    """Return (test loan count, default count, ROC AUC) for each classifier.

    AUC is computed from each loan's mean predicted probability.
    """
    names = [f"chance_{i}" for i in range(len(classifiers))]
    scored = with_probabilities(test, train, dict(zip(names, classifiers)))
    loans = materialize(
        scored.groupBy("loan_id", LABEL).agg(
            *(mean_probability(name).alias(name) for name in names)
        )
    )
    metrics = ranking_scores(
        loans.unpivot(LABEL, names, "name", "chance"), "name", LABEL, "chance"
    )
    results = {
        row.name: (row.row_count, row.positives, row.roc_auc)
        for row in metrics.collect()
    }
    return [results.get(name, (0, 0, None)) for name in names]


def tune_default_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Cross-validate 12 candidates on 3 folds grouped by loan, then refit and save the best.

    The grid varies max depth for tree models and the L2 penalty for logistic regression. The best
    candidate has the highest mean ROC AUC, with ties broken by ascending name and hyperparameter
    value. It can be loaded as a `RiskModel`. Within a fold, all candidates share one materialized
    training set and a single pass over the test rows.
    """
    workspace = Workspace(spark, output_dir)
    frame = ModelFrame.build(spark, source)
    candidates = _candidates(model_seed)
    loan_fold = random_index(len(FOLDS), split_seed, "fold", "loan_id") + 1

    def evaluate_fold(fold: int) -> dict[tuple[str, float], tuple]:
        train = frame.labelled(loan_fold != fold)
        test = frame.labelled(loan_fold == fold)
        return dict(
            zip(
                candidates,
                _evaluate_loan_level_auc(list(candidates.values()), train, test.rows),
            )
        )

    parallelism = (
        len(FOLDS) if frame.table.count() <= MAX_ROWS_FOR_CONCURRENT_FITS else 1
    )
    fold_results = dict(
        zip(FOLDS, map_concurrently(spark, evaluate_fold, FOLDS, parallelism))
    )
    fold_aucs = {
        key: [
            result[key][-1]
            for result in fold_results.values()
            if result[key][-1] is not None
        ]
        for key in candidates
    }
    mean_aucs = {key: fmean(aucs) for key, aucs in fold_aucs.items() if aucs}
    best_key = max(candidates, key=lambda key: mean_aucs.get(key, -1))
    model = RiskModel.train(frame, lit(True), classifier=candidates[best_key])
    model.save(workspace.path(MODELS, TUNED_MODEL))

    scores = create_small_dataframe(
        spark,
        [
            (*key, fold, *fold_results[fold][key], mean_aucs.get(key), key == best_key)
            for key, fold in product(candidates, FOLDS)
        ],
        "model string, setting double, fold int, test_loans bigint, test_defaults bigint, "
        "roc_area double, mean_roc_area double, chosen boolean",
    )
    return workspace.write_table("tuning_scores", scores.coalesce(1))


def _build_labelled_table(
    spark: SparkSession, source: Source, match_amounts: bool
) -> DataFrame:
    features = loan_feature_table(spark, source, match_amounts)
    return materialize(features.filter(default_label(col("loan_status")).isNotNull()))


def _run_trial(
    features: DataFrame,
    match_amounts: bool,
    nulls: NullPolicy,
    new_from: int,
    seed: int,
) -> DataFrame:
    roles = get_feature_roles(features)
    is_old = is_old_loan(new_from)
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in roles.numeric))
    is_train = is_old & is_complete if nulls == "skip" else is_old
    frame = ModelFrame(features, Vocabulary.fit(features.filter(is_train), roles))
    [(_, _, auc)] = _evaluate_loan_level_auc(
        [boosted_trees(seed)],
        frame.labelled(is_train, nulls),
        frame.labelled(~is_old).rows,
    )
    return features.agg(
        lit(match_amounts).alias("match_amounts"),
        lit(nulls).alias("null_policy"),
        count_if(is_train).alias("train_rows"),
        count_if(is_old & ~is_train).alias("skipped_rows"),
        count_distinct(when(is_train, col("loan_id"))).alias("train_loans"),
        count_if(~is_old).alias("test_rows"),
        count_distinct(when(~is_old, col("loan_id"))).alias("test_loans"),
        lit(auc).cast("double").alias("roc_area"),
    )


def evaluate_feature_options(
    spark: SparkSession,
    source: Source,
    match_amounts: bool = True,
    nulls: NullPolicy = "zero",
    new_from: int = NEW_LOANS_CUTOFF_DATE,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Train boosted trees on older loans with the given feature options and test on the rest.

    The null policy applies only to training rows. Test rows are never dropped; their nulls are
    filled with 0.
    """
    return _run_trial(
        _build_labelled_table(spark, source, match_amounts),
        match_amounts,
        nulls,
        new_from,
        model_seed,
    )


def compare_feature_options(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    new_from: int = NEW_LOANS_CUTOFF_DATE,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Compare `evaluate_feature_options` results for each `match_amounts` value and null policy."""

    def evaluate_null_policies(match_amounts: bool) -> DataFrame:
        features = _build_labelled_table(spark, source, match_amounts)

        def evaluate_policy(nulls: NullPolicy) -> DataFrame:
            return _run_trial(features, match_amounts, nulls, new_from, model_seed)

        return union_all(map_concurrently(spark, evaluate_policy, ("zero", "skip")))

    scores = union_all(map_concurrently(spark, evaluate_null_policies, (True, False)))
    return Workspace(spark, output_dir).write_table("feature_option_scores", scores)
