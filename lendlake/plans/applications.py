"""Evaluation of how well defaults can be predicted at loan origination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, struct

from lendlake.operators.classifiers import with_all_probabilities
from lendlake.operators.encoding import FEATURES, Vocabulary
from lendlake.operators.joins import union_all
from lendlake.operators.metrics import ranking_scores
from lendlake.operators.resampling import LabelledRows
from lendlake.plans.accounts import (
    SUMMARY_COLUMNS,
    account_district_features,
    account_trans_rollup,
)
from lendlake.plans.features import LABEL
from lendlake.plans.history import loan_history_features
from lendlake.plans.model_frame import (
    NEW_LOANS_CUTOFF_DATE,
    get_feature_roles,
    is_old_loan,
)
from lendlake.plans.predictions import MODEL_SEED
from lendlake.session import map_concurrently
from lendlake.sources.bank import Bank, Source, open_bank
from lendlake.sources.scratch import materialize, materialize_all

# Year-specific district statistics, which would leak future data into earlier loans.
_YEARLY_DISTRICT_COLUMNS = (
    "unemployment_rate_95",
    "unemployment_rate_96",
    "no_crimes_95",
    "no_crimes_96",
)


def _build_feature_sets(spark: SparkSession, bank: Bank) -> dict[str, DataFrame]:
    """Build two labelled loan feature tables that differ only in the transactions they aggregate.

    All join inputs are materialized so AQE can split skewed partitions (accounts with many loans).
    """
    history_df, accounts_df, rollup_df = materialize_all(
        loan_history_features(spark, bank).filter(isnotnull(LABEL)),
        account_district_features(spark, bank).drop(*_YEARLY_DISTRICT_COLUMNS),
        account_trans_rollup(spark, bank),
    )
    as_of_df = materialize(history_df.join(accounts_df, "account_id", "left"))
    all_time_df = materialize(
        as_of_df.drop(*SUMMARY_COLUMNS).join(rollup_df, "account_id", "left")
    )
    return {
        "at_application": as_of_df,
        "with_hindsight": all_time_df.select(as_of_df.columns),
    }


def application_model_scores(
    spark: SparkSession,
    source: Source,
    new_from: int = NEW_LOANS_CUTOFF_DATE,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Evaluate the four classifiers out of time, with and without post-origination data.

    Each loan is one row. Models are trained on loans granted before `new_from` and score the rest.
    The 'at_application' feature set aggregates only transactions before the loan date, while
    'with_hindsight' aggregates all of them, as the feature table does. The difference in `roc_auc`
    measures data leakage: the performance a model would lose when scoring real applications.
    """
    feature_sets = _build_feature_sets(spark, open_bank(spark, source))
    is_train = is_old_loan(new_from)

    def train_and_predict(feature_set: str) -> DataFrame:
        df = feature_sets[feature_set]
        encoded_df = Vocabulary.fit(df.filter(is_train), get_feature_roles(df)).encode(
            df
        )
        train = LabelledRows(encoded_df.filter(is_train), ("loan_id",), LABEL, FEATURES)
        scored_df, models = with_all_probabilities(
            encoded_df.filter(~is_train), train, model_seed
        )
        trial = struct(lit(feature_set).alias("feature_set"), "model")
        return scored_df.unpivot(LABEL, models, "model", "probability").withColumn(
            "trial", trial
        )

    predictions_df = union_all(map_concurrently(spark, train_and_predict, feature_sets))
    return ranking_scores(predictions_df, "trial", LABEL, "probability").selectExpr(
        "trial.*",
        "row_count AS loan_count",
        "positives AS default_count",
        "roc_auc",
        "brier_score",
    )
