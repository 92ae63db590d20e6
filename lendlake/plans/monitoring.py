"""Monitoring for a deployed loan default model: threshold selection and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from lendlake.functions.codes import default_label
from lendlake.operators.drift import population_stability
from lendlake.operators.metrics import compute_probability_band_metrics
from lendlake.operators.resampling import in_training
from lendlake.plans.features import LABEL, loan_feature_table
from lendlake.plans.model_frame import (
    NEW_LOANS_CUTOFF_DATE,
    SPLIT_SEED,
    ModelFrame,
    get_feature_roles,
    is_old_loan,
)
from lendlake.plans.predictions import MODEL_SEED
from lendlake.plans.scoring import RiskModel
from lendlake.sources.bank import Source

_LOAN_METRIC_ALIASES = {
    "row_count": "loan_count",
    "positives": "default_count",
    "observed_rate": "default_rate",
    "precision": "default_precision",
    "recall": "default_recall",
}


def default_score_bands(
    spark: SparkSession,
    source: Source,
    bands: int = 20,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Bin held-out loans by default probability, to check calibration and choose a threshold.

    Boosted trees are trained on 70% of the loans and score the rest. Within a band, `default_rate`
    should be near `mean_probability`. The last three columns show how many loans, and how many of
    the defaults, would be flagged with the threshold at this band's lower bound.
    """
    frame = ModelFrame.build(spark, source)
    is_train = in_training(split_seed, "loan_id")
    labelled_rows = frame.table.withColumn(LABEL, default_label(col("loan_status")))
    scores = RiskModel.train(frame, is_train, model_seed).score(
        labelled_rows.filter(~is_train & isnotnull(LABEL)), LABEL
    )
    return compute_probability_band_metrics(
        scores, LABEL, "probability", bands
    ).withColumnsRenamed(_LOAN_METRIC_ALIASES)


def feature_drift(
    spark: SparkSession, source: Source, new_from: int = NEW_LOANS_CUTOFF_DATE
) -> DataFrame:
    """Measure the drift in each feature's distribution between older loans and new ones.

    `psi` is the population stability index over the rows of the feature table. By common practice,
    a feature below 0.1 is stable, and one above 0.25 calls for retraining the model.
    """
    table = loan_feature_table(spark, source)
    return population_stability(table, get_feature_roles(table), is_old_loan(new_from))
