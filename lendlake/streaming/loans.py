"""Default risk scoring for a stream of loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct

from lendlake.operators.classifiers import predicted_label
from lendlake.operators.joins import filter_by_batch_keys
from lendlake.plans.features import AccountRecords
from lendlake.plans.model_frame import NEW_LOANS_CUTOFF_DATE, ModelFrame
from lendlake.plans.scoring import MODELS, RiskModel
from lendlake.sources.bank import Bank
from lendlake.sources.files import HadoopPath, join_path
from lendlake.sources.scratch import materialize
from lendlake.sources.workspace import Workspace
from lendlake.streaming.live_table import LIVE, LiveTable


def _load_or_train_model(
    bank: Bank, records: AccountRecords, workspace: Workspace, trained_before: int
) -> RiskModel:
    """Load the model, training it only on the first run so scores are stable across restarts."""
    model_dir = workspace.path(MODELS, "arriving_loans")
    marker = HadoopPath(workspace.spark, join_path(model_dir, "complete.json"))
    training_params = {"trained_before": trained_before}
    if not marker.exists():
        model_frame = ModelFrame.of(records.feature_rows(bank.loan))
        model = RiskModel.train(model_frame, col("loan_date") < trained_before)
        model.save(model_dir)
        if model.fitted is not None:
            marker.create_json(training_params)
    elif marker.read_json() != training_params:
        raise ValueError(f"The model in {model_dir} was made with {marker.read_json()}")
    return RiskModel.load(workspace.spark, model_dir)


def _keep_first_score_per_loan(scores: DataFrame) -> DataFrame:
    first = min_by(
        struct("row_count", "in_training", "probability", "batch_id"), "batch_id"
    )
    return (
        scores.groupBy("loan_id").agg(first.alias("first")).select("loan_id", "first.*")
    )


def _with_prediction(scores: DataFrame) -> DataFrame:
    return scores.drop("batch_id").withColumn(
        "prediction", predicted_label(col("probability"))
    )


def loan_scores(
    loans: DataFrame,
    bank: Bank,
    workspace: Workspace,
    trained_before: int = NEW_LOANS_CUTOFF_DATE,
) -> LiveTable:
    """Build a live table with one default risk score per incoming loan.

    The model is trained on the bank's loans dated before `trained_before`, a packed date. Account
    features are computed once at startup to avoid rescanning transactions in every batch. Loan
    status is not a model input, and a redelivered loan keeps its first score.
    """
    records = AccountRecords(bank)
    model = _load_or_train_model(bank, records, workspace, trained_before)
    training_loans = model.training_loans.withColumn("in_training", lit(True))

    def score_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_loans = materialize(batch.distinct())
        return (
            model.score(records.feature_rows(batch_loans))
            .join(
                filter_by_batch_keys(training_loans, batch_loans, "loan_id"),
                "loan_id",
                "left",
            )
            .fillna(False, ["in_training"])
            .withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    return LiveTable(
        loans,
        workspace.path(LIVE, "loan_scores"),
        "loan_id bigint, row_count bigint, in_training boolean, probability double, "
        "batch_id bigint",
        score_batch,
        _keep_first_score_per_loan,
        _with_prediction,
    )
