"""Persist a loan default model with its vocabulary and use it to rank running loans by risk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc

from lendlake.functions.codes import FINISHED_STATUSES, RUNNING_STATUSES
from lendlake.operators.classifiers import (
    Model,
    boosted_trees,
    fit_classifiers,
    with_probability,
)
from lendlake.operators.encoding import FEATURES, Vocabulary
from lendlake.operators.numbering import with_row_number
from lendlake.plans.model_frame import ModelFrame
from lendlake.plans.predictions import MODEL_SEED
from lendlake.session import map_concurrently
from lendlake.sources.bank import Source
from lendlake.sources.files import join_path
from lendlake.sources.workspace import Workspace

MODELS = "models"

# Subdirectory of a saved model that holds the fitted classifier, even if it is not tree-based.
_FITTED_MODEL_NAME = "trees"


def mean_probability(probability_col: str) -> Column:
    """Average in fixed point so the result is independent of row order and identical loans tie."""
    return avg(col(probability_col).cast("decimal(18, 17)")).cast("double")


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier with its feature vocabulary and training loan IDs.

    If there are no training loans, `fitted` is None and scoring any loan fails the job.
    """

    fitted: Model | None
    vocabulary: Vocabulary
    training_loans: DataFrame

    @classmethod
    def train(
        cls,
        frame: ModelFrame,
        where: Column,
        seed: int = MODEL_SEED,
        classifier: Estimator | None = None,
    ) -> RiskModel:
        """Fit `classifier` (boosted trees by default) on the labelled rows matching `where`."""
        data = frame.labelled(where)
        [fitted] = fit_classifiers([classifier or boosted_trees(seed)], data)
        return cls(fitted, frame.vocabulary, data.rows.select("loan_id").distinct())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        loans = spark.read.schema("loan_id bigint").parquet(
            join_path(folder, "training_loans")
        )
        model_path = join_path(folder, _FITTED_MODEL_NAME)
        fitted = (
            None
            if loans.isEmpty()
            else DefaultParamsReader.loadParamsInstance(model_path, spark)
        )
        return cls(
            fitted, Vocabulary.load(spark, join_path(folder, "vocabulary")), loans
        )

    def save(self, folder: str) -> None:
        """Save the model under `folder`, overwriting any existing model."""
        writers = {
            "vocabulary": self.vocabulary.save,
            "training_loans": self.training_loans.write.mode("overwrite").parquet,
        }
        if self.fitted is not None:
            writers[_FITTED_MODEL_NAME] = self.fitted.write().overwrite().save
        spark = self.training_loans.sparkSession
        map_concurrently(
            spark, lambda name: writers[name](join_path(folder, name)), writers
        )

    def score(self, feature_rows: DataFrame, *group_cols: str) -> DataFrame:
        """Return the feature row count and mean default probability for each loan."""
        scored = with_probability(
            self.vocabulary.encode(feature_rows), self.fitted, FEATURES
        )
        return scored.groupBy("loan_id", *group_cols).agg(
            count("*").alias("row_count"),
            mean_probability("probability").alias("probability"),
        )


def score_running_loans(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    model_seed: int = MODEL_SEED,
) -> DataFrame:
    """Train on finished loans, save the model, and rank running loans by default probability."""
    workspace = Workspace(spark, output_dir)
    folder = workspace.path(MODELS, "finished_loans")
    frame = ModelFrame.build(spark, source)
    status = col("loan_status")
    RiskModel.train(frame, status.isin(*FINISHED_STATUSES), model_seed).save(folder)

    running_loans = frame.table.filter(status.isin(*RUNNING_STATUSES))
    scores = RiskModel.load(spark, folder).score(running_loans, "loan_status")
    ranked = with_row_number(scores, [desc("probability"), "loan_id"], "risk_rank")
    return workspace.write_table("running_loan_risk", ranked)
