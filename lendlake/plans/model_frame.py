"""The model frame: the feature table as labelled vectors, and its scaled and PCA variants.

A vector holds the 31 numeric columns, with nulls as zeros, followed by one-hot indicators for the
eight categorical columns. Ids, dates and the loan status are excluded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from lendlake.functions.codes import default_label
from lendlake.operators.encoding import (
    FEATURES,
    UNSEEN_VALUES,
    ColumnRoles,
    NullPolicy,
    Vocabulary,
    deduplicate_names,
)
from lendlake.operators.resampling import LabelledRows, in_training
from lendlake.operators.vectors import PrincipalComponents, Scaler, fit_scaler
from lendlake.plans.features import LABEL, ROW_KEY, loan_feature_table
from lendlake.sources.bank import Source
from lendlake.sources.scratch import materialize, create_small_dataframe
from lendlake.sources.workspace import Workspace

SPLIT_SEED = 1

# Name of the label column in flattened output, which has one column per feature.
LABEL_COLUMN = "Defaulter"

# Default cutoff: loans granted on or after this packed date count as new.
NEW_LOANS_CUTOFF_DATE = 980101

VOCABULARIES = "vocabularies"


def get_feature_roles(table: DataFrame) -> ColumnRoles:
    """Return the numeric and categorical features. The status is excluded as it leaks the label."""
    return ColumnRoles.of(table.schema, leave_out=(*ROW_KEY, "loan_status", LABEL))


@dataclass(frozen=True)
class ModelFrame:
    """The materialized feature table and a vocabulary fitted on all its rows, labelled or not.

    The table is stored with raw strings and encoded on each read. That is several times smaller than
    the vectors, and scans that need only keys and labels can prune the other columns.
    """

    table: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def build(
        cls, spark: SparkSession, source: Source, match_amounts: bool = True
    ) -> ModelFrame:
        return cls.of(loan_feature_table(spark, source, match_amounts))

    @classmethod
    def of(cls, feature_table: DataFrame) -> ModelFrame:
        table = materialize(feature_table)
        return cls(table, Vocabulary.fit(table, get_feature_roles(table)))

    def labelled(
        self, where: Column | None = None, nulls: NullPolicy = "zero"
    ) -> LabelledRows:
        """Return the encoded rows of loans with a known status, optionally filtered by `where`."""
        rows = self.table if where is None else self.table.filter(where)
        rows = rows.withColumn(LABEL, default_label(col("loan_status"))).filter(
            isnotnull(LABEL)
        )
        encoded = self.vocabulary.encode(rows, nulls).select(*ROW_KEY, LABEL, FEATURES)
        return LabelledRows(encoded, ROW_KEY, LABEL, FEATURES)


def get_flat_column_names(vocabulary: Vocabulary) -> list[str]:
    """Return the flattened column names: numeric features, the label, and then the indicators."""
    names = vocabulary.feature_names
    numeric_count = len(vocabulary.roles.numeric)
    return deduplicate_names(
        [*names[:numeric_count], LABEL_COLUMN, *names[numeric_count:]]
    )


def flatten(
    rows: DataFrame,
    vocabulary: Vocabulary,
    indicator_type: str = "int",
    *,
    zeros: bool = True,
) -> DataFrame:
    """Expand labelled vectors into the columns named by `get_flat_column_names`.

    If `zeros` is false, indicators equal to 0 become null.
    """
    numeric_count = len(vocabulary.roles.numeric)
    elements = [f"{FEATURES}[{index}]" for index in range(vocabulary.width)]
    values = [
        expr if zeros else f"IF({expr} = 0, NULL, {expr})"
        for expr in elements[numeric_count:]
    ]
    indicators = [f"CAST({value} AS {indicator_type})" for value in values]
    return rows.selectExpr(*elements[:numeric_count], LABEL, *indicators).toDF(
        *get_flat_column_names(vocabulary)
    )


def is_old_loan(new_from: int) -> Column:
    """Check whether a loan was granted before the packed date `new_from`. Undated loans are new."""
    return coalesce(col("loan_date") < new_from, lit(False))


def assign_split(seed: int, *key: str) -> Column:
    return when(in_training(seed, *key), "train").otherwise("test")


def category_vocabulary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot vocabulary, and return each category's index, name and row count."""
    table = loan_feature_table(spark, source)
    vocabulary = Vocabulary.fit(table, get_feature_roles(table))
    vocabulary.save(Workspace(spark, output_dir).path(VOCABULARIES, "all_loans"))
    return vocabulary.describe()


def loan_model_frame(
    spark: SparkSession, source: Source, nulls: NullPolicy = "zero"
) -> DataFrame:
    """Return the label and feature vector of every feature row whose loan has a known status."""
    return ModelFrame.build(spark, source).labelled(nulls=nulls).rows


def loan_dummy_columns(
    spark: SparkSession, source: Source, nulls: NullPolicy = "zero"
) -> DataFrame:
    """Flatten the model frame into numeric features, `Defaulter`, and named one-hot columns."""
    frame = ModelFrame.build(spark, source)
    return flatten(frame.labelled(nulls=nulls).rows, frame.vocabulary)


def encode_new_loans(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    new_from: int = NEW_LOANS_CUTOFF_DATE,
) -> DataFrame:
    """Encode new loans with the vocabulary saved from older ones, keeping feature indices stable.

    `unseen_values` indicates when the vocabulary needs refitting.
    """
    table = materialize(loan_feature_table(spark, source))
    is_old = is_old_loan(new_from)
    vocabulary_path = Workspace(spark, output_dir).path(VOCABULARIES, "older_loans")
    Vocabulary.fit(table.filter(is_old), get_feature_roles(table)).save(vocabulary_path)
    encoded = Vocabulary.load(spark, vocabulary_path).encode(table.filter(~is_old))
    return encoded.select(*ROW_KEY, FEATURES, UNSEEN_VALUES)


def train_test_split(
    spark: SparkSession, source: Source, seed: int = SPLIT_SEED
) -> DataFrame:
    """Deterministically assign each model frame row to 'train' (probability 0.7) or 'test'."""
    label = default_label(col("loan_status"))
    return (
        loan_feature_table(spark, source)
        .select(
            *ROW_KEY, label.alias(LABEL), assign_split(seed, *ROW_KEY).alias("split")
        )
        .filter(isnotnull(LABEL))
    )


def _scale_features(spark: SparkSession, source: Source, scaler: Scaler) -> DataFrame:
    rows = loan_model_frame(spark, source)
    return fit_scaler(scaler, rows, FEATURES)(rows)


def standard_scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the model frame with each feature divided by its sample standard deviation."""
    return _scale_features(spark, source, StandardScaler)


def minmax_scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the model frame with each feature rescaled to the range [0, 1]."""
    return _scale_features(spark, source, MinMaxScaler)


def pca_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return loadings and explained variance for the unscaled frame's two principal components."""
    schema = "component int, feature_index int, loading double, variance double"
    pca = PrincipalComponents.fit(loan_model_frame(spark, source), FEATURES)
    components = zip(pca.loadings, pca.variances) if pca else ()
    loadings = [
        (component, index, loading, variance)
        for component, (axis, variance) in enumerate(components, start=1)
        for index, loading in enumerate(axis)
    ]
    variance_ratio = try_divide("variance", lit(pca.total_variance if pca else 0.0))
    return create_small_dataframe(spark, loadings, schema).withColumn(
        "explained_share", variance_ratio
    )


def pca_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each row of the model frame onto the two principal components.

    PCA is undefined for a single-row frame, so the result is empty in that case.
    """
    rows = loan_model_frame(spark, source)
    pca = PrincipalComponents.fit(rows, FEATURES)
    return (pca.project(rows) if pca else rows.limit(0)).selectExpr(
        *ROW_KEY, LABEL, f"{FEATURES}[0] AS pc1", f"{FEATURES}[1] AS pc2"
    )
