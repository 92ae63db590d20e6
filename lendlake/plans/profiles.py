"""Feature table profiling: class balance, join fan-out, null counts and value distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
)

from lendlake.functions.arrays import array_literal
from lendlake.functions.codes import default_label
from lendlake.operators.joins import union_all
from lendlake.plans.features import LABEL, loan_feature_table
from lendlake.plans.loan_level import count_feature_rows_per_loan
from lendlake.plans.model_frame import get_feature_roles
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.scratch import materialize, create_small_dataframe

PERCENTILES = (1, 25, 50, 75, 99)


def _with_row_share(groups: DataFrame, row_count: Column) -> DataFrame:
    """Add each group's share of all feature rows. Materializes `groups`, which is read twice."""
    groups = materialize(groups)
    return groups.withColumn(
        "row_share", row_count / groups.agg(F.sum(row_count)).scalar()
    )


def default_label_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans and feature rows by loan status and label to show the class imbalance."""
    status_counts = (
        count_feature_rows_per_loan(open_bank(spark, source))
        .groupBy(
            col("status").alias("loan_status"),
            default_label(col("status")).alias(LABEL),
        )
        .agg(
            F.sum("loans").alias("loan_count"),
            expr("sum(loans * rows_per_loan) AS feature_rows"),
        )
    )
    return _with_row_share(status_counts, col("feature_rows"))


def loan_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by their number of feature rows, with each group's share of the feature table."""
    loan_count = col("loans")
    is_default = default_label(col("status")) == 1
    fanout_counts = (
        count_feature_rows_per_loan(open_bank(spark, source))
        .groupBy("rows_per_loan")
        .agg(
            F.sum(loan_count).alias("loan_count"),
            F.sum(when(is_default, loan_count).otherwise(0)).alias("default_count"),
            F.sum(when(col("matched"), loan_count).otherwise(0)).alias("matched_loans"),
        )
    )
    return _with_row_share(fanout_counts, col("rows_per_loan") * col("loan_count"))


def _unpivot_numeric_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the numeric features into `feature_name` and `value` columns, keeping `id_cols`."""
    return df.unpivot(
        list(id_cols), list(get_feature_roles(df).numeric), "feature_name", "value"
    )


def feature_profile_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each numeric feature's null count, min, max, mean and sample stddev per label."""
    features = loan_feature_table(spark, source).withColumn(
        LABEL, default_label(col("loan_status"))
    )
    # Floating-point error from merging partial aggregates can give a constant a nonzero stddev.
    is_constant = (count("value") > 1) & (F.min("value") == F.max("value"))
    return (
        _unpivot_numeric_features(features, LABEL)
        .groupBy("feature_name", LABEL)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            when(is_constant, 0.0)
            .otherwise(stddev_samp("value"))
            .alias("stddev_value"),
        )
    )


def approx_feature_quantiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate numeric feature quantiles to find outliers that distort scaling and projection.

    Uses mergeable sketches to avoid a sort. Each quantile is an observed value whose rank is off
    by at most `rank_error` times the number of non-null values.
    """
    features = loan_feature_table(spark, source)
    name_rows = [(name,) for name in get_feature_roles(features).numeric]
    feature_names_df = create_small_dataframe(spark, name_rows, "feature_name string")
    fractions = [percent / 100 for percent in percents]
    return (
        union_all([_unpivot_numeric_features(features), feature_names_df])
        .groupBy("feature_name")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", fractions, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .select(
            "*", posexplode(array_literal(percents, "int")).alias("place", "percent")
        )
        .selectExpr(
            "feature_name", "percent", "value_count", "quantiles[place] AS value"
        )
    )
