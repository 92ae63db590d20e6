"""Feature distribution drift between a baseline and a current population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit, log, when

from lendlake.operators.encoding import ColumnRoles
from lendlake.operators.joins import union_all
from lendlake.operators.numbering import with_running_total
from lendlake.sources.scratch import materialize

BINS = 10

# Additive smoothing, so a bin that is empty in one population contributes a large but finite term.
_SMOOTHING = 0.5


def population_stability(
    df: DataFrame, roles: ColumnRoles, is_baseline: Column
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between baseline and other rows.

    Each categorical value gets its own bin, as does null. Numeric values are binned by the exact
    baseline deciles, with extra bins below the baseline minimum and above its maximum. PSI is the
    sum over bins of (p - q) * ln(p / q), where p and q are the bin's proportions of the two
    populations. It is null if either population is empty.
    """
    baseline = col("old_rows") + _SMOOTHING
    current = col("new_rows") + _SMOOTHING
    # The population sizes cancel inside the logarithm, since p - q sums to zero.
    log_ratio = log(baseline / current)
    psi = F.sum(baseline * log_ratio) / F.sum(baseline) - F.sum(
        current * log_ratio
    ) / F.sum(current)
    has_both_populations = (F.sum("old_rows") > 0) & (F.sum("new_rows") > 0)
    return (
        _bin_histograms(_build_histograms(df, roles, is_baseline))
        .groupBy("feature_name")
        .agg(
            count("*").alias("bin_count"),
            *_row_count_aggs(),
            when(has_both_populations, psi).alias("psi"),
        )
    )


def _row_count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("old_rows", "new_rows")]


def _build_histograms(
    df: DataFrame, roles: ColumnRoles, is_baseline: Column
) -> DataFrame:
    """Count both populations' rows by feature and value (`number` or `text`) in a single pass."""
    stack_args = [
        *(f"'{name}', double(`{name}`), string(NULL)" for name in roles.numeric),
        *(f"'{name}', double(NULL), `{name}`" for name in roles.text),
    ]
    stack_expr = expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature_name, number, text)"
    )
    return materialize(
        df.select(is_baseline.alias("old"), stack_expr)
        .groupBy("feature_name", "number", "text")
        .agg(expr("count_if(old) AS old_rows"), expr("count_if(NOT old) AS new_rows"))
    )


def _bin_histograms(histograms_df: DataFrame) -> DataFrame:
    """Bin numeric values by baseline quantile. The broadcast totals have one row per feature."""
    numeric_df = histograms_df.filter("number IS NOT NULL")
    baseline_count = col("old_rows")
    count_below = col("below")
    totals_df = numeric_df.groupBy("feature_name").agg(
        greatest(F.sum(baseline_count), lit(1)).alias("total")
    )
    binned_df = (
        with_running_total(
            numeric_df, "feature_name", ["number"], baseline_count, "below"
        )
        .join(broadcast(totals_df), "feature_name")
        .withColumn(
            "bin",
            when(count_below + baseline_count == 0, -1).otherwise(
                expr(f"{BINS} * below DIV total")
            ),
        )
    )
    combined_df = union_all([binned_df, histograms_df.filter("number IS NULL")])
    return combined_df.groupBy("feature_name", "bin", "text").agg(*_row_count_aggs())
