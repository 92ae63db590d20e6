"""Binary classification metrics: confusion matrices, ranking scores and probability bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lendlake.operators.numbering import with_running_total

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"cm_00": (0, 0), "cm_01": (0, 1), "cm_10": (1, 0), "cm_11": (1, 1)}


def confusion_matrices(
    df: DataFrame,
    label: Column,
    predictions: Mapping[str, Column],
    name_col: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute one confusion matrix row per named prediction in a single pass over `df`.

    Rows are weighted by `weight`. Counts are 0, never null, for a missing class or empty input.
    """

    def build_matrix(name: str, prediction: Column) -> Column:
        cell_index = label * 2 + prediction
        counts = [
            zeroifnull(F.sum(when(cell_index == 2 * actual + predicted, weight))).alias(
                cell
            )
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ]
        return struct(lit(name).alias(name_col), *counts)

    matrices = array(
        *(build_matrix(name, prediction) for name, prediction in predictions.items())
    )
    return df.agg(matrices.alias("matrices")).select(inline("matrices"))


def with_scores(matrices_df: DataFrame) -> DataFrame:
    """Add accuracy, precision and recall; each is null where its denominator is zero.

    Label 0 is the positive class: precision is the share of good loans among those predicted good,
    and recall the share of good loans that were predicted good.
    """
    cm_00, cm_01, cm_10, cm_11 = map(col, CONFUSION_CELLS)
    return matrices_df.withColumns(
        {
            "accuracy": try_divide(cm_00 + cm_11, cm_00 + cm_01 + cm_10 + cm_11),
            "precision": try_divide(cm_00, cm_00 + cm_10),
            "recall": try_divide(cm_00, cm_00 + cm_01),
        }
    )


def ranking_scores(
    df: DataFrame, group_col: str, label_col: str, probability_col: str
) -> DataFrame:
    """Compute `row_count`, `positives`, exact `roc_auc` and `brier_score` for each group.

    ROC AUC is the probability that a row with label 1 scores higher than one with label 0, with
    ties counting half. It is null unless both labels are present. Rows are aggregated by score and
    combined with a running total of lower-scored negatives, which avoids pairwise comparison.
    """
    score_counts_df = df.groupBy(group_col, col(probability_col).alias("level")).agg(
        count_if(col(label_col) == 1).alias("ones"),
        count_if(col(label_col) == 0).alias("zeros"),
    )
    score = col("level")
    positives = col("ones")
    negatives = col("zeros")
    mann_whitney_u = F.sum(positives * (col("zeros_below") + negatives / 2))
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return (
        with_running_total(
            score_counts_df, group_col, ["level"], negatives, "zeros_below"
        )
        .groupBy(group_col)
        .agg(
            F.sum(positives + negatives).alias("row_count"),
            F.sum(positives).alias("positives"),
            try_divide(
                mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            (squared_error / F.sum(positives + negatives)).alias("brier_score"),
        )
    )


def compute_probability_band_metrics(
    df: DataFrame, label_col: str, probability_col: str, num_bands: int
) -> DataFrame:
    """Compute outcomes and threshold metrics for equal-width bands of predicted probability.

    `cut_off` is the band's lower bound, and empty bands are omitted. `flagged_share`, `precision`
    and `recall` assume label 1 is predicted at or above the cut-off; here label 1 is the positive
    class. The running totals sort one row per band, never the scored rows.
    """
    band = least(floor(col(probability_col) * num_bands), lit(num_bands - 1))
    cumulative_window = Window.orderBy(desc("cut_off"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predicted_positives = F.sum("row_count").over(cumulative_window)
    true_positives = F.sum("positives").over(cumulative_window)
    return (
        df.groupBy((band / num_bands).alias("cut_off"))
        .agg(
            count("*").alias("row_count"),
            F.sum(label_col).alias("positives"),
            avg(probability_col).alias("mean_probability"),
            avg(label_col).alias("observed_rate"),
        )
        .withColumns(
            {
                "flagged_share": predicted_positives
                / F.sum("row_count").over(total_window),
                "precision": true_positives / predicted_positives,
                "recall": try_divide(
                    true_positives, F.sum("positives").over(total_window)
                ),
            }
        )
    )
