"""Tests for score bands and feature drift, using pure Python references."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lendlake.operators.drift import population_stability
from lendlake.operators.encoding import ColumnRoles
from lendlake.operators.metrics import compute_probability_band_metrics
from lendlake.plans.monitoring import default_score_bands, feature_drift
from lendlake.sources.scratch import create_small_dataframe
from tests.support import assert_same_rows, expected_table


def test_bands_count_outcomes_and_accumulate_in_descending_score_order(spark):
    scored = [(0, 0.0), (0, 0.1), (1, 0.2), (0, 0.5), (1, 0.75), (1, 1.0)]
    df = create_small_dataframe(spark, scored, "y int, p double")
    assert_same_rows(
        compute_probability_band_metrics(df, "y", "p", 4),
        [
            (0.75, 2, 2, 0.875, 1.0, 2 / 6, 1.0, 2 / 3),
            (0.5, 1, 0, 0.5, 0.0, 3 / 6, 2 / 3, 2 / 3),
            (0.0, 3, 1, 0.1, 1 / 3, 1.0, 3 / 6, 1.0),
        ],
    )
    assert (
        compute_probability_band_metrics(df.where("y = 0"), "y", "p", 1).first().recall
        is None
    )


def test_held_out_loans_default_more_often_in_higher_bands(spark, large_books):
    bands = (
        default_score_bands(spark, large_books, bands=4).orderBy("cut_off").toPandas()
    )
    labels = expected_table(large_books, "labelled_loans")["defaulter"].drop_null()
    assert bands.loan_count.sum() == pytest.approx(0.3 * len(labels), rel=0.1)
    assert bands.default_rate.iloc[0] < 0.1 and bands.default_rate.iloc[-1] > 0.6
    assert (bands.mean_probability >= bands.cut_off).all()
    assert bands.flagged_share[0] == bands.default_recall[0] == 1


def test_empty_input_produces_no_bands_or_drift(spark, empty_books):
    assert default_score_bands(spark, empty_books).collect() == []
    assert feature_drift(spark, empty_books).collect() == []


def reference_drift(baseline: list, current: list) -> tuple[int, int, int, float]:
    numbers = [value for value in baseline if isinstance(value, (int, float))]
    # Stay just below each decile so that rounding cannot move a bin edge to the next value.
    bin_edges = np.quantile(
        numbers or [0], np.arange(1, 11) / 10 - 1e-12, method="inverted_cdf"
    )

    def assign_bin(value: object) -> object:
        if value is None or isinstance(value, str):
            return value
        return (
            -1
            if value < min(numbers, default=math.inf)
            else int((value > bin_edges).sum())
        )

    histograms = [Counter(map(assign_bin, values)) for values in (baseline, current)]
    bins = histograms[0].keys() | histograms[1].keys()
    shares = [
        [(hist[key] + 0.5) / (hist.total() + len(bins) / 2) for key in bins]
        for hist in histograms
    ]
    psi = sum((p - q) * math.log(p / q) for p, q in zip(*shares))
    return len(bins), len(baseline), len(current), psi


def test_drift_matches_reference_for_every_feature(spark, awkward_books):
    rows = expected_table(awkward_books, "loan_feature_table").to_pylist()
    baseline = [
        row
        for row in rows
        if row["loan_date"] is not None and row["loan_date"] < 980101
    ]
    current = [
        row for row in rows if row["loan_date"] is None or row["loan_date"] >= 980101
    ]
    drift_df = feature_drift(spark, awkward_books)
    names = [row.feature_name for row in drift_df.collect()]
    expected = [
        (
            name,
            *reference_drift(
                [row[name] for row in baseline], [row[name] for row in current]
            ),
        )
        for name in names
    ]
    assert len(names) == 31 + 8
    assert_same_rows(drift_df, expected)


@pytest.mark.parametrize(
    ("old", "new"), [("0", "500"), ("0", "-500"), ("5020 + id % 40", "5070 + id % 40")]
)
def test_psi_detects_disjoint_distributions_for_any_shift_size_or_direction(
    spark, old, new
):
    df = spark.range(2000).selectExpr("id < 1000 AS old", f"if(old, {old}, {new}) AS x")
    assert population_stability(df, ColumnRoles(("x",), ()), col("old")).first().psi > 5


def test_only_shifted_feature_shows_drift(spark):
    df = spark.range(4000).selectExpr(
        "id < 3000 AS old",
        "id % 100 AS steady",
        "steady + if(old, 0, 40) AS moved",
        "'x' AS kind",
    )
    roles = ColumnRoles(("steady", "moved"), ("kind",))

    def compute_psi(is_baseline) -> dict:
        drift_df = population_stability(df, roles, is_baseline)
        return dict(drift_df.select("feature_name", "psi").collect())

    psi = compute_psi(col("old"))
    assert (
        psi["steady"] < 0.001 and psi["kind"] == pytest.approx(0) and psi["moved"] > 1
    )
    assert (
        set(compute_psi(lit(True)).values())
        == set(compute_psi(lit(False)).values())
        == {None}
    )
