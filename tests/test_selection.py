"""Test classifier cross-validation and the comparison of feature options."""

from __future__ import annotations

import pytest

from lendlake.plans.features import loan_feature_table
from lendlake.plans.model_frame import get_feature_roles
from lendlake.plans.scoring import RiskModel
from lendlake.plans.selection import compare_feature_options, tune_default_model
from tests.support import area_under_roc, assert_same_rows, expected_table


def test_best_of_twelve_candidates_is_refitted_and_saved(spark, large_books, tmp_path):
    scores = tune_default_model(spark, large_books, tmp_path).toPandas()
    labels = (
        expected_table(large_books, "labelled_loans")["defaulter"]
        .drop_null()
        .to_pylist()
    )
    folds = scores[["fold", "test_loans", "test_defaults"]].drop_duplicates()
    assert len(scores) == 36 and sorted(folds.fold) == [1, 2, 3]
    assert (folds.test_loans.sum(), folds.test_defaults.sum()) == (
        len(labels),
        sum(labels),
    )
    assert (folds.test_loans / len(labels)).between(0.3, 0.37).all()

    mean_auc = scores.groupby(["model", "setting"]).roc_area.transform("mean")
    assert (
        list(scores.mean_roc_area) == pytest.approx(list(mean_auc))
        and mean_auc.nunique() == 12
    )
    assert list(mean_auc[scores.chosen]) == [mean_auc.max()] * 3
    assert mean_auc.min() >= 0.6 and mean_auc.max() >= 0.85

    model = RiskModel.load(spark, str(tmp_path / "models" / "tuned"))
    assert model.fitted.uid.startswith(scores.model[scores.chosen].iloc[0])
    assert model.training_loans.count() == len(labels)
    predictions = model.score(
        loan_feature_table(spark, large_books), "loan_status"
    ).toPandas()
    assert (
        area_under_roc(
            predictions.loan_status.isin(["B", "D"]), predictions.probability
        )
        >= 0.85
    )


def test_feature_options_use_own_training_rows_and_test_on_all_recent_loans(
    spark, medium_books
):
    scores = compare_feature_options(spark, medium_books)
    expected = []
    for match_amounts in (True, False):
        features_df = loan_feature_table(spark, medium_books, match_amounts)
        rows = features_df.where("loan_status IN ('A', 'B', 'C', 'D')").toPandas()
        train = rows[rows.loan_date < 980101]
        test = rows[~(rows.loan_date < 980101)]
        test_counts = len(test), test.loan_id.nunique()
        for null_policy, filtered in (
            ("zero", train),
            ("skip", train.dropna(subset=get_feature_roles(features_df).numeric)),
        ):
            train_counts = (
                len(filtered),
                len(train) - len(filtered),
                filtered.loan_id.nunique(),
            )
            expected.append((match_amounts, null_policy, *train_counts, *test_counts))
    assert_same_rows(scores.drop("roc_area"), expected)
    assert scores.toPandas().roc_area.min() >= 0.7


def test_empty_input_returns_all_rows_with_null_scores(spark, empty_books):
    scores = tune_default_model(spark, empty_books)
    assert scores.where("test_loans = 0 AND mean_roc_area IS NULL").count() == 36
    assert_same_rows(
        scores.where("chosen").select("model", "setting"),
        [("DecisionTreeClassifier", 3.0)] * 3,
    )
    option_scores = compare_feature_options(spark, empty_books)
    assert_same_rows(
        option_scores.select("train_rows", "test_loans", "roc_area"), [(0, 0, None)] * 4
    )
