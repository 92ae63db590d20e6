"""Tests for PCA, classifiers and metrics, using NumPy references and held-out data."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.sql.functions import array, col, concat, desc, translate, when

from lendlake import Bank
from lendlake.functions.arrays import one_hot
from lendlake.operators.classifiers import (
    all_classifiers,
    fit_classifiers,
    random_forest,
    with_probability,
)
from lendlake.operators.logistic import NotConverged, fit_to_convergence
from lendlake.operators.metrics import confusion_matrices, with_scores
from lendlake.operators.resampling import LabelledRows, in_training
from lendlake.operators.vectors import PrincipalComponents, fit_scaler
from lendlake.plans import predictions
from lendlake.plans.features import ROW_KEY
from lendlake.plans.model_frame import (
    SPLIT_SEED,
    ModelFrame,
    pca_components,
    pca_projection,
    train_test_split,
)
from lendlake.plans.scoring import score_running_loans
from lendlake.sources.scratch import create_small_dataframe
from tests.books import write_bank_tables
from tests.support import (
    area_under_roc,
    assert_same_rows,
    expected_table,
    expected_frame,
    sorted_rows,
)

MIN_AUC = {
    predictions.decision_tree_predictions: 0.7,
    predictions.logistic_regression_predictions: 0.8,
    predictions.random_forest_predictions: 0.8,
    predictions.boosted_trees_predictions: 0.85,
}


def labelled(spark, features: np.ndarray, labels: np.ndarray) -> LabelledRows:
    rows = zip(range(len(labels)), map(int, labels), features.tolist())
    return LabelledRows(
        create_small_dataframe(spark, rows, "k int, y int, x array<double>"),
        ("k",),
        "y",
        "x",
    )


def frame_arrays(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    labels, vectors = zip(*(row for _, row in sorted(expected_frame(data_dir).items())))
    return np.array(vectors), np.array(labels)


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, (1 - 2 * labels) * log_odds)))


def find_min_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """Estimate the minimum logistic regression loss using Newton's method with line search."""
    design = np.column_stack(
        [np.ones(len(labels)), features - np.median(features, axis=0)]
    )
    log_odds = np.zeros(len(labels))
    for _ in range(80):
        probs = (1 + np.tanh(log_odds / 2)) / 2
        sqrt_weights = np.sqrt(np.maximum(probs * (1 - probs), 1e-30))
        weighted = design * sqrt_weights[:, None]
        column_norms = np.maximum(np.linalg.norm(weighted, axis=0), 1e-30)
        step = np.linalg.lstsq(
            weighted / column_norms, (labels - probs) / sqrt_weights, 1e-9
        )[0]
        direction = design @ (step / column_norms)
        candidates = [
            log_odds + step_size * direction
            for step_size in (0, *2.0 ** np.arange(-12, 3))
        ]
        log_odds = min(candidates, key=lambda candidate: log_loss(candidate, labels))
    return log_loss(log_odds, labels)


def test_metrics_treat_label_zero_as_positive_class(spark):
    counts = [(0, 0, 50), (0, 1, 10), (1, 0, 5), (1, 1, 35)]
    counts_df = create_small_dataframe(spark, counts, "y int, p int, n int")

    def compute_metrics(df):
        matrices_df = confusion_matrices(
            df, col("y"), {"m": col("p")}, "model", col("n")
        )
        return with_scores(matrices_df)

    assert_same_rows(
        compute_metrics(counts_df), [("m", 50, 10, 5, 35, 0.85, 50 / 55, 50 / 60)]
    )
    assert_same_rows(
        compute_metrics(counts_df.where("y + p = 2")),
        [("m", 0, 0, 0, 35, 1.0, None, None)],
    )
    assert_same_rows(
        compute_metrics(counts_df.limit(0)), [("m", 0, 0, 0, 0, None, None, None)]
    )


@pytest.mark.parametrize(
    ("scaler", "scaled", "alone"),
    [(StandardScaler, [5.0, 0.0], [0.0, 0.0]), (MinMaxScaler, [2.0, 0.5], [0.5, 0.5])],
)
def test_scalers_apply_fitted_statistics_to_new_rows(spark, scaler, scaled, alone):
    train_df = labelled(
        spark, np.array([[2.0, 0.1], [4.0, 0.1], [6.0, 0.1]]), np.zeros(3)
    ).rows
    new_df = labelled(spark, np.array([[10.0, 7.0]]), np.zeros(1)).rows
    assert fit_scaler(scaler, train_df, "x")(new_df).first().x == scaled
    assert fit_scaler(scaler, new_df, "x")(new_df).first().x == alone


def test_pca_is_numerically_stable_with_large_offset_in_sparse_vectors(spark):
    rng = np.random.default_rng(1)
    features = np.zeros((200, 12))
    features[:, :2] = rng.normal(size=(200, 2)) @ [[3.0, 1.0], [0.0, 1.0]] + [1e9, 0]
    pca = PrincipalComponents.fit(labelled(spark, features, np.zeros(200)).rows, "x")
    assert pca.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(features.T))[:-3:-1], 1e-6
    )


def test_components_and_projection_match_numpy(spark, medium_books):
    features, _ = frame_arrays(medium_books)
    eigvals, eigvecs = np.linalg.eigh(np.cov(features.T))
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigvecs.T[:-3:-1]]
    )

    components = np.array(sorted_rows(pca_components(spark, medium_books))).reshape(
        2, -1, 5
    )
    assert np.abs(components[:, :, 2] - axes).max() < 1e-8
    assert components[:, 0, 3] == pytest.approx(eigvals[:-3:-1], rel=1e-9)
    assert components[:, 0, 4] == pytest.approx(
        eigvals[:-3:-1] / eigvals.sum(), rel=1e-9
    )
    projected = np.array(sorted_rows(pca_projection(spark, medium_books)))[:, 3:]
    assert np.allclose(projected, features @ axes.T, rtol=1e-8, atol=1e-4)


def test_pca_is_empty_for_one_row_and_has_zero_variance_for_identical_rows(
    spark, tmp_path
):
    loans = [{"loan_id": key, "amount": 0.1, "status": "A"} for key in range(3)]
    one_row_dir = write_bank_tables(tmp_path / "single", loan=loans[:1])
    assert (
        pca_components(spark, one_row_dir).isEmpty()
        and pca_projection(spark, one_row_dir).isEmpty()
    )
    components_df = pca_components(
        spark, write_bank_tables(tmp_path / "equal", loan=loans)
    )
    assert_same_rows(
        components_df.select("variance", "explained_share").distinct(), [(0.0, None)]
    )


@pytest.mark.parametrize("job", MIN_AUC, ids=lambda job: job.__name__)
def test_models_meet_min_auc_on_held_out_rows(spark, medium_books, job):
    result_df = job(spark, medium_books)
    assert_same_rows(
        result_df.select(result_df.columns[:4]), train_test_split(spark, medium_books)
    )
    pdf = result_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    assert (pdf.prediction == (pdf.probability > 0.5)).all()
    held_out = pdf[pdf.split == "test"]
    assert area_under_roc(held_out.defaulter, held_out.probability) >= MIN_AUC[job]
    if job is predictions.decision_tree_predictions:
        leaf_rates = pdf[pdf.split == "train"].groupby("probability").defaulter.mean()
        assert len(leaf_rates) <= 32 and np.allclose(leaf_rates.index, leaf_rates)


def test_empty_input_produces_no_predictions(spark, empty_books):
    assert predictions.decision_tree_predictions(spark, empty_books).collect() == []
    assert predictions.logistic_risk_coefficients(spark, empty_books).collect() == []
    assert score_running_loans(spark, empty_books).collect() == []
    importances = predictions.forest_feature_importance(spark, empty_books).collect()
    assert [row.importance for row in importances] == [0.0] * 31


def test_random_forest_is_independent_of_input_partitioning(spark):
    rng = np.random.default_rng(2)
    dataset = labelled(spark, rng.normal(size=(400, 9)), rng.integers(0, 2, 400))
    shuffled = replace(dataset, rows=dataset.rows.orderBy(desc("k")).repartition(11))
    first, second = (
        fit_classifiers([random_forest(7)], data)[0] for data in (dataset, shuffled)
    )
    assert_same_rows(
        *(with_probability(dataset.rows, model, "x") for model in (first, second))
    )


@pytest.mark.parametrize("label", [0, 1])
def test_all_classifiers_handle_single_class(spark, label):
    dataset = labelled(spark, np.arange(20.0).reshape(10, 2), np.full(10, label))
    for model in fit_classifiers(all_classifiers(7), dataset):
        probs = with_probability(dataset.rows, model, "x").toPandas().probability
        assert np.allclose(probs, label, atol=0.1)


@pytest.mark.parametrize("books", ["small_books", "medium_books", "awkward_books"])
def test_coefficients_reach_minimum_log_loss(spark, request, books):
    books = request.getfixturevalue(books)
    features, labels = frame_arrays(books)
    terms = sorted_rows(predictions.logistic_risk_coefficients(spark, books))
    indexes, names, weights = zip(*terms)
    assert indexes == tuple(range(-1, features.shape[1]))
    assert names[:2] == ("intercept", "loan_amount")
    assert not np.array(weights[1:])[np.ptp(features, axis=0) == 0].any()
    loss = log_loss(weights[0] + features @ weights[1:], labels)
    assert loss <= find_min_log_loss(features, labels) + 0.001


def test_logistic_fit_converges_with_outlier_and_raises_at_max_passes(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(500, 3))
    labels = (features @ [2, -1, 0] + rng.logistic(size=500) > 0).astype(int)
    features[0, 0], labels[0] = 1e6, 1
    dataset = labelled(spark, features, labels)
    intercept, weights = fit_to_convergence(dataset)
    loss = log_loss(intercept + features @ weights, labels)
    assert loss < find_min_log_loss(features, labels) + 1e-5
    with pytest.raises(NotConverged):
        fit_to_convergence(dataset, max_passes=2)


def test_logistic_fit_converges_quickly_with_many_collinear_one_hot_features(spark):
    groups = np.arange(5 * 2100) // 5
    labels = (np.random.default_rng(4).random(len(groups)) < 0.3).astype(int)
    vector = concat(
        one_hot(col("g") + 1, 2100), one_hot(col("g") % 7 + 1, 7), array("g")
    )
    df = create_small_dataframe(
        spark, zip(range(len(groups)), labels, groups), "k int, y int, g int"
    )
    dataset = LabelledRows(df.withColumn("x", vector), ("k",), "y", "x")
    intercept, weights = fit_to_convergence(dataset, max_passes=30)

    # With one-hot encoded groups, a row's optimal probability is its group's mean label.
    rates = (np.bincount(groups, labels) / 5)[groups]
    min_loss = -np.log(np.where(labels, rates, 1 - rates)).mean()
    log_odds = (
        intercept + weights[groups] + weights[2100 + groups % 7] + weights[-1] * groups
    )
    assert log_loss(log_odds, labels) <= min_loss + 1e-5


@pytest.mark.parametrize("classifier_no", range(4))
def test_held_out_labels_do_not_leak_into_predictions(
    spark, monkeypatch, classifier_no
):
    rng = np.random.default_rng(5)
    df = labelled(spark, rng.normal(size=(200, 3)), rng.integers(0, 2, 200)).rows
    df = df.selectExpr(
        "k AS loan_id", "1L AS row_no", "y AS defaulter", "x AS features"
    )
    is_train = in_training(SPLIT_SEED, *ROW_KEY)
    label = col("defaulter")

    def predict(input_df):
        stub_frame = SimpleNamespace(
            labelled=lambda: LabelledRows(input_df, ROW_KEY, "defaulter", "features")
        )
        monkeypatch.setattr(ModelFrame, "build", lambda *_: stub_frame)
        scored_df = predictions.predict_defaults(
            spark, "unused", all_classifiers(7)[classifier_no]
        )
        return scored_df.drop("defaulter")

    flipped_df = df.withColumn("defaulter", when(is_train, label).otherwise(1 - label))
    assert_same_rows(predict(flipped_df), predict(df))


def test_min_balance_is_among_most_important_features(spark, medium_books):
    df = predictions.forest_feature_importance(spark, medium_books).orderBy(
        "importance_rank"
    )
    df = df.toPandas()
    assert len(df) == 31 + expected_table(medium_books, "category_vocabulary").num_rows
    assert df.importance.sum() == pytest.approx(1) and df.importance.min() == 0
    assert df.equals(
        df.sort_values(["importance", "feature_index"], ascending=[False, True])
    )
    assert "min_balance" in set(df.feature_name[:3])


def test_delinquent_running_loans_rank_as_high_risk(spark, large_books, tmp_path):
    scores = (
        score_running_loans(spark, large_books, tmp_path)
        .orderBy("risk_rank")
        .toPandas()
    )
    counts = expected_table(large_books, "default_label_counts").to_pandas()
    running_loan_counts = counts[counts.loan_status.isin(["C", "D"])]
    assert list(scores.risk_rank) == list(
        range(1, running_loan_counts.loan_count.sum() + 1)
    )
    assert scores.row_count.sum() == running_loan_counts.feature_rows.sum()
    assert scores.equals(
        scores.sort_values(["probability", "loan_id"], ascending=[False, True])
    )
    assert area_under_roc(scores.loan_status == "D", scores.probability) >= 0.8
    assert (tmp_path / "models" / "finished_loans" / "vocabulary").is_dir()


def test_running_loan_status_does_not_leak_into_model(spark, small_books):
    bank = Bank.from_folder(spark, small_books)
    swapped = bank.replacing(
        loan=bank.loan.withColumn("status", translate("status", "CD", "DC"))
    )
    original_df, swapped_df = (
        score_running_loans(spark, source).drop("loan_status")
        for source in (bank, swapped)
    )
    assert_same_rows(original_df, swapped_df)
