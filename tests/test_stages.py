"""Test the training sets, model grids and end-to-end pipeline, including retries."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path

import pytest

from lendlake.operators.resampling import in_training
from lendlake.plans import stages
from lendlake.plans.drill import run_recovery_drill
from lendlake.plans.model_frame import SPLIT_SEED, ModelFrame, loan_model_frame
from lendlake.plans.model_grid import model_grid_without_leakage, train_model_grid
from lendlake.plans.reports import run_customer_card_reports
from lendlake.plans.stages import RunSettings, run_all_stages
from lendlake.plans.training_sets import (
    TrainingSets,
    build_training_sets,
    smote_rebalance,
)
from lendlake.runs import Stage, StageFailed, run_stages, build_stage_report
from lendlake.sources.workspace import Workspace
from tests.books import export_lines, write_bank_tables
from tests.support import assert_same_rows, expected_table, expected_frame

MODELS = {
    "DecisionTreeClassifier",
    "LogisticRegression",
    "RandomForestClassifier",
    "GBTClassifier",
}
UNBALANCED = ("df_main", "df_pca", "StandardScaler", "MinMaxScaler")
CONFUSION_MATRIX_COLUMNS = ["cm_00", "cm_01", "cm_10", "cm_11"]


def dataset_sizes(labels) -> dict[str, int]:
    minority_count, majority_count = sorted(Counter(labels).values())
    balanced = {
        "df_rus": 2 * minority_count,
        "df_ros": 2 * majority_count,
        "df_rsm": 2 * majority_count,
    }
    return {**dict.fromkeys(UNBALANCED, minority_count + majority_count), **balanced}


def assert_complete_grid(scores, size_column: str, sizes: dict[str, int]) -> None:
    actual = list(zip(scores.model, scores.dataset, scores[size_column]))
    assert sorted(actual) == sorted(
        (model, *size) for model in MODELS for size in sizes.items()
    )
    correct = scores.cm_00 + scores.cm_11
    assert list(scores.accuracy) == pytest.approx(
        list(correct / scores[CONFUSION_MATRIX_COLUMNS].sum(axis=1))
    )


def read_csv_header(part_file: Path) -> list[str]:
    with part_file.open(newline="", encoding="utf-8") as file:
        return next(csv.reader(file))


def test_training_sets_share_header_and_round_trip_exactly(
    spark, awkward_books, tmp_path
):
    frame = expected_frame(awkward_books)
    sizes = Counter(label for label, _ in frame.values())
    num_features = 31 + expected_table(awkward_books, "category_vocabulary").num_rows
    balanced = {
        "rus": min(sizes.values()),
        "ros": max(sizes.values()),
        "rsm": max(sizes.values()),
    }
    assert_same_rows(
        build_training_sets(spark, awkward_books, tmp_path),
        [
            ("final_dataframe", label, size, num_features)
            for label, size in sizes.items()
        ]
        + [
            (name, label, size, num_features)
            for name, size in balanced.items()
            for label in sizes
        ],
    )

    training_sets = TrainingSets.open(Workspace(spark, tmp_path))
    assert all(
        read_csv_header(path) == training_sets.columns
        for path in tmp_path.glob("training_sets/*/*.csv")
    )
    dataset = training_sets.read("final_dataframe")
    expected = [(label, vector.tolist()) for label, vector in frame.values()]
    assert_same_rows(dataset.rows.select("defaulter", "features"), expected)
    assert dataset.rows.select(*dataset.key).distinct().count() == len(frame)
    assert_same_rows(
        training_sets.read("rsm").rows.select("defaulter", "features"),
        smote_rebalance(spark, awkward_books).select("defaulter", "features"),
    )


def test_rejects_training_set_with_mismatched_header(spark, empty_books, tmp_path):
    assert build_training_sets(spark, empty_books, tmp_path).collect() == []
    training_sets = TrainingSets.open(Workspace(spark, tmp_path))
    lines = [
        ",".join(reversed(training_sets.columns)),
        ",".join("0" * len(training_sets.columns)),
    ]
    (tmp_path / "training_sets" / "rus" / "stray.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match="header does not conform"):
        training_sets.read("rus")


def test_grid_evaluates_28_models_and_writes_scores(spark, medium_books, tmp_path):
    result_df = train_model_grid(spark, medium_books, tmp_path)
    scores = result_df.toPandas()
    labels = [label for label, _ in expected_frame(medium_books).values()]
    assert_complete_grid(scores, "dataset_rows", dataset_sizes(labels))
    test_counts = scores[CONFUSION_MATRIX_COLUMNS].sum(axis=1)
    assert (
        abs(test_counts - 0.3 * scores.dataset_rows) < 2 * scores.dataset_rows**0.5
    ).all()
    assert (test_counts.groupby(scores.dataset).nunique() == 1).all()
    assert scores.accuracy.min() >= 0.6
    csv_df = Workspace(spark, tmp_path).read_csv(
        "scores", "final_model_result", result_df.schema
    )
    assert_same_rows(csv_df, result_df)


@pytest.mark.parametrize(
    "job", [train_model_grid, model_grid_without_leakage, run_all_stages]
)
def test_empty_input_returns_28_rows_with_null_scores(spark, empty_books, job):
    assert_same_rows(
        job(spark, empty_books).select("cm_00", "accuracy"), [(0, None)] * 28
    )


@pytest.mark.parametrize("training_rows", [0, 1])
def test_all_test_rows_are_counted_with_insufficient_training_data(
    spark, tmp_path, training_rows
):
    is_train = in_training(SPLIT_SEED, "id")
    test_ids, train_ids = (
        spark.range(50).where(condition).collect()
        for condition in (~is_train, is_train)
    )
    loans = [
        {"loan_id": key, "status": "A"} for key, in test_ids + train_ids[:training_rows]
    ]
    scores = model_grid_without_leakage(spark, write_bank_tables(tmp_path, loan=loans))
    expected = (len(loans), training_rows, len(test_ids), 0, 0, 0)
    assert_same_rows(
        scores.select("frame_rows", "train_rows", *CONFUSION_MATRIX_COLUMNS),
        [expected] * 28,
    )


def test_all_grid_models_meet_accuracy_threshold_on_large_dataset(spark, large_books):
    assert train_model_grid(spark, large_books).toPandas().accuracy.min() >= 0.75


class TestWholeRunWithoutModels:
    @pytest.fixture(autouse=True)
    def skip_the_models(self, spark, monkeypatch):
        def write_empty_scores(workspace, *_):
            workspace.write_table("final_model_result", spark.range(0))

        monkeypatch.setattr(stages, "score_training_sets", write_empty_scores)
        monkeypatch.setattr(stages, "write_reports", lambda *_: None)

    def test_feature_options_propagate_to_training_sets(
        self, spark, small_books, tmp_path
    ):
        run_all_stages(spark, small_books, tmp_path, match_amounts=False, nulls="skip")
        actual_df = (
            TrainingSets.open(Workspace(spark, tmp_path)).read("final_dataframe").rows
        )
        frame = ModelFrame.build(spark, str(tmp_path), match_amounts=False)
        assert 0 < actual_df.count() < frame.labelled().rows.count()
        expected_df = frame.labelled(nulls="skip").rows
        assert_same_rows(
            *(df.select("defaulter", "features") for df in (actual_df, expected_df))
        )

    def test_resume_rejects_different_or_modified_export(
        self, spark, empty_books, tmp_path
    ):
        export_dir = write_bank_tables(tmp_path / "export")
        output_dir = tmp_path / "output"
        run_all_stages(spark, export_dir, output_dir)
        run_all_stages(spark, export_dir, output_dir, resume=True)
        write_bank_tables(
            tmp_path / "export", export_lines=export_lines({"loan.csv": ["header"]})
        )
        for source in (empty_books, export_dir):
            with pytest.raises(ValueError, match="another export"):
                run_all_stages(spark, source, output_dir, resume=True)


def test_leakage_free_grid_evaluates_all_models_on_same_holdout(
    spark, large_books, tmp_path
):
    scores = model_grid_without_leakage(spark, large_books, tmp_path).toPandas()
    split_by_loan = dict(Workspace(spark, tmp_path).read_table("loan_split").collect())
    frame = expected_frame(large_books)
    labels = {"train": [], "test": []}
    for (loan_id, _), (label, _) in frame.items():
        labels[split_by_loan[loan_id]].append(label)

    assert_complete_grid(scores, "train_rows", dataset_sizes(labels["train"]))
    assert set(scores.frame_rows) == {len(frame)}
    assert set(scores.cm_00 + scores.cm_01) == {labels["test"].count(0)}
    assert set(scores.cm_10 + scores.cm_11) == {labels["test"].count(1)}
    assert scores.accuracy.min() >= 0.7


def test_end_to_end_pipeline_meets_accuracy_threshold(spark, large_books, tmp_path):
    scores = run_all_stages(spark, large_books, tmp_path).toPandas()
    labels = (
        loan_model_frame(spark, str(tmp_path)).select("defaulter").toPandas().defaulter
    )
    assert_complete_grid(scores, "dataset_rows", dataset_sizes(labels))
    assert scores.accuracy.min() >= 0.75


def test_injected_faults_do_not_change_output_row_counts(
    spark, awkward_books, tmp_path
):
    report = run_recovery_drill(
        spark, awkward_books, tmp_path, feature_faults=1, report_faults=3
    )
    labels = (
        loan_model_frame(spark, str(tmp_path)).select("defaulter").toPandas().defaulter
    )
    sizes = dataset_sizes(labels)
    training_rows = sum(sizes[f"df_{name}"] for name in ("main", "rus", "ros", "rsm"))
    loaded_rows = sum(
        expected_table(awkward_books, "loaded_table_counts")["row_count"].to_pylist()
    )
    assert_same_rows(
        report,
        [
            (1, "load", 1, 1, loaded_rows),
            (2, "features", 2, 1, training_rows),
            (
                3,
                "reports",
                4,
                2,
                run_customer_card_reports(spark, str(tmp_path)).count(),
            ),
            (4, "models", 1, 2, 28),
        ],
    )


class TestRunner:
    @pytest.fixture(autouse=True)
    def three_stages(self, spark, tmp_path):
        self.workspace, self.calls, self.broken = Workspace(spark, tmp_path), [], set()

        def make_stage(name: str) -> Stage:
            def run() -> None:
                self.calls.append(name)
                self.workspace.write_table(
                    name, spark.range(1 if name in self.broken else 5)
                )
                if name in self.broken:
                    raise OSError("made-up fault after some output")

            return Stage(name, run, lambda: [self.workspace.read_table(name)])

        self.stages = list(map(make_stage, "abc"))

    def run(self, broken: str = "", resume: bool = False, **settings) -> str:
        self.calls.clear()
        self.broken = set(broken)
        try:
            run_stages(
                self.stages, self.workspace, RunSettings(**settings), resume=resume
            )
        except StageFailed:
            self.calls.append("!")
        return "".join(self.calls)

    def test_stage_is_attempted_three_times_and_resume_skips_completed_stages(self):
        assert self.run(broken="b") == "abbb!"
        assert_same_rows(
            build_stage_report(self.stages, self.workspace),
            [(1, "a", 1, 1, 5), (2, "b", 3, None, None), (3, "c", 0, None, None)],
        )
        assert self.run(resume=True) == "bc"
        assert self.run(resume=True) == ""
        assert_same_rows(
            build_stage_report(self.stages, self.workspace),
            [(1, "a", 1, 1, 5), (2, "b", 4, 2, 5), (3, "c", 1, 2, 5)],
        )

    def test_new_run_resets_completed_stages(self):
        assert self.run(resume=True) == "abc"
        assert self.run(broken="a") == "aaa!"
        assert self.run(resume=True) == "abc"

    def test_resume_rejects_changed_settings(self):
        self.run(broken="c")
        with pytest.raises(ValueError, match="other settings"):
            self.run(resume=True, current_year=1999)
