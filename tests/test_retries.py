"""Test which intermediate results a retried stage reuses and which it recomputes."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from lendlake.plans import model_frame, reports, stages
from lendlake.plans.drill import run_recovery_drill
from lendlake.plans.stages import RunSettings, build_bank_stages, run_all_stages
from lendlake.plans.training_sets import build_training_sets
from lendlake.runs import run_stages
from lendlake.sources.workspace import Workspace
from tests.books import make_edge_case_tables, write_bank_tables


@pytest.fixture(autouse=True)
def skip_the_models(spark, monkeypatch):
    def write_empty_scores(workspace, *_):
        workspace.write_table("final_model_result", spark.range(0))

    monkeypatch.setattr(stages, "score_training_sets", write_empty_scores)


def spy_on(monkeypatch, module, name: str) -> Mock:
    spy = Mock(wraps=getattr(module, name))
    monkeypatch.setattr(module, name, spy)
    return spy


def count_csv_lines(root: Path) -> Counter[tuple[str, bytes]]:
    """Count the data lines in all CSV outputs, keyed by (output name, line)."""
    return Counter(
        (part_file.parent.name, line)
        for part_file in root.glob("*/*/*.csv")
        for line in part_file.read_bytes().splitlines()[1:]
    )


@pytest.mark.parametrize("books", ["awkward_books", "empty_books"])
def test_retries_join_once_per_run_and_write_complete_outputs(
    spark, request, monkeypatch, tmp_path, books
):
    feature_join_spy = spy_on(monkeypatch, model_frame, "loan_feature_table")
    card_join_spy = spy_on(monkeypatch, reports, "_card_counts")
    recovered_dir = tmp_path / "disturbed"
    baseline_dir = tmp_path / "calm"
    export_dir = request.getfixturevalue(books)
    run_recovery_drill(
        spark, export_dir, recovered_dir, feature_faults=1, report_faults=3
    )
    assert (feature_join_spy.call_count, card_join_spy.call_count) == (1, 2)

    build_training_sets(spark, str(recovered_dir), baseline_dir)
    reports.run_customer_card_reports(spark, str(recovered_dir), baseline_dir)
    assert count_csv_lines(recovered_dir) == count_csv_lines(baseline_dir)


def test_failed_join_is_retried(spark, monkeypatch, empty_books):
    features_df = model_frame.loan_feature_table(spark, empty_books)
    feature_join_spy = spy_on(monkeypatch, model_frame, "loan_feature_table")
    feature_join_spy.side_effect = [OSError("made-up fault in the join"), features_df]
    run_all_stages(spark, empty_books)
    assert feature_join_spy.call_count == 2


def test_loading_new_export_invalidates_cached_results(spark, tmp_path):
    export_dir = write_bank_tables(tmp_path / "export")
    workspace = Workspace(spark, tmp_path / "output")
    reused_stages = build_bank_stages(export_dir, workspace, RunSettings())
    run_stages(reused_stages, workspace, RunSettings())
    write_bank_tables(tmp_path / "export", **make_edge_case_tables(seed=5))
    run_stages(reused_stages, workspace, RunSettings())
    non_empty_outputs = {name for name, _ in count_csv_lines(tmp_path / "output")}
    assert {"final_dataframe", "cards_by_gender"} <= non_empty_outputs
