"""Tests for running corpus jobs from the CLI and resuming a failed pipeline run."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lendlake.cli import discover_jobs, main
from lendlake.llm import queries
from lendlake.runs import StageFailed
from lendlake.sources.workspace import Workspace
from tests.support import assert_same_rows


def test_operator_runs_from_cli(spark, small_books, tmp_path):
    output_path = str(tmp_path / "nearest")
    main(
        ["nearest_embeddings", small_books, "--k", "2", "--save", output_path],
        [queries],
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("rank").distinct(), [(1,), (2,)]
    )
    assert {"page_texts", "piece_round_trip", "secret_report"} < set(
        discover_jobs([queries])
    )


def test_resume_skips_completed_stages(
    spark, small_books, odd_corpus, tmp_path, monkeypatch
):
    def failing_stage(*args):
        raise OSError("made-up fault")

    stages = corpus_pipeline.STAGES
    with monkeypatch.context() as patch, pytest.raises(StageFailed):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*stages[:3], (stages[3][0], failing_stage), stages[4]],
        )
        corpus_pipeline.prepare_corpus(spark, small_books, tmp_path)
    with pytest.raises(ValueError, match="has changed"):
        corpus_pipeline.prepare_corpus(spark, odd_corpus, tmp_path, resume=True)

    report = corpus_pipeline.prepare_corpus(
        spark, small_books, tmp_path, resume=True
    ).toPandas()
    assert list(report.attempts) == [1, 1, 1, 4, 1]
    assert list(report.finished_in_start) == [1, 1, 1, 2, 2]
    assert report.output_rows.is_monotonic_decreasing
    encoded = Workspace(spark, tmp_path).read_table(stages[-1][0])
    assert_same_rows(encoded, corpus_pipeline.run(spark, small_books))
