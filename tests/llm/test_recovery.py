"""Test that corpus jobs return the same rows when executors lose shuffle output mid-run."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lendlake.llm import queries
from tests.support import LARGE_SCALE_PLANS, assert_same_rows, session_settings
from tests.test_recovery import suffering_losses

SHUFFLING_JOBS = [
    queries.nearest_embeddings,
    queries.repeated_passages,
    queries.page_texts,
    queries.language_model_scores,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_books, job):
    expected = job(spark, small_books).toArrow()
    with session_settings(spark, LARGE_SCALE_PLANS), suffering_losses(
        spark
    ) as failures:
        assert_same_rows(job(spark, small_books), expected)
    assert len(expected) and len(failures.shuffles) >= 3
