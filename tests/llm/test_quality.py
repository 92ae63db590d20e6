"""Tests for the positive-unlabelled (PU) quality model: risk, class prior and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake.llm.quality import (
    fit_quality_model,
    non_negative_risk_gradients,
    profile_texts,
)
from lendlake.llm.queries import quality_scores
from lendlake.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import area_under_roc, assert_same_rows


def reference_risks(positive, unlabelled, prior):
    """Compute the positive- and negative-class risk estimates directly from their definitions."""
    positive, unlabelled = (
        1 / (1 + np.exp(-logits)) for logits in (positive, unlabelled)
    )
    return prior * np.mean(1 - positive), np.mean(unlabelled) - prior * np.mean(
        positive
    )


@pytest.mark.parametrize("prior", [0.3, 0.95])
def test_non_negative_risk_gradients_match_finite_differences(prior):
    positive = np.array([2.0, 0.5, 1.0])
    unlabelled = np.array([1.0, -2.0])
    needs_correction = reference_risks(positive, unlabelled, prior)[1] < 0
    assert needs_correction == (prior > 0.5)

    def objective(logits):
        positive_risk, negative_risk = reference_risks(logits[:3], logits[3:], prior)
        return -negative_risk if needs_correction else positive_risk + negative_risk

    point = np.append(positive, unlabelled)
    numerical_gradients = [
        (objective(point + step) - objective(point - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert np.append(
        *non_negative_risk_gradients(positive, unlabelled, prior)
    ) == pytest.approx(numerical_gradients, abs=1e-7)


@pytest.mark.parametrize("good_in_ten", [4, 8])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, good_in_ten
):
    # Negative examples are deliberately corrupted prose.
    corruptions = (str.upper, lambda text: text.replace(" ", " ~~ "))
    rows = [
        (
            i,
            (
                generate_text(i)
                if i % 10 < good_in_ten
                else corruptions[i % 2](generate_text(i))
            ),
        )
        for i in range(1500)
    ]
    profiles_df = materialize(profile_texts(make_documents_df(spark, rows)))
    model = fit_quality_model(
        profiles_df.where("doc_id % 10 < 2"), profiles_df, sample_rows=1000
    )
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.05)
    misclassified_df = model.score(profiles_df).where(
        f"(score >= 0.5) != (doc_id % 10 < {good_in_ten})"
    )
    assert misclassified_df.count() <= 15


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, medium_books):
    labels_df = spark.read.parquet(f"{medium_books}/labels.parquet")
    held_out = (
        quality_scores(spark, medium_books)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert area_under_roc(held_out.quality, held_out.score) > 0.98
    assert (held_out.predicted == held_out.quality).mean() > 0.97


def test_held_out_labels_do_not_leak_into_scores(spark, small_books, tmp_path):
    labels = pq.read_table(f"{small_books}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.loc[is_held_out, "quality"] = 1 - labels.quality[is_held_out]
    docs = pq.read_table(f"{small_books}/documents.parquet")
    flipped_corpus_dir = write_corpus(
        tmp_path, documents=docs, labels=pa.Table.from_pandas(labels)
    )
    assert_same_rows(
        quality_scores(spark, flipped_corpus_dir), quality_scores(spark, small_books)
    )


def test_edge_case_rows_are_scored_from_text_only(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["profile", "score", "band"],
    )
    profiles_df = materialize(profile_texts(docs_df))
    scored_rows = (
        fit_quality_model(profiles_df.where("doc_id IN (9, 10)"), profiles_df)
        .score(profiles_df)
        .collect()
    )
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(0 <= row.score <= 1 and row.band == "mine" for row in scored_rows)
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )

    untrained_model = fit_quality_model(profiles_df.limit(0), profiles_df)
    assert {row.score for row in untrained_model.score(profiles_df).collect()} == {0.5}
