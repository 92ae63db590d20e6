"""Tests for overdraft episodes, ranking metrics and point-in-time correctness of models."""

from __future__ import annotations

import random
from datetime import date

import numpy as np

from lendlake.operators.metrics import ranking_scores
from lendlake.plans.applications import application_model_scores
from lendlake.plans.overdrafts import overdraft_episodes
from lendlake.sources.scratch import create_small_dataframe
from tests.books import write_bank_tables
from tests.support import (
    LARGE_SCALE_PLANS,
    area_under_roc,
    assert_same_rows,
    expected_table,
    session_settings,
)


def test_overdraft_episodes_use_daily_closing_balances(spark, tmp_path):
    balance_rows = [
        (1, 950101, -9.0),
        (2, 950101, 4.0),
        (3, 950110, -1.0),
        (4, 950112, -7.0),
        (5, 950112, None),
        (6, 950120, 0.0),
        (7, 950301, -2.0),
        (7, 950301, -2.0),
        (8, 950332, 50.0),
        (9, 950105, -3.0),
    ]
    transactions = [
        {
            "trans_id": trans_id,
            "account_id": account_id,
            "date": day,
            "balance": balance,
        }
        for account_id in (1, None)
        for trans_id, day, balance in balance_rows
    ]
    assert_same_rows(
        overdraft_episodes(spark, write_bank_tables(tmp_path, trans=transactions)),
        [
            (1, date(1995, 1, 5), date(1995, 1, 20), -7.0, 15),
            (1, date(1995, 3, 1), None, -2.0, None),
        ],
    )


def test_ranking_scores_match_pairwise_reference(spark):
    rng = np.random.default_rng(6)
    probabilities = np.where(rng.random(900) < 1 / 3, 0.25, rng.random(900).round(2))
    labels = (rng.random(900) < probabilities).astype(int)
    rows = [("mixed", *row) for row in zip(labels.tolist(), probabilities.tolist())] + [
        ("good", 0, 0.5)
    ]
    scored_df = create_small_dataframe(spark, rows, "g string, y int, p double")
    brier_score = float(np.mean((probabilities - labels) ** 2))
    expected_mixed = (
        "mixed",
        900,
        int(labels.sum()),
        area_under_roc(labels, probabilities),
        brier_score,
    )
    with session_settings(spark, LARGE_SCALE_PLANS):
        assert_same_rows(
            ranking_scores(scored_df, "g", "y", "p"),
            [expected_mixed, ("good", 1, 0, None, 0.25)],
        )


def test_post_loan_overdraft_does_not_leak_into_application_features(spark, tmp_path):
    rng = random.Random(8)
    loans = [
        (key, rng.choice([960101, 980601]), rng.random() < 0.3) for key in range(120)
    ]
    data_dir = write_bank_tables(
        tmp_path,
        loan=[
            {
                "loan_id": key,
                "account_id": key,
                "date": day,
                "status": "B" if defaulted else "A",
            }
            for key, day, defaulted in loans
        ],
        trans=[
            {
                "trans_id": key,
                "account_id": key,
                "date": day + 1,
                "balance": 5.0 - 10 * defaulted,
            }
            for key, day, defaulted in loans
        ],
    )
    scores_df = application_model_scores(spark, data_dir).select(
        "feature_set", "roc_auc"
    )
    assert_same_rows(scores_df, [("at_application", 0.5), ("with_hindsight", 1.0)] * 4)


def test_each_held_out_loan_is_scored_once_per_model(spark, any_books):
    held_out_labels = [
        loan["defaulter"]
        for loan in expected_table(any_books, "labelled_loans").to_pylist()
        if loan["defaulter"] is not None
        and (loan["date"] is None or loan["date"] >= 980101)
    ]
    scores_df = application_model_scores(spark, any_books).select(
        "loan_count", "default_count"
    )
    assert_same_rows(
        scores_df,
        [(len(held_out_labels), sum(held_out_labels))] * 8 if held_out_labels else [],
    )
