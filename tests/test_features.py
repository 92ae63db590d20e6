"""Tests for the feature table on handcrafted data and its consistency across join strategies."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from lendlake import Bank
from lendlake.plans import features
from lendlake.plans.accounts import account_district_features, account_trans_rollup
from lendlake.plans.features import (
    AccountRecords,
    amount_matched_trans,
    loan_feature_table,
)
from lendlake.plans.history import loan_history_features
from lendlake.plans.loan_level import count_feature_rows_per_loan
from lendlake.plans.model_frame import loan_model_frame, train_test_split
from tests.books import HUGE_IDS, make_edge_case_tables, write_bank_tables
from tests.support import (
    LARGE_SCALE_PLANS,
    assert_same_rows,
    expected_table,
    get_final_plan,
    max_generated_method_size,
    session_settings,
)


def test_rollup_handles_signs_nulls_and_partners(spark, tmp_path):
    trans = [
        (1, 5, None, "PRIJEM", None, 10.0, 10.0),
        (2, 5, None, "Vydaj", "vklad", 4.0, -6.0),
        (3, 5, None, None, "", 3.0, None),
        (4, None, None, "VYBER", "VYBER", None, None, ""),
    ]
    assert_same_rows(
        account_trans_rollup(spark, write_bank_tables(tmp_path, trans=trans)),
        [
            (5, 3, 3.0, -6.0, 1, 1, 0, 1, 0, 0, 0, 1, "Single"),
            (None, 1, None, None, 0, 0, 0, 0, 0, 1, 0, 0, "Partner"),
        ],
    )


def test_rollup_prunes_columns_and_shuffles_once(spark, small_books):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(account_trans_rollup(spark, small_books))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "memo" not in plan and "trans_id" not in plan


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_PLANS], ids=["small", "large"])
@pytest.mark.parametrize(
    "job", [account_trans_rollup, loan_feature_table, loan_model_frame]
)
def test_generated_methods_stay_under_jit_size_limit(spark, small_books, job, settings):
    with session_settings(spark, settings):
        assert max_generated_method_size(job(spark, small_books)) < 8000


def test_non_numeric_district_statistic_fails_the_job(spark, tmp_path):
    district = [{"district_id": 1, "no_crimes_95": "many"}]
    data_dir = write_bank_tables(tmp_path, district=district, account=[(1, 1)])
    with pytest.raises(PySparkException, match="many"):
        account_district_features(spark, data_dir).collect()


def test_amount_matching_requires_exact_equality(spark, tmp_path):
    account_ids = [1001, *HUGE_IDS, 2**63 - 1]
    amounts = [1001.0, 1001.4, -1001.0, None, float(2**53), float(2**63), 1e300, 555.0]
    data_dir = write_bank_tables(
        tmp_path,
        account=[(key,) for key in account_ids],
        loan=list(enumerate([*account_ids, 555])),
        trans=[
            {"trans_id": key, "amount": amount} for key, amount in enumerate(amounts)
        ],
    )
    matches_df = amount_matched_trans(spark, data_dir).select(
        "account_id", "trans_id", "balance"
    )
    assert_same_rows(matches_df, [(1001, 0, 0.0), (2**53, 4, 0.0)])


def test_loan_without_account_has_no_join_matches(spark, tmp_path):
    data_dir = write_bank_tables(
        tmp_path,
        loan=[(1, 9)],
        order=[(1, 9, "AB")],
        relationship=[(1, 1, 9, "OWNER")],
        trans=[(1, 9)],
    )
    [row] = loan_feature_table(spark, data_dir).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "loan_id": 1,
        "row_no": 1,
        "amount": 0.0,
        "balance": 0.0,
        "order_k_symbol": "others",
        "card_type": "no card issued",
    }


def test_amount_matching_can_be_disabled(spark, tmp_path):
    trans = [{"trans_id": key, "amount": 7.0, "balance": 1.0} for key in range(3)]
    data_dir = write_bank_tables(tmp_path, account=[(7,)], loan=[(1, 7)], trans=trans)
    for match_amounts, expected in ((True, [(7.0, 1.0)] * 3), (False, [(0.0, 0.0)])):
        features_df = loan_feature_table(spark, data_dir, match_amounts)
        assert_same_rows(features_df.select("amount", "balance"), expected)


def test_amount_matches_are_computed_once(spark, awkward_books, monkeypatch):
    measure_spy = Mock(wraps=features.KeySkewStats.measure)
    monkeypatch.setattr(features.KeySkewStats, "measure", measure_spy)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(loan_feature_table(spark, awkward_books))
    assert plan.count("bank_trans.parquet") == 1
    matches_df, _ = measure_spy.call_args.kwargs["matches"]
    assert not any("bank_trans.parquet" in path for path in matches_df.inputFiles())


@pytest.mark.parametrize("max_rows_per_key", [1, 5000])
def test_amount_matching_keeps_duplicates_and_null_account_trans(
    spark, tmp_path, max_rows_per_key
):
    trans = [
        *[{"trans_id": 1, "account_id": 3, "amount": 7.0, "balance": 2.0}] * 2,
        {"trans_id": 2, "amount": 7.0},
        {"trans_id": 3, "account_id": 7},
    ]
    data_dir = write_bank_tables(
        tmp_path, account=[(7,)], loan=[(1, 7), (2, None)], trans=trans
    )
    features_df = loan_feature_table(spark, data_dir, max_rows_per_key=max_rows_per_key)
    assert_same_rows(
        features_df.select("loan_id", "row_no", "amount", "balance"),
        [(1, 1, 7.0, 2.0), (1, 2, 7.0, 2.0), (1, 3, 7.0, 0.0), (2, 1, 0.0, 0.0)],
    )


def test_frequent_amount_and_null_account_ids_do_not_cause_skew(
    spark, tmp_path, monkeypatch
):
    amounts = [1000.0] + [30.0] * 500
    data_dir = write_bank_tables(
        tmp_path,
        account=[(1,), (30,), (1000,)],
        loan=[(0, 1), (1, 1000), *((key, None) for key in range(2, 200))],
        trans=[
            {"trans_id": key, "amount": amount} for key, amount in enumerate(amounts)
        ],
    )
    monkeypatch.delattr(features, "spread_numbered_join")
    bank = Bank.from_folder(spark, data_dir)
    with session_settings(spark, LARGE_SCALE_PLANS):
        features_df = loan_feature_table(spark, data_dir, max_rows_per_key=20)
        assert_same_rows(features_df, expected_table(data_dir, "loan_feature_table"))
        matches_df = features.find_amount_matches(bank.trans, bank.loan)
        assert matches_df.count() == 1 and "hashpartitioning" not in get_final_plan(
            matches_df
        )


@pytest.mark.parametrize("max_rows_per_key", [1, 40, 5000])
def test_skew_handling_does_not_change_results(spark, awkward_books, max_rows_per_key):
    with session_settings(spark, LARGE_SCALE_PLANS):
        features_df = loan_feature_table(
            spark, awkward_books, max_rows_per_key=max_rows_per_key
        )
        assert_same_rows(
            features_df, expected_table(awkward_books, "loan_feature_table")
        )


def test_account_records_produce_expected_feature_rows(spark, awkward_books):
    bank = Bank.from_folder(spark, awkward_books)
    features_df = AccountRecords(bank).feature_rows(bank.loan)
    assert_same_rows(features_df, expected_table(awkward_books, "loan_feature_table"))


def test_row_key_stays_unique_with_duplicate_input_keys(spark, tmp_path):
    first = make_edge_case_tables(seed=1)
    second = make_edge_case_tables(seed=2)
    tables = {name: rows + rows[:5] + second[name][:8] for name, rows in first.items()}
    bank = Bank.from_folder(spark, write_bank_tables(tmp_path, **tables))
    baseline_df = loan_feature_table(spark, bank, max_rows_per_key=10**12)
    row_count = baseline_df.count()
    assert baseline_df.select("loan_id", "row_no").distinct().count() == row_count
    assert (
        count_feature_rows_per_loan(bank)
        .agg(expr("sum(loans * rows_per_loan)"))
        .first()[0]
        == row_count
    )
    assert_same_rows(loan_feature_table(spark, bank, max_rows_per_key=50), baseline_df)


def test_train_test_split_skips_transaction_rollup(spark, small_books):
    assert "partial_min" not in get_final_plan(train_test_split(spark, small_books))


def test_loan_history_includes_only_transactions_before_loan_date(spark, tmp_path):
    days = [950101, 950101, 950301, 950231, None, 960101]
    trans = [
        (key, 5, day, "PRIJEM", None, 10.0**key, -float(key))
        for key, day in enumerate(days)
    ]
    loans = [
        (1, 5, 950101),
        (2, 5, 950301),
        (3, 5, 950302),
        (4, 5, 951301),
        (5, None, 980101),
    ]
    history_df = loan_history_features(
        spark, write_bank_tables(tmp_path, loan=loans, trans=trans)
    )
    assert_same_rows(
        history_df.select("loan_id", "num_trans", "total_actual_amount", "min_balance"),
        [
            (2, 2, 11.0, -1.0),
            (3, 3, 111.0, -2.0),
            *((key, None, None, None) for key in (1, 4, 5)),
        ],
    )
