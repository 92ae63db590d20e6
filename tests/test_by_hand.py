"""Test jobs against hand-calculated results for a synthetic three-account dataset."""

from __future__ import annotations

from datetime import date

import pytest

from lendlake.plans import accounts, audits, default_rates, loading, overview, profiles
from lendlake.plans.loan_level import loan_level_features
from lendlake.plans.predictions import baseline_rule_scores
from lendlake.plans.reports import card_holders
from tests.books import export_lines, write_bank_tables
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def books(tmp_path_factory) -> str:
    """Write the synthetic bank tables and return their directory.

    Account 10 has two users and a duplicate order, so each of its loans fans out to four
    feature rows.
    """
    return write_bank_tables(
        tmp_path_factory.mktemp("by_hand"),
        district=[(1, "Aba", "north"), (2, "Bor", "south")],
        client=[(1, 1, 806101), (2, 2, 500230), (3, 9, None)],
        account=[
            (10, 1, 930101, "POPLATEK TYDNE"),
            (20, 1, 951301, "weekly"),
            (30, 2, None, "poplatek mesicne"),
        ],
        relationship=[
            (1, 1, 10, "OWNER"),
            (2, 2, 10, "DISPONENT"),
            (3, 2, 20, "owner"),
        ],
        card=[(1, 1, "gold", "970305 00:00:00"), (2, 8, "junior", "?")],
        loan=[
            (1, 10, 940101, 100.0, 12, 9, "A"),
            (2, 10, 940601, 50.5, 12, 5, "D"),
            (3, 20, 960101, 70.0, 24, 3, "C"),
            (4, None, 960101, 1.0, 24, 1, "x"),
        ],
        order=[(1, 10, "AB", 5, 2.5, "SIPO")] * 2,
        trans=[
            *[(1, 10, 930201, "PRIJEM", "VKLAD", 7.0, 7.0)] * 2,
            (2, 10, 930410, "VYDAJ", None, 9.0, -2.0, "AB"),
            (3, 20, 960105, "PRIJEM", "VKLAD", 4.0, 4.0),
            (4, 77, 960230, "PRIJEM", "VKLAD", 1.0, 1.0),
        ],
        export_lines=export_lines(
            {"client.csv": ["a;b;c", '1;"2.5";NA', "2;3;?", "a;b;c", "3;4"]}
        ),
    )


EXPECTED_RESULTS = {
    audits.key_repeat_audit: [
        ("bank_district", "district_id", 2, 2, 0, 1),
        ("bank_client", "client_id", 3, 3, 0, 1),
        ("bank_account", "account_id", 3, 3, 0, 1),
        ("bank_relationship", "disp_id", 3, 3, 0, 1),
        ("bank_card", "card_id", 2, 2, 0, 1),
        ("bank_loan", "loan_id", 4, 4, 0, 1),
        ("bank_order", "order_id", 2, 1, 1, 2),
        ("bank_trans", "trans_id", 5, 4, 1, 2),
    ],
    audits.orphan_reference_audit: [
        ("bank_client", "district_id", "bank_district", 3, 0, 1, 1, 1),
        ("bank_account", "district_id", "bank_district", 3, 0, 0, 0, 2),
        ("bank_relationship", "client_id", "bank_client", 3, 0, 0, 0, 2),
        ("bank_card", "disp_id", "bank_relationship", 2, 0, 1, 1, 1),
        ("bank_relationship", "account_id", "bank_account", 3, 0, 0, 0, 2),
        ("bank_loan", "account_id", "bank_account", 4, 1, 0, 0, 2),
        ("bank_order", "account_id", "bank_account", 2, 0, 0, 0, 2),
        ("bank_trans", "account_id", "bank_account", 5, 0, 1, 1, 3),
    ],
    audits.unknown_code_audit: [
        ("bank_account", "frequency", "weekly", 1),
        ("bank_loan", "status", "x", 1),
    ],
    audits.packed_date_audit: [
        ("bank_client", "birth_number", 1, 1, 1, date(1980, 11, 1), date(1980, 11, 1)),
        ("bank_card", "issued", 0, 1, 1, date(1997, 3, 5), date(1997, 3, 5)),
        ("bank_account", "date", 1, 1, 1, date(1993, 1, 1), date(1993, 1, 1)),
        ("bank_loan", "date", 0, 0, 4, date(1994, 1, 1), date(1996, 1, 1)),
        ("bank_trans", "date", 0, 1, 4, date(1993, 2, 1), date(1996, 1, 5)),
    ],
    loading.export_column_types: [
        ("client.csv", 1, 0, 2, 0, 0, "bigint"),
        ("client.csv", 2, 0, 1, 1, 0, "double"),
        ("client.csv", 3, 1, 0, 0, 1, "string"),
    ],
    card_holders: [
        (1, "gold", 1, 10, "OWNER", "Aba", "north", "WOMEN", 44, "Age 30-50", 1997)
    ],
    accounts.standing_order_purposes: [("household payment", "AB", 2, 1, 5.0)],
    loan_level_features: [
        (1, 10, 100.0, 12, 9, 0, "Aba", "north", 3, 5.0, -2.0, "Partner", 1, 2.5, 2, 1),
        (2, 10, 50.5, 12, 5, 1, "Aba", "north", 3, 5.0, -2.0, "Partner", 1, 2.5, 2, 1),
        (3, 20, 70.0, 24, 3, 0, "Aba", "north", 1, 4.0, 4.0, "Single", 0, 0.0, 1, 0),
        (4, None, 1.0, 24, 1, *[None] * 7, 0, 0.0, 0, 0),
    ],
    profiles.default_label_counts: [
        ("A", 0, 1, 4, 0.4),
        ("D", 1, 1, 4, 0.4),
        ("C", 0, 1, 1, 0.1),
        ("x", None, 1, 1, 0.1),
    ],
    profiles.loan_fanout_audit: [(4, 2, 1, 0, 0.8), (1, 2, 0, 0, 0.2)],
    default_rates.default_rate_by_district: [
        (1, "Aba", "north", None, None, 3, 1, 1 / 3, 50.5),
        (2, "Bor", "south", None, None, 0, 0, None, 0.0),
    ],
    default_rates.default_rate_by_vintage: [
        (1994, 12, 2, 1, 1, 150.5, 50.5, 0.5),
        (1996, 24, 1, 1, 0, 70.0, 0.0, 0.0),
    ],
    default_rates.default_rate_by_borrower: [
        ("WOMEN", "Age 30-50", "card issued", 2, 1, 0.5),
        ("MAN", "Age 70-90", "no card issued", 1, 0, 0.0),
    ],
    default_rates.region_account_activity: [
        ("north", "Partner", 1, 1, 1, 3, 5.0),
        ("north", "Single", 1, 1, 0, 1, 4.0),
        ("south", None, 1, 0, 0, 0, None),
    ],
    baseline_rule_scores: [
        ("never_default", 5, 0, 4, 0, 5 / 9, 5 / 9, 1.0),
        ("always_default", 0, 5, 0, 4, 4 / 9, None, 0.0),
        ("ever_overdrawn", 1, 4, 0, 4, 5 / 9, 1.0, 0.2),
    ],
    overview.sql_client_overview: [
        (1, "north", 1, 1, 2, 1, 150.5, 1, 2, -2.0),
        (2, "south", 2, 0, 3, 1, 220.5, 1, 3, -2.0),
        (3, None, 0, 0, 0, 0, 0.0, 0, 0, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(spark, books, job):
    assert_same_rows(job(spark, books), EXPECTED_RESULTS[job])


def test_default_rates_by_disposition_type(spark, books):
    rates_df = default_rates.default_rate_by_category(spark, books).filter(
        "column_name = 'disp_type'"
    )
    expected = [
        ("OWNER", 4, 2, 1, 0.5, 1.5),
        ("DISPONENT", 4, 2, 1, 0.5, 1.5),
        ("owner", 1, 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(rates_df.drop("column_name"), expected)


def test_custom_sql_runs_against_overwritten_tables(
    spark, books, small_books, tmp_path
):
    overview.sql_client_overview(spark, small_books, tmp_path)
    result_df = overview.sql_client_overview(
        spark, books, tmp_path, "SELECT sum(amount) FROM orderlist"
    )
    assert_same_rows(result_df, [(5.0,)])
    assert all(
        f"{tmp_path}/tables/orderlist" in path for path in result_df.inputFiles()
    )
