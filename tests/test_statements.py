"""Test monthly statements against a day-by-day reference implementation."""

from __future__ import annotations

import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, timedelta
from decimal import Decimal
from itertools import count, groupby, takewhile
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from lendlake.plans.statements import BUSY_ROWS, monthly_account_statements
from tests.books import write_bank_tables
from tests.support import (
    LARGE_SCALE_PLANS,
    assert_same_rows,
    get_final_plan,
    session_settings,
)


def reference_statements(data_dir: str) -> list[tuple]:
    trans_by_account = defaultdict(lambda: defaultdict(list))
    trans_by_id = {
        row["trans_id"]: row
        for row in pq.read_table(f"{data_dir}/bank_trans.parquet").to_pylist()
    }
    for _, row in sorted(trans_by_id.items()):
        if row["account_id"] is not None and 0 < (yymmdd := row["date"] or 0) < 10**6:
            with suppress(ValueError):
                day = date(1900 + yymmdd // 10_000, yymmdd // 100 % 100, yymmdd % 100)
                trans_by_account[row["account_id"]][day].append(row)
    last_month = max(
        (f"{day:%Y-%m}" for days in trans_by_account.values() for day in days),
        default="",
    )

    statements = []
    for account_id, trans_by_day in trans_by_account.items():
        start_date, balance = min(trans_by_day).replace(day=1), None
        months = groupby(
            (start_date + timedelta(n) for n in count()),
            lambda day: day.isoformat()[:7],
        )
        for month, month_days in takewhile(
            lambda group: group[0] <= last_month, months
        ):
            opening = balance
            daily_balances = []
            trans_count = 0
            totals = [Decimal(0), Decimal(0)]
            for day in month_days:
                for row in trans_by_day.get(day, ()):
                    trans_count += 1
                    totals[(row["type"] or "").upper() != "PRIJEM"] += Decimal(
                        str(row["amount"] or 0)
                    )
                    balance = balance if row["balance"] is None else row["balance"]
                daily_balances += [] if balance is None else [balance]
            discrepancy = None
            if opening is not None:
                discrepancy = float(
                    Decimal(str(balance))
                    - Decimal(str(opening))
                    - totals[0]
                    + totals[1]
                )
            avg_balance = fmean(daily_balances) if daily_balances else None
            statements.append(
                (
                    account_id,
                    month,
                    trans_count,
                    *map(float, totals),
                    opening,
                    balance,
                    avg_balance,
                    discrepancy,
                )
            )
    return statements


def test_forward_fills_inactive_months_and_reports_balance_discrepancy(spark, tmp_path):
    trans = [
        *[(1, 5, 950122, "PRIJEM", None, 10.0, 10.0)] * 2,
        (2, 5, 950401, "VYDAJ", None, 1.0, None),
        (3, 5, 950416, None, None, 2.0, 4.0),
    ]
    statements = monthly_account_statements(
        spark, write_bank_tables(tmp_path, trans=trans)
    )
    assert "Join" not in get_final_plan(statements)
    assert_same_rows(
        statements.drop("account_id"),
        [
            ("1995-01", 1, 10.0, 0.0, None, 10.0, 10.0, None),
            ("1995-02", 0, 0.0, 0.0, 10.0, 10.0, 10.0, 0.0),
            ("1995-03", 0, 0.0, 0.0, 10.0, 10.0, 10.0, 0.0),
            ("1995-04", 2, 0.0, 3.0, 10.0, 4.0, 7.0, -3.0),
        ],
    )


@pytest.mark.parametrize("books", ["small_books", "awkward_books", "empty_books"])
def test_statements_match_reference_implementation(spark, request, books):
    books = request.getfixturevalue(books)
    assert_same_rows(
        monthly_account_statements(spark, books), reference_statements(books)
    )


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_unskewed_accounts_are_scanned_and_shuffled_once(spark, small_books):
    with session_settings(spark, LARGE_SCALE_PLANS):
        plan = get_final_plan(monthly_account_statements(spark, small_books))
    assert shuffle_keys(plan) == ["account_id"] and plan.count("FileScan") == 1


def test_skewed_account_is_split_across_partitions_within_one_day(spark, tmp_path):
    size = BUSY_ROWS + 1
    trans = [(key, 5, 950131, "PRIJEM", None, 1.0, key + 1.0) for key in range(size)]
    with session_settings(spark, LARGE_SCALE_PLANS):
        statements = monthly_account_statements(
            spark, write_bank_tables(tmp_path, trans=trans)
        )
        plan = get_final_plan(statements)
    assert (
        any("trans_id" in keys for keys in shuffle_keys(plan))
        and "SortMergeJoin" not in plan
    )
    assert_same_rows(
        statements, [(5, "1995-01", size, size, 0.0, None, size, size, None)]
    )


@pytest.fixture(params=[0, 1, 1000], ids=["none busy", "one busy", "all busy"])
def busy_accounts(request, monkeypatch):
    monkeypatch.setattr("lendlake.plans.statements.BUSY_ROWS", 0)
    monkeypatch.setattr("lendlake.plans.statements.MAX_BUSY_ACCOUNTS", request.param)


def test_skew_handling_does_not_change_results(spark, awkward_books, busy_accounts):
    statements = monthly_account_statements(spark, awkward_books)
    assert_same_rows(statements, reference_statements(awkward_books))


def test_drops_only_exact_duplicates_and_ignores_nulls(spark, tmp_path, busy_accounts):
    trans = [
        *[
            (1, 5, 950101, "PRIJEM", None, 10.0, 10.0),
            (1, 5, 950101, "VYDAJ", None, 3.0, 10.0),
        ]
        * 2,
        (2, 5, 950101, "VYDAJ", None, 7.0, -0.0),
        *[(3, 5, 950101, None, None, None, None)] * 2,
        (1, 6, 950101, "PRIJEM", None, 10.0, None),
        (4, 6, 950231, "PRIJEM", None, 1.0, 1.0),
        (5, 7, None, "PRIJEM", None, 1.0, 1.0),
        (6, None, 990101, "PRIJEM", None, 1.0, 1.0),
    ]
    statements = monthly_account_statements(
        spark, write_bank_tables(tmp_path, trans=trans)
    )
    first, second = sorted(statements.collect())
    assert first == (5, "1995-01", 4, 10.0, 10.0, None, 0.0, 0.0, None)
    assert str(first.closing_balance) == "0.0"
    assert second == (6, "1995-01", 1, 10.0, 0.0, None, None, None, None)
