"""Test report ordering, output files, parameters and estimates, which the SQL comparison omits."""

from __future__ import annotations

import csv
from pathlib import Path

import numpy as np
import pytest

from lendlake import Bank
from lendlake.plans import reports
from lendlake.plans.profiles import approx_feature_quantiles
from tests.books import write_bank_tables
from tests.support import assert_same_rows, expected_table


def read_report(report_dir: Path) -> list[dict[str, str]]:
    rows = []
    for part_file in sorted(report_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def nulls_last_key(value: str | None) -> tuple[bool, str]:
    return value is None, value or ""


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (reports.cards_by_gender, lambda row: nulls_last_key(row.type)),
        (
            reports.cards_by_age_group,
            lambda row: (row.age_group, nulls_last_key(row.type)),
        ),
        (
            reports.cards_by_region,
            lambda row: (nulls_last_key(row.type), -row.card_count),
        ),
    ],
)
def test_card_reports_are_sorted(spark, awkward_books, job, order):
    rows = job(spark, awkward_books).collect()
    assert rows == sorted(rows, key=order)


def test_top_district_breaks_ties_by_ascending_name(spark, tmp_path):
    districts = [(1, None), (2, "b"), (3, "Z"), (4, "Z")]
    clients = [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (4, 2),
        (5, 3),
        (6, 4),
        (7, 9),
        (8, 9),
        (9, 9),
    ]
    data_dir = write_bank_tables(tmp_path, district=districts, client=clients)
    assert_same_rows(reports.top_district_by_clients(spark, data_dir), [("Z", 2)])


def test_duplicate_cards_and_clients_are_counted_without_join_explosion(
    spark, tmp_path
):
    data_dir = write_bank_tables(tmp_path, district=[(1, "a")], relationship=[(1, 1)])
    range_df = spark.range(1_000_000)
    bank = Bank.from_folder(spark, data_dir).replacing(
        client=range_df.selectExpr(
            "1L AS client_id", "1L AS district_id", "706213L AS birth_number"
        ),
        card=range_df.selectExpr(
            "1L AS card_id", "1L AS disp_id", "'gold' AS type", "'93' AS issued"
        ),
    )
    assert_same_rows(reports.cards_by_gender(spark, bank), [("WOMEN", "gold", 10**12)])


def test_report_files_preserve_columns_and_order_and_are_overwritten(
    spark, awkward_books, tmp_path
):
    reports.run_customer_card_reports(spark, awkward_books, tmp_path, current_year=2000)
    ages = read_report(tmp_path / "reports" / "client_ages")
    assert {int(row["birthyear"]) + int(row["age"]) for row in ages if row["age"]} == {
        2000
    }

    reports.run_customer_card_reports(spark, awkward_books, tmp_path)
    for name in reports.REPORT_NAMES:
        actual = read_report(tmp_path / "reports" / name)
        expected = [
            {
                column: "" if value is None else str(value)
                for column, value in row.asDict().items()
            }
            for row in getattr(reports, name)(spark, awkward_books).collect()
        ]
        if not name.startswith("cards_by"):
            actual = sorted(actual, key=str)
            expected = sorted(expected, key=str)
        assert actual == expected


@pytest.mark.parametrize("books", ["awkward_books", "large_books"])
def test_approx_client_counts_are_ranked_and_within_tolerance(spark, request, books):
    books = request.getfixturevalue(books)
    exact = dict(
        zip(*expected_table(books, "clients_per_district").to_pydict().values())
    )
    estimates = reports.approx_clients_per_district(spark, books)
    rows = sorted(
        estimates.collect(), key=lambda row: (-row[1], nulls_last_key(row[0]))
    )
    assert [row.district_rank for row in rows] == list(range(1, len(exact) + 1))
    assert all(
        abs(count - exact[name]) <= max(2, 0.05 * exact[name])
        for name, count, _ in rows
    )

    bank = Bank.from_folder(spark, books)
    bank_with_duplicates = bank.replacing(
        client=bank.client.union(bank.client).repartition(5)
    )
    assert_same_rows(
        reports.approx_clients_per_district(spark, bank_with_duplicates), estimates
    )


def test_estimate_above_sketch_size_ignores_order_and_duplicates(spark, small_books):
    bank = Bank.from_folder(spark, small_books)
    clients = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS client_id", "1L AS district_id"
    )
    baseline, duplicated = (
        reports.approx_clients_per_district(spark, bank.replacing(client=df)).first()
        for df in (clients, clients.union(clients).repartition(7))
    )
    assert baseline == duplicated and baseline.approx_clients == pytest.approx(
        200_000, rel=0.03
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, any_books):
    values = (
        expected_table(any_books, "numeric_feature_values")
        .to_pandas()
        .dropna(subset="value")
    )
    rows = approx_feature_quantiles(spark, any_books).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 31 * 5
    for name, percentile, count, value in rows:
        sorted_values = np.sort(values.value[values.feature_name == name])
        assert count == len(sorted_values) and (value is None) == (count == 0)
        if count:
            ranks = 1 + np.flatnonzero(sorted_values == value)
            assert np.abs(ranks - count * percentile / 100).min() <= 0.002 * count + 1
