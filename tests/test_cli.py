"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from lendlake.cli import discover_jobs, build_parser, main
from tests.support import assert_same_rows, expected_table


def test_every_job_has_a_help_page(capsys):
    parser = build_parser()
    for args in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(args)
        assert exc_info.value.code == 0
    assert "--current-year" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, small_books, tmp_path):
    main(
        [
            "client_ages",
            small_books,
            "--current-year",
            "2000",
            "--save",
            str(tmp_path / "ages"),
        ]
    )
    ages_df = spark.read.parquet(str(tmp_path / "ages")).dropna()
    assert_same_rows(ages_df.selectExpr("int(birthyear) + age").distinct(), [(2000,)])


def test_current_year_option_defaults_to_this_year():
    assert (
        build_parser().parse_args(["client_ages", "books"]).current_year
        == date.today().year
    )


def test_sql_command_queries_loaded_tables(spark, small_books, tmp_path, capsys):
    main(["load_bank_export", small_books, "--output-dir", str(tmp_path)])
    capsys.readouterr()
    main(["sql", str(tmp_path), "--statement", "SELECT count(*) AS n FROM orderlist"])
    assert (
        f"{expected_table(small_books, 'loaded_orders').num_rows}|"
        in capsys.readouterr().out
    )
