"""Test publishing tables to a catalog and to a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from lendlake import Bank
from lendlake.plans.loading import load_bank_export
from lendlake.plans.publishing import publish_tables
from lendlake.sources.schemas import TABLES
from lendlake.sources.workspace import Workspace
from tests.support import assert_same_rows, expected_table


def test_publishing_overwrites_tables_in_namespace(
    spark, small_books, awkward_books, tmp_path
):
    spark.sql(f"CREATE NAMESPACE books LOCATION '{tmp_path / 'catalog'}'")
    assert publish_tables(spark, small_books, "books").count() == len(TABLES)

    loaded_dir = str(tmp_path / "loaded")
    load_bank_export(spark, awkward_books, loaded_dir)
    Workspace(spark, loaded_dir).write_table("final_model_result", spark.range(28))
    publish_tables(spark, loaded_dir, "books")
    published = Bank.from_catalog(spark, "books")
    assert_same_rows(published.order, expected_table(awkward_books, "loaded_orders"))
    assert spark.table("books.final_model_result").count() == 28


def test_jdbc_url_is_passed_to_jdbc_writer(spark, small_books, monkeypatch):
    jdbc_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, *args: jdbc_calls.append(args)
    )
    # Dummy URL; the test never opens a connection.
    url = "jdbc:postgresql://database.invalid/bank"
    publish_tables(spark, small_books, url)
    assert sorted(jdbc_calls) == sorted((url, spec.loaded_name) for spec in TABLES)
