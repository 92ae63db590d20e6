"""Shared fixtures for the local Spark session and the test datasets."""

from __future__ import annotations

import pytest

from lendlake import build_session
from tests.books import make_edge_case_tables, supplied_data_dir, write_bank_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_books() -> str:
    return supplied_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_books() -> str:
    return supplied_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_books() -> str:
    return supplied_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory) -> str:
    return write_bank_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=5)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory) -> str:
    return write_bank_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward", "empty"])
def any_books(request) -> str:
    return request.getfixturevalue(f"{request.param}_books")
