"""Shared test assertions and helpers."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.sql import expected_sql
from lendlake.sources.schemas import EXPORT_LINES, TABLES

# Disable automatic broadcast joins and partition coalescing so small inputs get large-scale plans.
LARGE_SCALE_PLANS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in (*TABLES, EXPORT_LINES):
            connection.read_parquet(f"{data_dir}/{spec.book_name}.parquet").create_view(
                spec.book_name
            )
        return pa.table(connection.sql(statement))


def expected_table(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, expected_sql(name))


def expected_frame(data_dir: str) -> dict[tuple[int, int], tuple[int, np.ndarray]]:
    """Return labels and features from the reference SQL, keyed by loan ID and row number."""
    return {
        (row["loan_id"], row["row_no"]): (row["defaulter"], np.array(row["features"]))
        for row in expected_table(data_dir, "loan_model_frame").to_pylist()
    }


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def sorted_rows(rows: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = list(zip(*(column.to_pylist() for column in rows.columns)))
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Sequence[tuple]
) -> None:
    """Assert rows match in any order; against an Arrow table, also check column names and types."""
    actual_table = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert _column_names_and_types(actual_table) == _column_names_and_types(
            expected
        )
    actual_rows = sorted_rows(actual_table)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            str(
                [field.type.value_type] if pa.types.is_list(field.type) else field.type
            ),
        )
        for field in table.schema
    ]


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    margins = scores[labels][:, None] - scores[~labels]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_generated_method_size(df: DataFrame) -> int:
    """Execute `df` and return the size in bytes of the largest method from Spark codegen."""
    df.collect()
    code = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
