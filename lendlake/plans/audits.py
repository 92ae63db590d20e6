"""Data quality checks on the eight tables for issues that silently distort reports and features."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lendlake.functions import codes
from lendlake.functions.packed_dates import (
    leading_digits,
    packed_to_date,
    normalise_birth_number,
)
from lendlake.operators.joins import count_rows_per_key, union_all
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.schemas import (
    ACCOUNT,
    CARD,
    CLIENT,
    DISTRICT,
    LOAN,
    ORDER,
    RELATIONSHIP,
    TABLES,
    TRANS,
    TableSpec,
)
from lendlake.sources.scratch import create_small_dataframe

# Maps each parent table to its child tables. Foreign key columns are named after the parent's key.
FOREIGN_KEYS = {
    DISTRICT: (CLIENT, ACCOUNT),
    CLIENT: (RELATIONSHIP,),
    RELATIONSHIP: (CARD,),
    ACCOUNT: (RELATIONSHIP, LOAN, ORDER, TRANS),
}


def key_repeat_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate primary keys per table. Duplicates inflate counts and cause join fan-out."""
    bank = open_bank(spark, source)
    keys_df = union_all(
        bank.table(spec).selectExpr(f"{table_no} AS table_no", f"{spec.key} AS key")
        for table_no, spec in enumerate(TABLES)
    )
    stats_df = (
        keys_df.groupBy("table_no", "key")
        .agg(count("*").alias("copies"))
        .groupBy("table_no")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if(col("copies") > 1).alias("repeated_keys"),
            F.max("copies").alias("max_copies"),
        )
    )
    names = [
        (table_no, spec.book_name, spec.key) for table_no, spec in enumerate(TABLES)
    ]
    tables_df = create_small_dataframe(
        spark, names, "table_no int, table_name string, key_column string"
    )
    return tables_df.join(stats_df, "table_no", "left").drop("table_no").fillna(0)


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and orphaned references and the maximum rows per key for each foreign key.

    Each parent table and its child tables are counted by key in a single shuffle, without a join.
    """
    bank = open_bank(spark, source)

    def audit(parent: TableSpec, children: tuple[TableSpec, ...]) -> DataFrame:
        tables = {
            spec.book_name: (bank.table(spec), parent.key)
            for spec in (parent, *children)
        }
        has_key = isnotnull("_key")
        is_orphan = has_key & (col(parent.book_name) == 0)

        def build_foreign_key_stats(child: TableSpec) -> Column:
            row_count = col(child.book_name)
            return struct(
                lit(child.book_name).alias("child_table"),
                lit(parent.key).alias("column_name"),
                lit(parent.book_name).alias("parent_table"),
                F.sum(row_count).alias("row_count"),
                F.sum(when(~has_key, row_count)).alias("null_rows"),
                F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
                count_if(is_orphan & (row_count > 0)).alias("orphan_keys"),
                F.max(when(has_key, row_count)).alias("max_rows_per_key"),
            )

        foreign_key_stats = array(*map(build_foreign_key_stats, children)).alias(
            "links"
        )
        return count_rows_per_key(tables).agg(foreign_key_stats).select(inline("links"))

    return union_all(
        audit(parent, children) for parent, children in FOREIGN_KEYS.items()
    ).fillna(0)


def unknown_code_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report unrecognised codes, for which the feature and label rules use a fallback value."""
    bank = open_bank(spark, source)

    def is_known_code(column: str, known_codes: Collection[str | None]) -> Column:
        return isnotnull(codes.code_index(column, known_codes))

    checks_by_table = {
        ACCOUNT: {"frequency": is_known_code("frequency", codes.STATEMENT_FREQUENCIES)},
        ORDER: {"k_symbol": is_known_code("k_symbol", codes.ORDER_PURPOSES)},
        TRANS: {
            "type": is_known_code("type", codes.TRANSACTION_TYPES),
            "operation": is_known_code("operation", codes.OPERATION_FEATURES),
        },
        LOAN: {"status": isnotnull(codes.default_label(col("status")))},
    }

    def count_unknown_codes(spec: TableSpec, checks: dict[str, Column]) -> DataFrame:
        """Count unknown codes, grouping first so each distinct combination is validated once."""
        results = [
            struct(
                lit(name).alias("column_name"), col(name).alias("value"), ok.alias("ok")
            )
            for name, ok in checks.items()
        ]
        return (
            bank.table(spec)
            .groupBy(*checks)
            .count()
            .select(
                lit(spec.book_name).alias("table_name"), inline(array(results)), "count"
            )
            .filter("NOT ok")
        )

    return (
        union_all(
            count_unknown_codes(spec, checks)
            for spec, checks in checks_by_table.items()
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("count").alias("row_count"))
    )


def packed_date_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report null, invalid and valid row counts and the date range for each packed date column.

    Rows are grouped by value first, so each distinct value is parsed only once.
    """
    bank = open_bank(spark, source)
    columns = [
        (CLIENT, "birth_number", normalise_birth_number(col("birth_number"))),
        (CARD, "issued", leading_digits(col("issued"), 6)),
        *((spec, "date", col("date")) for spec in (ACCOUNT, LOAN, TRANS)),
    ]
    values_df = union_all(
        bank.table(spec)
        .select(lit(column_no), isnull(name), packed_date)
        .toDF("column_no", "missing", "packed")
        for column_no, (spec, name, packed_date) in enumerate(columns)
    )
    stats_df = (
        values_df.groupBy("column_no", "missing", "packed")
        .count()
        .withColumn("day", packed_to_date(col("packed")))
        .groupBy("column_no")
        .agg(
            expr("sum(count) FILTER (WHERE missing) AS null_rows"),
            expr(
                "sum(count) FILTER (WHERE NOT missing AND day IS NULL) AS invalid_rows"
            ),
            expr("sum(count) FILTER (WHERE day IS NOT NULL) AS valid_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    names = [
        (column_no, spec.book_name, name)
        for column_no, (spec, name, _) in enumerate(columns)
    ]
    columns_df = create_small_dataframe(
        spark, names, "column_no int, table_name string, column_name string"
    )
    return columns_df.join(stats_df, "column_no", "left").drop("column_no").fillna(0)
