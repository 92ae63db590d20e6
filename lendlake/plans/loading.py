"""Load the delimited export into typed tables and profile its contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from lendlake.functions import delimited
from lendlake.operators.joins import union_all
from lendlake.sources import schemas
from lendlake.sources.bank import Bank
from lendlake.sources.export import (
    HEADER_LINE_NO,
    REJECT_SCHEMA,
    ExportSource,
    parse_valid_rows,
    split_fields,
    has_field_count,
    infer_spec_from_header,
    open_export,
    find_rejected_lines,
)
from lendlake.sources.schemas import TABLES, TableSpec
from lendlake.sources.scratch import materialize, create_small_dataframe
from lendlake.sources.workspace import TABLE_FOLDER, Workspace

QUARANTINE = "quarantine"
WHOLE_EXPORT = "export"


def load_tables(
    lines: DataFrame,
    workspace: Workspace,
    specs: Sequence[TableSpec] = TABLES,
    quarantine_table: str = WHOLE_EXPORT,
    by_header: bool = False,
) -> None:
    """Overwrite each table with the valid lines of its file, and quarantine the rejected lines.

    A failed load leaves all tables unchanged. Nothing is shuffled or deduplicated, and each write
    pushes its file name filter down to the scan.
    """
    file_specs = (
        [infer_spec_from_header(lines, spec) for spec in specs] if by_header else specs
    )
    outputs = {(QUARANTINE, quarantine_table): find_rejected_lines(lines, *file_specs)}
    for spec, file_spec in zip(specs, file_specs):
        valid_rows = parse_valid_rows(lines, file_spec).to(
            StructType.fromDDL(spec.schema)
        )
        outputs[TABLE_FOLDER, spec.loaded_name] = valid_rows
    workspace.write_tables(outputs)


def load_bank_export(
    spark: SparkSession,
    source: ExportSource,
    output_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load all eight files and report row, distinct key, null and rejected line counts per table.

    Columns are mapped by position. With `by_header` they are mapped by name instead, allowing any
    order and extra columns, except in the district file, whose header names are not meaningful.
    """
    workspace = Workspace(spark, output_dir)
    load_tables(open_export(spark, source), workspace, by_header=by_header)

    bank = Bank.from_workspace(workspace)
    row_stats = union_all(
        bank.table(spec).selectExpr(
            f"'{spec.file_name}' AS file_name",
            f"{spec.key} AS key",
            " + ".join(f"int({name} IS NULL)" for name in spec.types)
            + " AS null_cells",
        )
        for spec in TABLES
    )
    rejects = workspace.read_table(WHOLE_EXPORT, REJECT_SCHEMA, QUARANTINE)
    file_stats = (
        union_all([row_stats, rejects.select("file_name", "reason")])
        .groupBy("file_name")
        .agg(
            count("key").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
            F.sum("null_cells").alias("null_cells"),
            count("reason").alias("rejected_lines"),
        )
    )
    table_files = [(spec.loaded_name, spec.file_name) for spec in TABLES]
    tables = create_small_dataframe(
        spark, table_files, "table_name string, file_name string"
    )
    return tables.join(file_stats, "file_name", "left").drop("file_name").fillna(0)


def _load_file(
    spark: SparkSession, source: ExportSource, output_dir: str | None, spec: TableSpec
) -> DataFrame:
    workspace = Workspace(spark, output_dir)
    load_tables(open_export(spark, source, [spec]), workspace, [spec], spec.loaded_name)
    return Bank.from_workspace(workspace).table(spec)


def load_district_file(
    spark: SparkSession, source: ExportSource, output_dir: str | None = None
) -> DataFrame:
    """Load district.csv as table `district`, naming its sixteen columns by position."""
    return _load_file(spark, source, output_dir, schemas.DISTRICT)


def load_order_file(
    spark: SparkSession, source: ExportSource, output_dir: str | None = None
) -> DataFrame:
    """Load the standing orders of order.csv as table `orderlist`."""
    return _load_file(spark, source, output_dir, schemas.ORDER)


def load_trans_file(
    spark: SparkSession, source: ExportSource, output_dir: str | None = None
) -> DataFrame:
    """Load trans.csv as table `trans`, keeping its free-text memos intact."""
    return _load_file(spark, source, output_dir, schemas.TRANS)


def export_rejected_lines(
    spark: SparkSession, source: ExportSource, output_dir: str | None = None
) -> DataFrame:
    """Validate an export without loading it: quarantine and return lines that would be rejected.

    The reason is the first of blank, quoting, field_count, bad_number and missing_key that applies.
    """
    rejects = find_rejected_lines(open_export(spark, source), *TABLES)
    return Workspace(spark, output_dir).write_table(WHOLE_EXPORT, rejects, QUARANTINE)


def export_column_types(spark: SparkSession, source: ExportSource) -> DataFrame:
    """Infer each file's column types from all of its lines, to reveal text in numeric columns.

    Every line with valid quoting and the expected field count is included, except repeated headers.
    Lines that differ only in their digits are grouped and parsed once.
    """
    lines = open_export(spark, source)
    line, field = col("line"), col("field")

    # Materialize the few distinct headers so their size is known and they can be broadcast.
    headers = (
        lines.filter(col("line_no") == HEADER_LINE_NO)
        .select("file_name", "line")
        .distinct()
    )
    line_patterns = (
        lines.join(materialize(headers), ["file_name", "line"], "left_anti")
        .groupBy("file_name", delimited.shape(line).alias("line"))
        .count()
    )
    fields = [
        when(
            (col("file_name") == spec.file_name) & has_field_count(line, spec),
            split_fields(line, spec),
        )
        for spec in TABLES
    ]
    value_type = (
        when(field.isin(*delimited.NULL_TOKENS), "null")
        .when(
            delimited.is_full_match(field, delimited.NUMBER_PATTERNS["bigint"]),
            "integer",
        )
        .when(
            delimited.is_full_match(field, delimited.NUMBER_PATTERNS["double"]),
            "decimal",
        )
        .otherwise("text")
    )
    type_counts = [
        expr(f"sum(if(form = '{name}', count, 0)) AS {name}_count")
        for name in ("null", "integer", "decimal", "text")
    ]
    inferred_type = (
        when(expr("text_count > 0 OR integer_count + decimal_count = 0"), "string")
        .when(col("decimal_count") > 0, "double")
        .otherwise("bigint")
    )
    return (
        line_patterns.select(
            "*", posexplode(coalesce(*fields)).alias("offset", "field")
        )
        .withColumns({"position": col("offset") + 1, "form": value_type})
        .groupBy("file_name", "position")
        .agg(*type_counts)
        .withColumn("inferred_type", inferred_type)
    )
