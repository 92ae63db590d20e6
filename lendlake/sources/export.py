"""Parse the bank's eight delimited export files into typed rows and rejected lines.

Line validation uses only filters and projections, so it works for both batch and streaming input.
"""

from __future__ import annotations

import csv
import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from lendlake.functions import delimited
from lendlake.sources.bank import table_path, table_exists, read_table
from lendlake.sources.files import HadoopPath, join_path
from lendlake.sources.schemas import EXPORT_LINES, TABLES, TableSpec
from lendlake.sources.scratch import materialize

HEADER_LINE_NO = 1
REJECT_SCHEMA = "line_id bigint, file_name string, line string, reason string"

# Broadcast the offsets for up to this many file blocks (over 100 TB at the typical block size).
_MAX_BROADCAST_BLOCKS = 1_000_000

ExportSource = str | DataFrame


def open_export(
    spark: SparkSession, source: ExportSource, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return the raw lines of an export.

    `source` is a DataFrame of lines, a directory containing `bank_export_lines.parquet`, or a
    directory containing the text files for the tables in `specs`.
    """
    if isinstance(source, DataFrame):
        return source
    if table_exists(spark, source, EXPORT_LINES):
        return read_table(spark, source, EXPORT_LINES)
    return read_export_files(spark, source, specs)


def compute_export_fingerprint(spark: SparkSession, source: ExportSource) -> str:
    """Hash the paths, sizes and modification times of an export's files.

    A DataFrame source may not be backed by files, so its content is hashed instead.
    """
    if isinstance(source, DataFrame):
        stats = list(source.agg(count("*"), bit_xor(xxhash64(*source.columns))).first())
    elif table_exists(spark, source, EXPORT_LINES):
        stats = sorted(HadoopPath(spark, table_path(source, EXPORT_LINES)).files())
    else:
        stats = [
            sorted(HadoopPath(spark, join_path(source, spec.file_name)).files())
            for spec in TABLES
        ]
    return hashlib.sha256(repr(stats).encode()).hexdigest()


def read_export_files(
    spark: SparkSession, export_dir: str, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Read and number the lines of district.csv, client.csv and the other files in `folder`.

    Each may be one file or a folder of chunks, which count as delivered in the order of their
    names. Large files are read in parallel blocks: a line's number is its place in its block plus
    the lines of the blocks before, and only those counts are put in sequence.
    """
    file_dfs = [
        spark.read.text(join_path(export_dir, spec.file_name)).select(
            lit(file_no).alias("file_no"),
            lit(spec.file_name).alias("file_name"),
            col("_metadata.file_path").alias("chunk"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
        for file_no, spec in enumerate(specs)
    ]
    lines_df = materialize(reduce(DataFrame.unionByName, file_dfs))

    file_window = Window.partitionBy("file_name").orderBy("chunk", "block")
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("block")
    offset_adjustment = 1 - col("lines") - col("first_place")
    offsets_df = materialize(
        lines_df.groupBy("file_name", "chunk", "block")
        .agg(count("*").alias("lines"), F.min("place").alias("first_place"))
        .withColumns(
            {
                "chunk_no": dense_rank()
                .over(file_window.orderBy("chunk"))
                .cast("bigint"),
                "file_shift": F.sum("lines").over(file_window) + offset_adjustment,
                "chunk_shift": F.sum("lines").over(chunk_window) + offset_adjustment,
            }
        )
    )
    if offsets_df.count() <= _MAX_BROADCAST_BLOCKS:
        offsets_df = broadcast(offsets_df)

    def to_global_id(sequence_no: Column) -> Column:
        return sequence_no * len(specs) + col("file_no")

    return lines_df.join(offsets_df, ["file_name", "chunk", "block"]).select(
        to_global_id(col("place") + col("file_shift")).alias("line_id"),
        "file_name",
        to_global_id(col("chunk_no")).alias("chunk_id"),
        (col("place") + col("chunk_shift")).alias("line_no"),
        "line",
    )


def infer_spec_from_header(lines_df: DataFrame, spec: TableSpec) -> TableSpec:
    """Infer the table's column layout from its file header, which must match across all chunks."""
    if not spec.titled:
        return spec
    is_header = (col("file_name") == spec.file_name) & (
        col("line_no") == HEADER_LINE_NO
    )
    headers = lines_df.filter(is_header).select("line").distinct().take(2)
    if len(headers) > 1:
        raise ValueError(f"The chunks of {spec.file_name} have different headers")
    if not headers:
        return spec
    [header_cols] = csv.reader([headers[0].line or ""], delimiter=spec.separator)
    return spec.laid_out_as(header_cols)


def parse_valid_rows(
    lines_df: DataFrame, spec: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Parse each valid line of the table's file into a typed row, keeping `passthrough_cols`."""
    line, fields = col("line"), col("fields")
    parsed_cols = [
        delimited.parse_field(fields[position], sql_type).alias(name)
        for position, (name, sql_type) in enumerate(spec.types.items())
    ]
    return (
        _data_lines(lines_df, spec)
        .filter(_matches_schema(line, spec, key_required=True))
        .withColumn("fields", split_fields(line, spec))
        .select(*parsed_cols, *passthrough_cols)
    )


def find_rejected_lines(lines_df: DataFrame, *specs: TableSpec) -> DataFrame:
    """Return the invalid lines in the tables' files, each with its first rejection reason."""
    line = col("line")
    file_name = col("file_name")
    schema_checks = [
        when(
            file_name == spec.file_name, _matches_schema(line, spec, key_required=True)
        )
        for spec in specs
    ]
    reasons = [
        when(file_name == spec.file_name, _rejection_reason(line, spec))
        for spec in specs
    ]
    return (
        _data_lines(lines_df, *specs)
        .filter(~coalesce(*schema_checks, lit(False)))
        .select("line_id", "file_name", "line", coalesce(*reasons).alias("reason"))
    )


def has_field_count(line: Column, spec: TableSpec) -> Column:
    """Check that the line has valid quoting and exactly one field per table column."""
    patterns = [delimited.any_field_pattern(spec.separator)] * len(spec.types)
    return delimited.has_fields(line, spec.separator, patterns)


def split_fields(line: Column, spec: TableSpec) -> Column:
    """Split a line into fields. The line must pass `has_field_count`."""
    return delimited.split_fields(line, spec.separator, len(spec.types))


def _data_lines(df: DataFrame, *specs: TableSpec) -> DataFrame:
    file_names = [spec.file_name for spec in specs]
    return df.filter(
        col("file_name").isin(file_names) & (col("line_no") != HEADER_LINE_NO)
    )


def _matches_schema(line: Column, spec: TableSpec, *, key_required: bool) -> Column:
    """Validate quoting, field count and numeric formats in a single regex match."""
    patterns = [
        (
            delimited.any_field_pattern(spec.separator)
            if sql_type == "string"
            else delimited.number_field_pattern(
                sql_type, nullable=not (key_required and name == spec.key)
            )
        )
        for name, sql_type in spec.types.items()
    ]
    return delimited.has_fields(line, spec.separator, patterns)


def _rejection_reason(line: Column, spec: TableSpec) -> Column:
    """Return the rejection reason for a line already known to be invalid."""
    return (
        when(line.isNull() | (line == ""), "blank")
        .when(~delimited.has_valid_quoting(line, spec.separator), "quoting")
        .when(~has_field_count(line, spec), "field_count")
        .when(~_matches_schema(line, spec, key_required=False), "bad_number")
        .otherwise("missing_key")
    )
