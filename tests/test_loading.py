"""Tests for loading the delimited export. The malformed lines are synthetic test data."""

from __future__ import annotations

import itertools
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from lendlake.plans import loading
from lendlake.plans.reports import clients_by_gender
from lendlake.sources.bank import open_bank
from lendlake.sources.export import (
    parse_valid_rows,
    infer_spec_from_header,
    open_export,
    read_export_files,
    find_rejected_lines,
)
from lendlake.sources.files import HadoopPath
from lendlake.sources.schemas import CARD, CLIENT, EXPORT_LINES, ORDER, TABLES, TRANS
from lendlake.sources.scratch import create_small_dataframe
from lendlake.sources.workspace import InterruptedWrite, Workspace
from tests.books import to_csv_line, make_edge_case_tables, export_lines
from tests.support import (
    assert_same_rows,
    get_final_plan,
    session_settings,
    sorted_rows,
)

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan"}


def make_lines_df(spark, spec, lines):
    rows = export_lines({spec.file_name: ["header", *lines]})
    return create_small_dataframe(spark, rows, EXPORT_LINES.schema)


def reference_split_line(line: str, separator: str) -> list[str | None] | None:
    """Split a line into fields character by character, or return None if its quoting is invalid."""
    fields, field, state = [], "", "start"
    for character in line + separator:
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == separator:
            fields.append(None if field in NULL_TOKENS else field)
            state, field = "start", ""
        elif character == '"' and state != "bare":
            state, field = "quoted", field + '"' * (state == "closed")
        elif character == '"' or state == "closed":
            return None
        else:
            state, field = "bare", field + character
    return None if state == "quoted" else fields


def test_parser_matches_reference_on_all_short_lines(spark):
    suffixes = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product('";a\\', repeat=size)
    ]
    lines = [f"{key};7;{suffix}" for key, suffix in enumerate(suffixes)]
    parsed = {line: reference_split_line(line, ";") for line in lines}
    expected_valid = [
        (int(fields[0]), 7, *fields[2:])
        for fields in parsed.values()
        if fields and len(fields) == 4
    ]
    expected_rejected = [
        (line, "field_count" if fields else "quoting")
        for line, fields in parsed.items()
        if not fields or len(fields) != 4
    ]
    lines_df = make_lines_df(spark, CARD, lines)
    assert_same_rows(parse_valid_rows(lines_df, CARD), expected_valid)
    assert_same_rows(
        find_rejected_lines(lines_df, CARD).select("line", "reason"), expected_rejected
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text(), st.text('",;\\\n\r NA')), min_size=20, max_size=60)
)
def test_arbitrary_text_round_trips(spark, texts):
    rows = [
        (key, None, bank, -key, key / 4, purpose)
        for key, (bank, purpose) in enumerate(texts)
    ]
    parsed_df = parse_valid_rows(
        make_lines_df(spark, ORDER, [to_csv_line(ORDER, row) for row in rows]), ORDER
    )
    expected = [
        tuple(None if value in NULL_TOKENS else value for value in row) for row in rows
    ]
    assert_same_rows(parsed_df, expected)


def test_rejection_reason_is_first_failed_check(spark):
    bad_numbers = [
        "+1",
        " 1",
        "1 ",
        "1.",
        ".5",
        "1e3",
        "١",
        "1\n",
        "9" * 19,
        "na",
        "Infinity",
    ]
    reasons = {
        None: "blank",
        "": "blank",
        " ": "field_count",
        'x,"open': "quoting",
        "x,2,AB,4,5,SIPO,7": "field_count",
        "1.0,2,AB,4,5,SIPO": "bad_number",
        "NA,x,AB,4,5,SIPO": "bad_number",
        "NA,2,AB,4,5,SIPO": "missing_key",
        '"",2,AB,4,5,SIPO': "missing_key",
        ",,,,,": "missing_key",
        **{f"1,2,AB,4,{amount},SIPO": "bad_number" for amount in bad_numbers},
    }
    lines_df = make_lines_df(spark, ORDER, reasons)
    assert (
        dict(find_rejected_lines(lines_df, ORDER).select("line", "reason").collect())
        == reasons
    )
    assert parse_valid_rows(lines_df, ORDER).isEmpty()


def test_parser_accepts_quoted_numbers_and_preserves_whitespace(spark):
    lines = ['"007","NA", AB,-999999999999999999,"-1.50", ', "8,nan,N/A,null,NaN,na"]
    expected = [
        (7, None, " AB", -(10**18) + 1, -1.5, " "),
        (8, None, None, None, None, "na"),
    ]
    assert_same_rows(
        parse_valid_rows(make_lines_df(spark, ORDER, lines), ORDER), expected
    )


def test_very_long_memo_is_not_truncated(spark):
    row = (1, 2, 930101, "PRIJEM", None, 1.0, 2.0, None, 'a "b";\\ž' * 100_000)
    lines_df = make_lines_df(
        spark, TRANS, [to_csv_line(TRANS, row), to_csv_line(TRANS, row)[:-1]]
    )
    assert_same_rows(parse_valid_rows(lines_df, TRANS), [row])
    assert_same_rows(
        find_rejected_lines(lines_df, TRANS).select("reason"), [("quoting",)]
    )


def test_load_overwrites_only_tables_and_quarantine(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not the loader's")
    loading.load_bank_export(
        spark, make_lines_df(spark, ORDER, ["1,2,AB,4,5,SIPO", "x"]), tmp_path
    )
    for _ in range(2):
        lines_df = make_lines_df(spark, CLIENT, ["1;2;706213", "1;2;706213", "2;;", ""])
        report_df = loading.load_bank_export(spark, lines_df, tmp_path)
        non_empty_tables_df = report_df.filter("row_count + rejected_lines > 0")
        assert sorted_rows(non_empty_tables_df) == [("client", 3, 2, 2, 1)]
    table_names = {path.name for path in (tmp_path / "tables").iterdir()}
    assert (
        table_names == {spec.loaded_name for spec in TABLES}
        and "orderlist" in table_names
    )
    assert (tmp_path / "keep.txt").exists()
    assert dict(clients_by_gender(spark, str(tmp_path)).collect()) == {
        "WOMEN": 2,
        "MAN": 1,
    }


def test_columns_can_be_resolved_by_header_name(spark, tmp_path):
    files = {
        "client.csv": [
            '"birth_number";"client_id";"district_id"',
            "706213;1;18",
            "450204;;1",
        ],
        "trans.csv": [
            "trans_id;account_id;date;type;operation;amount;balance;k_symbol;bank;account",
            '5;2;930101;"PRIJEM";;7.50;9.00;"SIPO";"AB";x',
        ],
        "district.csv": [",".join("ABCDEFGHIJKLMNOP"), "3,Aba,north" + ",1" * 13],
    }
    lines_df = create_small_dataframe(spark, export_lines(files), EXPORT_LINES.schema)
    loading.load_bank_export(spark, lines_df, tmp_path, by_header=True)
    bank = open_bank(spark, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tables" / "client")), [(1, 18, 706213)]
    )
    assert_same_rows(bank.trans, [(5, 2, 930101, "PRIJEM", None, 7.5, 9.0, "AB", None)])
    assert_same_rows(bank.district.select("district_id", "region"), [(3, "north")])
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine" / "export"))
    assert_same_rows(
        rejected_df.select("line", "reason"), [("450204;;1", "missing_key")]
    )


@pytest.mark.parametrize(
    ("headers", "complaint"),
    [
        (["client_id;district_id"], "must name birth_number"),
        (["client_id;client_id;district_id;birth_number"], "must name client_id"),
        ([None], "must name client_id"),
        (
            [
                "client_id;district_id;birth_number",
                "client_id;birth_number;district_id",
            ],
            "different",
        ),
    ],
)
def test_incomplete_or_ambiguous_headers_are_rejected(spark, headers, complaint):
    rows = [
        (chunk, "client.csv", chunk, 1, header) for chunk, header in enumerate(headers)
    ]
    with pytest.raises(ValueError, match=complaint):
        infer_spec_from_header(
            create_small_dataframe(spark, rows, EXPORT_LINES.schema), CLIENT
        )


def test_parsing_uses_no_shuffle_or_python_udf(spark, small_books):
    lines_df = spark.read.parquet(f"{small_books}/bank_export_lines.parquet")
    plan = get_final_plan(parse_valid_rows(lines_df, TRANS))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("regexp_extract_all") == 1


@pytest.fixture
def text_export(tmp_path) -> tuple[Path, dict[str, list[tuple]]]:
    """Write an export as text files, with the transactions in a directory of two chunks."""
    tables = make_edge_case_tables(seed=9)
    tables["district"] = [
        row for row in tables["district"] if "\n" not in (row[1] or "")
    ]
    export_dir = tmp_path / "export"
    (export_dir / "trans.csv").mkdir(parents=True)
    for spec in TABLES:
        rows = tables[spec.name]
        chunks = {"a": rows[:50], "b": rows[50:]} if spec is TRANS else {"": rows}
        for name, chunk in chunks.items():
            text = "".join(
                f"{to_csv_line(spec, row)}\r\n" for row in [list(spec.types), *chunk]
            )
            (export_dir / spec.file_name / name).write_bytes(text.encode())
    return export_dir, tables


def test_line_numbers_are_correct_across_file_splits(spark, text_export):
    export_dir, _ = text_export
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = sorted_rows(read_export_files(spark, str(export_dir)))
    assert len({line[0] for line in lines}) == len(lines)
    assert len({line[2] for line in lines}) == len(TABLES) + 1
    for spec in TABLES:
        path = export_dir / spec.file_name
        chunks = sorted(path.iterdir()) if path.is_dir() else [path]
        expected = [
            pair
            for chunk in chunks
            for pair in enumerate(chunk.read_text().splitlines(), 1)
        ]
        assert [line[3:] for line in lines if line[1] == spec.file_name] == expected


def test_transactions_round_trip_through_text_files(spark, text_export):
    export_dir, tables = text_export
    expected = [
        tuple(None if v in NULL_TOKENS else v for v in row) for row in tables["trans"]
    ]
    assert_same_rows(loading.load_trans_file(spark, str(export_dir)), expected)


@pytest.mark.parametrize("fails_while", ["writing", "switching"])
def test_failed_load_leaves_tables_unchanged(
    spark, small_books, awkward_books, tmp_path, monkeypatch, fails_while
):
    def snapshot_files() -> dict[Path, bytes]:
        paths = [
            path
            for kind in ("tables", "quarantine")
            for path in tmp_path.glob(f"{kind}/*/*")
        ]
        return {path: path.read_bytes() for path in paths}

    loading.load_bank_export(spark, small_books, tmp_path)
    before = snapshot_files()
    lines_df = open_export(spark, awkward_books)
    move_to = HadoopPath.move_to

    def fail_on_loan_move(source: HadoopPath, target: HadoopPath) -> None:
        if re.search("staging/.*/loan$", source._name):
            raise OSError("made-up fault")
        move_to(source, target)

    if fails_while == "writing":
        lines_df = lines_df.withColumn(
            "line",
            expr("if(file_name = 'loan.csv', raise_error('made-up fault'), line)"),
        )
    else:
        monkeypatch.setattr(HadoopPath, "move_to", fail_on_loan_move)
    with pytest.raises(Exception, match="made-up fault"):
        loading.load_bank_export(spark, lines_df, tmp_path)
    assert snapshot_files() == before and len({path.parent for path in before}) == 9
    assert not list((tmp_path / "staging").iterdir())


def test_interrupted_load_blocks_reads_until_next_load(
    spark, small_books, awkward_books, tmp_path, monkeypatch
):
    expected = loading.load_bank_export(spark, small_books, tmp_path).toArrow()
    move_to = HadoopPath.move_to
    move_counter = itertools.count()

    def exit_during_commit(source: HadoopPath, target: HadoopPath) -> None:
        if next(move_counter) >= 4:
            raise SystemExit
        move_to(source, target)

    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(HadoopPath, "move_to", exit_during_commit)
        loading.load_bank_export(spark, awkward_books, tmp_path)
    for name in ("district", "trans"):
        with pytest.raises(InterruptedWrite):
            Workspace(spark, tmp_path).read_table(name)
    assert_same_rows(loading.load_bank_export(spark, small_books, tmp_path), expected)
