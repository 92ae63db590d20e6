"""Bank dataset helpers for tests. All names, records and corruptions here are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendlake.sources.schemas import DISTRICT, EXPORT_LINES, TABLES, TableSpec

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}

# Two consecutive IDs that collide when cast to double.
HUGE_IDS = (2**53, 2**53 + 1)


def supplied_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(spec: TableSpec, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing fields with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_bank_tables(output_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all nine tables as Parquet. Omitted tables are written with no rows."""
    output_dir.mkdir(exist_ok=True)
    for spec in (*TABLES, EXPORT_LINES):
        arrow_table = to_arrow_table(spec, tables.pop(spec.name, []))
        pq.write_table(arrow_table, output_dir / f"{spec.book_name}.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(output_dir)


def export_lines(files: dict[str, Sequence[str | None]]) -> list[tuple]:
    """Build export line rows from a mapping of file name to lines, header first."""
    rows = [
        (file_name, chunk_id, line_no, line)
        for chunk_id, (file_name, lines) in enumerate(files.items(), start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=1)]


def to_csv_line(spec: TableSpec, row: Sequence) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return (
            ""
            if value is None
            else f"{value:.2f}" if isinstance(value, float) else str(value)
        )

    return spec.separator.join(map(format_field, row))


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with many nulls, orphaned keys, duplicates and spelling variants."""
    rng = random.Random(seed)

    def pick_or_null(*values: object) -> object:
        return None if rng.random() < 0.1 else rng.choice(values)

    def random_amount() -> float | None:
        return pick_or_null(
            0.0, -12.5, 0.1, 0.2, *(rng.randrange(10**7) / 100 for _ in range(6))
        )

    def random_date() -> int | None:
        return pick_or_null(
            930101,
            960229,
            970229,
            971231,
            980101,
            980701,
            229,
            50101,
            981301,
            -5,
            10**6,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    district_names = [
        "St. Aba",
        "St Aba",
        "st aba",
        "Žďár, n. S",
        'The "Vale"',
        "a`b",
        "",
        "Ａ",
        "😀",
        "a\nb",
    ]
    values_by_type = {
        "bigint": (0, 7, 90210),
        "double": (0.0, 2.75),
        "string": ("?", "3.10", " 42 "),
    }
    district_rows = [
        (
            district_id,
            pick_or_null(*district_names),
            pick_or_null("north", "North", "south "),
            *(
                pick_or_null(*values_by_type[dtype])
                for dtype in list(DISTRICT.types.values())[3:]
            ),
        )
        for district_id in range(1, 15)
    ]
    account_ids = [0, -3, *range(1000, 1024), *HUGE_IDS]
    birth_numbers = (
        706213,
        450204,
        50101,
        755001,
        740001,
        545131,
        346301,
        1221,
        -1,
        10**6,
        2**62,
    )
    frequencies = ("POPLATEK MESICNE", "Poplatek Tydne", "poplatek po obratu")
    frequencies += ("POPLATEK TYDNE ", "")
    issue_dates = (
        "931107 00:00:00",
        "980230",
        "05",
        "9",
        "?",
        "",
        " 931107",
        "٩٣١١٠٧",
        "+31107",
    )
    operations = (
        "VYBER KARTOU",
        "vklad",
        "Prevod Z Uctu",
        "VYBER",
        "PREVOD NA UCET",
        "VÝBĚR",
        "",
    )

    def random_account_id() -> int | None:
        return pick_or_null(*account_ids[:-3], HUGE_IDS[0], HUGE_IDS[1], 777)

    tables = {
        "district": district_rows,
        "client": add_duplicates(
            [
                (key, pick_or_null(*range(1, 17)), pick_or_null(*birth_numbers))
                for key in range(40)
            ]
        ),
        "account": [
            (
                key,
                pick_or_null(*range(1, 17)),
                random_date(),
                pick_or_null(*frequencies),
            )
            for key in account_ids
        ],
        "relationship": [
            (
                key,
                pick_or_null(*range(44)),
                random_account_id(),
                pick_or_null("OWNER", "Owner", "OWNER ", "DISPONENT"),
            )
            for key in range(50)
        ],
        "card": add_duplicates(
            [
                (
                    key,
                    pick_or_null(*range(55)),
                    pick_or_null("gold", "Gold", "junior", ""),
                    pick_or_null(*issue_dates),
                )
                for key in range(45)
            ]
        ),
        "loan": [
            (
                key * 2**40,
                random_account_id(),
                random_date(),
                random_amount(),
                pick_or_null(12, 60),
                pick_or_null(1, 900),
                status,
            )
            for key, status in enumerate(
                [*"AACCACBD" * 6, "b", "C ", "X", None], start=-3
            )
        ],
        "order": add_duplicates(
            [
                (
                    key,
                    random_account_id(),
                    pick_or_null("KT", "K T", "K.T", "kt", ""),
                    pick_or_null(19352005, 19352006, 4),
                    random_amount(),
                    pick_or_null("SIPO", "uver", "Leasing", "POJISTNE", " ", "SIPO "),
                )
                for key in range(40)
            ]
        ),
        "trans": add_duplicates(
            [
                (
                    10**10 + key,
                    random_account_id(),
                    random_date(),
                    pick_or_null(
                        "PRIJEM", "prijem", "PRIJEM ", "VYDAJ", "Vyber", "STORNO"
                    ),
                    pick_or_null(*operations),
                    amount,
                    random_amount(),
                    rng.choice([None] * 12 + ["AB", ""]),
                    pick_or_null('say "a;b" \\', "NA"),
                )
                for key, amount in enumerate(
                    [1001.0, 1001.0, 1002.4, -1003.0, -3.0, 777.0, float(2**53)]
                    + [random_amount() or None for _ in range(120)]
                    + [0.0]
                )
            ]
        ),
    }

    def maybe_corrupt(line: str, separator: str) -> str | None:
        pos = rng.randrange(len(line))
        corruptions = [
            None,
            "",
            line[:pos],
            line[pos:],
            line + separator,
            f'{line[:pos]}"{line[pos:]}',
        ]
        corruptions += [f" {line}", "NA" + line[line.index(separator) :]]
        return rng.choice(corruptions) if rng.random() < 0.25 else line

    files = {"notes.txt": ["title", "text"]}
    for spec in TABLES:
        header = to_csv_line(spec, list(spec.types))
        lines = [
            maybe_corrupt(to_csv_line(spec, row), spec.separator)
            for row in add_duplicates(tables[spec.name])
        ]
        files[spec.file_name] = [header, *lines, header]
    return {**tables, "export_lines": export_lines(files)}
