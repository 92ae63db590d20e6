"""Synthetic documents and helpers shared by the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlake.sources.scratch import create_small_dataframe

Document = tuple[int | None, str | None]

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ña é ß".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )
    return " ".join(sentences)


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty and long text, duplicate rows and IDs, and Unicode."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, "word"),
        (5, "  Two  Spaces,\r\nÉCOLE İstanbul ǅ K \x00 nul\x0b\x1c\xa0end ▁ <s> "),
        (6, "日本語のテキスト。句読点、そして😀絵文字"),
        (7, generate_text(7, 30_000)),
        (8, "z" * 3000),
        (9, generate_text(9)),
        (9, generate_text(9)),
        (10, generate_text(10)),
        (10, generate_text(11)),
        (None, generate_text(12)),
        (None, None),
        (-(2**62), generate_text(9)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add string columns whose names may collide with an operator's, and one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*column_names, "odd.name")})


def read_supplied_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_corpus(output_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def to_arrow_table(rows: Sequence[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def run_sql(data_dir: str, query: str, *table_names: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))
