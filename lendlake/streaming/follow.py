"""Entry point for updating a live table from a landing directory of Parquet files."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources import schemas
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.workspace import Workspace
from lendlake.streaming.cards import issuance_trend
from lendlake.streaming.live_table import read_parquet_stream
from lendlake.streaming.loans import loan_scores
from lendlake.streaming.transactions import (
    account_summaries,
    current_transactions,
    monthly_cash_flow,
)

LiveTableName = Literal[
    "trans",
    "account_summaries",
    "monthly_cash_flow",
    "card_issuance_trend",
    "loan_scores",
]


def update_live_table(
    spark: SparkSession,
    source: Source,
    table: LiveTableName,
    arrivals: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update a live table from the new files in `arrivals` and return its contents.

    `source` provides the static tables. With a trigger `interval` such as '1 minute', the job runs
    until stopped. Otherwise it processes all available files and exits, and the next run resumes
    from the checkpoint.
    """
    bank = open_bank(spark, source)
    workspace = Workspace(spark, output_dir)

    def read_stream(spec: schemas.TableSpec) -> DataFrame:
        return read_parquet_stream(spark, arrivals, spec, files_per_batch)

    match table:
        case "trans":
            live_table = current_transactions(
                read_stream(schemas.EXPORT_LINES), workspace
            )
        case "account_summaries":
            live_table = account_summaries(read_stream(schemas.TRANS), workspace)
        case "monthly_cash_flow":
            live_table = monthly_cash_flow(read_stream(schemas.TRANS), bank, workspace)
        case "card_issuance_trend":
            live_table = issuance_trend(read_stream(schemas.CARD), bank, workspace)
        case "loan_scores":
            live_table = loan_scores(read_stream(schemas.LOAN), bank, workspace)
        case _:
            raise ValueError(f"No such live table: {table}")
    live_table.start(interval).awaitTermination()
    return live_table.read()
