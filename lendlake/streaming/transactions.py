"""Live tables built from the transaction stream. Late-arriving rows are never dropped."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when, zeroifnull

from lendlake.functions import codes
from lendlake.functions.money import MONEY_TOTAL, money_total, to_money
from lendlake.functions.packed_dates import packed_year_month
from lendlake.operators.joins import filter_by_batch_keys
from lendlake.plans.accounts import (
    PARTIAL_SUMMARY_SCHEMA,
    finish_summaries,
    merge_summaries,
    compute_partial_summaries,
)
from lendlake.plans.loading import QUARANTINE
from lendlake.sources.bank import Bank
from lendlake.sources.export import parse_valid_rows, find_rejected_lines
from lendlake.sources.schemas import TRANS
from lendlake.sources.scratch import materialize
from lendlake.sources.workspace import Workspace
from lendlake.streaming.live_table import LIVE, LiveTable

# Deduplication state outgrows executor memory, so store it on disk with RocksDB.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def current_transactions(lines: DataFrame, workspace: Workspace) -> LiveTable:
    """Build a live table of the latest record per transaction from a stream of export lines.

    The latest record is the one with the highest `line_id`, and `times_seen` counts the
    transaction's valid lines. Rejected lines are written to a per-batch quarantine directory.
    """
    value_columns = [name for name in TRANS.types if name != TRANS.key]

    def parse_and_quarantine(batch: DataFrame, batch_id: int) -> DataFrame:
        quarantine_table = f"trans_stream/batch={batch_id}"
        workspace.write_table(
            quarantine_table, find_rejected_lines(batch, TRANS), QUARANTINE
        )
        return parse_valid_rows(batch, TRANS, "line_id").selectExpr(
            "*", "1L AS times_seen"
        )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(TRANS.key)
            .agg(
                max_by(struct(*value_columns, "line_id"), "line_id").alias("latest"),
                F.sum("times_seen").alias("times_seen"),
            )
            .select(TRANS.key, "latest.*", "times_seen")
        )

    return LiveTable(
        lines.filter(col("file_name") == TRANS.file_name),
        workspace.path(LIVE, "trans"),
        f"{TRANS.schema}, line_id bigint, times_seen bigint",
        parse_and_quarantine,
        get_latest_records,
    )


def account_summaries(trans: DataFrame, workspace: Workspace) -> LiveTable:
    """Build a live table of `account_trans_rollup` over all transactions received so far."""
    return LiveTable(
        trans.drop("trans_id", "date", "memo"),
        workspace.path(LIVE, "account_summaries"),
        PARTIAL_SUMMARY_SCHEMA,
        lambda batch, _: compute_partial_summaries(batch),
        merge_summaries,
        finish_summaries,
    )


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` within each Arrow record batch, without a shuffle.

    On a stream, `dropDuplicates` shuffles all duplicates of a row to the same task. Running this
    first reduces the skew caused by heavily duplicated keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def monthly_cash_flow(trans: DataFrame, bank: Bank, workspace: Workspace) -> LiveTable:
    """Build a live table of credit and debit totals by month and account region.

    Transactions are deduplicated by ID. Duplicates can arrive at any time, so there is no
    watermark and every ID stays in state. A late row updates the month of its transaction date.
    """
    conditions = {"credit_total": col("credit"), "debit_total": ~col("credit")}
    metrics = ("trans_count", *conditions)

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "region").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def aggregate_batch(batch: DataFrame, _: int) -> DataFrame:
        """Pre-aggregate by account and month to limit join skew, then look up the region."""
        sums = [
            money_total(when(cond, col("amount"))).alias(name)
            for name, cond in conditions.items()
        ]
        by_account = batch.groupBy(
            "account_id", packed_year_month(col("date")).alias("month")
        )
        cash_flows = materialize(by_account.agg(count("*").alias("trans_count"), *sums))
        accounts = filter_by_batch_keys(bank.account, cash_flows, "account_id")
        regions = accounts.join(bank.district, "district_id").select(
            "account_id", "region"
        )
        return cash_flows.join(regions, "account_id", "left").drop("account_id")

    def finalize_totals(df: DataFrame) -> DataFrame:
        return df.withColumns({name: to_money(zeroifnull(name)) for name in conditions})

    is_credit = codes.is_credit("type").alias("credit")
    transactions = trans.select("trans_id", "account_id", "date", "amount", is_credit)
    return LiveTable(
        deduplicate_locally(transactions, "trans_id").dropDuplicates(["trans_id"]),
        workspace.path(LIVE, "monthly_cash_flow"),
        "month string, region string, trans_count bigint, "
        f"credit_total {MONEY_TOTAL}, debit_total {MONEY_TOTAL}",
        aggregate_batch,
        merge_totals,
        finalize_totals,
        _ROCKSDB_STATE_STORE_SETTINGS,
    )
