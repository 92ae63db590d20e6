"""Persisted account summaries, updated incrementally from transaction batches (deliveries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendlake.plans.accounts import (
    PARTIAL_SUMMARY_SCHEMA,
    finish_summaries,
    merge_summaries,
    compute_partial_summaries,
)
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.upsert_table import UpsertTable
from lendlake.sources.workspace import Workspace


def _merge(summaries: DataFrame) -> DataFrame:
    return merge_summaries(
        summaries,
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )


class IncrementalAccountSummaries:
    """Maintains the result of `account_trans_rollup` incrementally across batches.

    A merge reads only the new batch and the stored summaries, never historical transactions.
    Batches may arrive out of order. Merges are idempotent and atomic.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._table = UpsertTable(
            workspace.spark,
            workspace.path("live", "delivered_account_summaries"),
            f"{PARTIAL_SUMMARY_SCHEMA}, first_delivery int, last_delivery int",
            _merge,
        )

    def merge(self, trans: DataFrame, delivery: int) -> bool:
        """Aggregate and upsert the batch with ID `delivery`. Return False if already applied."""
        batch_id = lit(delivery).cast("int")
        summaries = compute_partial_summaries(trans).withColumns(
            {"first_delivery": batch_id, "last_delivery": batch_id}
        )
        return self._table.upsert(summaries, delivery)

    def read(self) -> DataFrame:
        """Return each account's summary with the lowest and highest batch ID it appeared in."""
        return finish_summaries(self._table.read(), "first_delivery", "last_delivery")


def merge_delivery(
    spark: SparkSession, source: Source, output_dir: str, delivery: int
) -> DataFrame:
    """Merge transactions from `source` into the stored account summaries and return the result."""
    summaries = IncrementalAccountSummaries(Workspace(spark, output_dir))
    summaries.merge(open_bank(spark, source).trans, delivery)
    return summaries.read()
