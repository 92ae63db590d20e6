"""Incremental card issuance report over a stream of new cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.plans.reports import card_issuance_trend
from lendlake.sources.bank import Bank
from lendlake.sources.workspace import Workspace
from lendlake.streaming.live_table import LIVE, LiveTable


def _sum_card_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("district_name", "year", "type")
    return grouped.agg(F.sum("card_count").alias("card_count"))


def issuance_trend(cards: DataFrame, bank: Bank, workspace: Workspace) -> LiveTable:
    """Build a live table of `card_issuance_trend` over all cards received so far.

    Each micro-batch is joined to the bank's static tables, aggregated and added to the stored
    counts, so a late-arriving card still counts toward its year of issue.
    """
    return LiveTable(
        cards,
        workspace.path(LIVE, "card_issuance_trend"),
        "district_name string, year int, type string, card_count bigint",
        lambda batch, _: card_issuance_trend(
            batch.sparkSession, bank.replacing(card=batch)
        ),
        _sum_card_counts,
    )
