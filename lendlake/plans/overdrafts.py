"""Account overdraft episodes: the detail behind minimum balance, a strong predictor of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, max_by, when

from lendlake.functions.packed_dates import packed_to_date
from lendlake.sources.bank import Source, open_bank


def _get_daily_closing_balances(trans: DataFrame) -> DataFrame:
    """Return the last booked balance for each account and valid date."""
    return (
        trans.filter("account_id IS NOT NULL AND balance IS NOT NULL")
        .groupBy("account_id", "date")
        .agg(max_by("balance", "trans_id").alias("balance"))
        .select("account_id", packed_to_date(col("date")).alias("day"), "balance")
        .filter(isnotnull("day"))
    )


def overdraft_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each period of consecutive days in which an account's closing balance was negative.

    `end_date` is the first day it closed at zero or above again. `end_date` and `days` are null for
    ongoing overdrafts. Late-arriving transactions count on their value date, and re-sent duplicates
    have no effect.

    Transactions are aggregated to one balance per day before sorting, so even the highest-volume
    account has at most one row per day in its window partition.
    """
    trans = open_bank(spark, source).trans
    is_overdrawn = col("balance") < 0
    overdrawn_accounts = trans.filter(is_overdrawn).select("account_id").distinct()
    account_window = Window.partitionBy("account_id").orderBy("day")
    prior_days_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _get_daily_closing_balances(trans)
        .join(overdrawn_accounts, "account_id", "left_semi")
        .withColumn("episode", count_if(~is_overdrawn).over(prior_days_window))
        .groupBy("account_id", "episode")
        .agg(
            F.min("day").alias("start_date"),
            F.min(when(~is_overdrawn, col("day"))).alias("end_date"),
            F.min("balance").alias("lowest_balance"),
        )
        .filter("lowest_balance < 0")
        .withColumn("days", datediff("end_date", "start_date"))
        .drop("episode")
    )
