"""Monthly account statements, with balances reconciled against transaction amounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    day,
    desc,
    expr,
    isnotnull,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    rank,
    row_number,
    substring,
    trunc,
    when,
    zeroifnull,
)

from lendlake.functions import codes
from lendlake.functions.money import MONEY_TOTAL, money_total, to_money
from lendlake.functions.packed_dates import packed_to_date
from lendlake.operators.joins import union_all
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.scratch import materialize

# An account is skewed if its row count exceeds the number of days that packed dates can represent.
BUSY_ROWS = 36_524

# Caps the broadcast size without affecting results. Any account beyond the cap takes the regular
# path and holds less than 1/100,000 of all rows.
MAX_BUSY_ACCOUNTS = 100_000

_TURNOVER_COLUMNS = ("trans_count", "credit_total", "debit_total")


def _select_bookings(trans: DataFrame) -> DataFrame:
    """Select the columns needed for statements, dropping transactions without a valid date."""
    return trans.select(
        "account_id",
        packed_to_date(col("date")).alias("day"),
        "trans_id",
        "amount",
        # Adding zero normalizes a balance of -0.0 to 0.0.
        (col("balance") + 0.0).alias("balance"),
        codes.is_credit("type").alias("credit"),
    ).filter(isnotnull("day"))


def _find_skewed_accounts(accounts: DataFrame) -> DataFrame:
    """Return the IDs of accounts with too many transactions to process in a single task."""
    return (
        accounts.filter(col("size") > BUSY_ROWS)
        .orderBy(desc("size"), "account_id")
        .limit(MAX_BUSY_ACCOUNTS)
        .select("account_id")
    )


def _turnover_aggregates() -> list[Column]:
    """Return the count, credit total and debit total aggregates for deduplicated bookings."""
    is_credit = col("credit")
    amount = col("amount")
    return [
        count("*").alias("trans_count"),
        money_total(when(is_credit, amount)).alias("credit_total"),
        money_total(when(~is_credit, amount)).alias("debit_total"),
    ]


def _latest_first() -> list[Column]:
    return [desc("day"), desc("trans_id")]


def _deduplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings using the shuffle and sort that `_aggregate_monthly` already needs."""
    window = Window.partitionBy("account_id").orderBy(
        *_latest_first(), "amount", "balance", "credit"
    )
    is_first_copy = row_number().over(window) == rank().over(window)
    return (
        bookings.withColumn("first_copy", is_first_copy)
        .filter("first_copy")
        .drop("first_copy")
    )


def _aggregate_daily(bookings: DataFrame) -> DataFrame:
    """Compute turnover, last transaction ID and last non-null balance per account and day."""
    return (
        bookings.distinct()
        .groupBy("account_id", "day")
        .agg(
            *_turnover_aggregates(),
            F.max("trans_id").alias("trans_id"),
            max_by("balance", when(isnotnull("balance"), col("trans_id"))).alias(
                "balance"
            ),
        )
    )


def _aggregate_monthly(
    entries: DataFrame, turnover_aggs: Sequence[Column]
) -> DataFrame:
    """Compute monthly turnover, last balance, and the day-weighted balance sum with its day count.

    `entries` holds individual bookings or daily aggregates. Only end-of-day balances contribute,
    each weighted by the number of days it was in effect that month.
    """
    balance_date = when(isnotnull("balance"), col("day"))
    desc_window = Window.partitionBy("account_id").orderBy(*_latest_first())
    next_date = F.min(balance_date).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    days_held = datediff(least(next_date, last_day("day") + 1), balance_date)
    is_end_of_day = col("held") > 0
    return (
        entries.withColumn("held", days_held)
        .groupBy("account_id", trunc("day", "month").alias("active_month"))
        .agg(
            *turnover_aggs,
            max_by("balance", when(is_end_of_day, col("day"))).alias("last_balance"),
            F.sum("held").alias("own_days"),
            F.sum(when(is_end_of_day, col("held") * col("balance"))).alias("own_sum"),
        )
    )


def _fill_inactive_months(
    active_months: DataFrame, latest_month: date | None
) -> DataFrame:
    """Add each active month's carried-forward balance and a row per inactive month after it."""
    window = Window.partitionBy("account_id").orderBy("active_month")
    prior_months = window.rowsBetween(Window.unboundedPreceding, -1)
    end_month = coalesce(
        add_months(lead("active_month").over(window), -1), lit(latest_month)
    )
    return active_months.withColumns(
        {
            "carried": last("last_balance", ignorenulls=True).over(prior_months),
            "until": end_month,
        }
    ).withColumn(
        "month", expr("explode(sequence(active_month, until, INTERVAL 1 MONTH))")
    )


def monthly_account_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Build monthly statements for each account, from its first month to the latest in the data.

    Each transaction is counted once, on its value date. A day's closing balance is its last
    non-null balance, forward-filled across inactive days and months. `average_balance` is the mean
    over days with a known balance, and `unexplained` is the change in balance that credits and
    debits do not account for.

    Transactions of regular accounts are shuffled once. Those of any skewed accounts are read
    separately and pre-aggregated by day across many tasks, so even the largest account has at most
    one row per day to sort. Inactive months are filled in without a join.
    """
    trans = open_bank(spark, source).trans.filter("account_id IS NOT NULL")
    accounts = materialize(
        trans.groupBy("account_id").agg(
            count("*").alias("size"),
            F.max(packed_to_date(col("date"))).alias("last_day"),
        )
    )
    [latest_month] = accounts.agg(trunc(F.max("last_day"), "month")).first()

    bookings = _select_bookings(trans)
    skewed_ids = broadcast(_find_skewed_accounts(accounts))
    regular_bookings = _deduplicate_bookings(
        bookings.join(skewed_ids, "account_id", "left_anti")
    )
    skewed_daily = _aggregate_daily(
        bookings.join(skewed_ids, "account_id", "left_semi")
    )
    monthly_dfs = (
        _aggregate_monthly(regular_bookings, _turnover_aggregates()),
        _aggregate_monthly(
            skewed_daily, [F.sum(name).alias(name) for name in _TURNOVER_COLUMNS]
        ),
    )
    account_months = union_all(
        _fill_inactive_months(df, latest_month) for df in monthly_dfs
    )

    is_active = col("month") == col("active_month")

    def zero_if_inactive(name: str) -> Column:
        return zeroifnull(when(is_active, col(name)))

    closing = coalesce("last_balance", "carried")
    opening = when(is_active, col("carried")).otherwise(closing)
    opening_days = when(opening.isNull(), 0).otherwise(
        day(last_day("month")) - zero_if_inactive("own_days")
    )
    average = (zeroifnull(opening) * opening_days + zero_if_inactive("own_sum")) / (
        opening_days + zero_if_inactive("own_days")
    )
    change = closing.cast(MONEY_TOTAL) - opening.cast(MONEY_TOTAL)
    return account_months.select(
        "account_id",
        substring(col("month").cast("string"), 1, 7).alias("month"),
        zero_if_inactive("trans_count").alias("trans_count"),
        to_money(zero_if_inactive("credit_total")).alias("credit_total"),
        to_money(zero_if_inactive("debit_total")).alias("debit_total"),
        opening.alias("opening_balance"),
        closing.alias("closing_balance"),
        when(zero_if_inactive("own_days") > 0, average)
        .otherwise(opening)
        .alias("average_balance"),
        to_money(
            change - zero_if_inactive("credit_total") + zero_if_inactive("debit_total")
        ).alias("unexplained"),
    )
