"""Account features and aggregates built from districts, standing orders and transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from lendlake.functions import codes
from lendlake.functions.money import MONEY_TOTAL, money_total, sum_money, to_money
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.schemas import DISTRICT

CODE_COUNT_COLUMNS = (*codes.TYPE_FEATURES.values(), *codes.OPERATION_FEATURES.values())
SUMMARY_COLUMNS = (
    "num_trans",
    "total_actual_amount",
    "min_balance",
    *CODE_COUNT_COLUMNS,
    "account_type",
)
DISTRICT_COLUMNS = tuple(name for name in DISTRICT.types if name != DISTRICT.key)

# To stay mergeable, partial summaries keep totals unrounded and store a count for the account type.
PARTIAL_SUMMARY_SCHEMA = (
    f"account_id bigint, num_trans bigint, signed_total {MONEY_TOTAL}, min_balance double, "
    + "".join(f"{name} bigint, " for name in CODE_COUNT_COLUMNS)
    + "partner_trans bigint"
)

_NUMERIC_STRING_COLUMNS = ("unemployment_rate_95", "no_crimes_95")


def _with_signed_amount_and_flags(trans: DataFrame) -> DataFrame:
    """Add the signed `actual_amount` and a boolean flag for each counted type and operation code.

    Credits are positive. All other types, including unknown or null ones, are treated as debits.
    """
    type_flags = codes.code_flags("type", codes.TRANSACTION_TYPES)
    operation_flags = codes.code_flags("operation", codes.OPERATION_FEATURES)
    amount = col("amount")
    return trans.withColumns(
        {
            "actual_amount": when(type_flags[codes.CREDIT], amount).otherwise(-amount),
            **{name: type_flags[code] for code, name in codes.TYPE_FEATURES.items()},
            **{
                name: operation_flags[code]
                for code, name in codes.OPERATION_FEATURES.items()
            },
        }
    )


def trans_signed_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transaction's signed amount and 0/1 indicators for its type and operation."""
    flag_exprs = [f"int({name}) AS {name}" for name in CODE_COUNT_COLUMNS]
    decoded_df = _with_signed_amount_and_flags(open_bank(spark, source).trans)
    return decoded_df.selectExpr("trans_id", "account_id", "actual_amount", *flag_exprs)


def compute_partial_summaries(trans: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate transactions into mergeable partial summaries by account and `group_cols`.

    All metrics are counts, sums or minima, so map-side aggregation runs before the single shuffle.
    Even an account with a third of all transactions causes no skew.
    """
    return (
        _with_signed_amount_and_flags(trans)
        .groupBy("account_id", *group_cols)
        .agg(
            count("*").alias("num_trans"),
            money_total(col("actual_amount")).alias("signed_total"),
            F.min("balance").alias("min_balance"),
            *(F.expr(f"count_if({name}) AS {name}") for name in CODE_COUNT_COLUMNS),
            count("bank").alias("partner_trans"),
        )
    )


def summary_merge_aggregates() -> dict[str, Column]:
    """Map each partial summary metric to the aggregate expression that merges it."""
    return {
        **{name: F.sum(name) for name in ("num_trans", "signed_total")},
        "min_balance": F.min("min_balance"),
        **{name: F.sum(name) for name in (*CODE_COUNT_COLUMNS, "partner_trans")},
    }


def merge_summaries(partials: DataFrame, *further: Column) -> DataFrame:
    """Merge partial summaries into one row per account, adding any aggregates in `further`."""
    agg_exprs = [expr.alias(name) for name, expr in summary_merge_aggregates().items()]
    return partials.groupBy("account_id").agg(*agg_exprs, *further)


def finish_summaries(partials: DataFrame, *further: str) -> DataFrame:
    """Convert fully merged summaries to the output schema."""
    account_type = when(col("partner_trans") > 0, "Partner").otherwise("Single")
    derived_cols = {
        "total_actual_amount": to_money("signed_total"),
        "account_type": account_type,
    }
    return partials.withColumns(derived_cols).select(
        "account_id", *SUMMARY_COLUMNS, *further
    )


def account_trans_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's transaction count, signed total, minimum balance and counts by code.

    The account type is 'Partner' if any transaction references another bank, otherwise 'Single'.
    """
    return finish_summaries(compute_partial_summaries(open_bank(spark, source).trans))


def account_district_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's opening date, statement frequency and branch district statistics.

    A statistic of '?' is parsed as 0. Any other non-numeric string fails the job.
    """
    bank = open_bank(spark, source)
    districts_df = bank.district.withColumns(
        {
            name: codes.parse_district_statistic(col(name))
            for name in _NUMERIC_STRING_COLUMNS
        }
    )
    return bank.account.join(districts_df, "district_id", "left").select(
        "account_id",
        col("date").alias("acc_create_date"),
        codes.statement_frequency("frequency").alias("acc_statement_issue_frequency"),
        *DISTRICT_COLUMNS,
    )


def standing_order_purposes(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, distinct accounts and total amount by purpose and recipient bank."""
    return (
        open_bank(spark, source)
        .order.groupBy(
            codes.order_purpose("k_symbol").alias("order_k_symbol"),
            col("bank_to").alias("order_bank_recipient"),
        )
        .agg(
            count("*").alias("order_count"),
            count_distinct("account_id").alias("account_count"),
            sum_money(col("amount")).alias("total_amount"),
        )
    )
