"""Point-in-time account features as of the date each loan was granted.

The feature table aggregates all of an account's transactions, including those after a default.
That suits monitoring active loans, but would leak future data into an application scoring model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, lit

from lendlake.functions.codes import default_label
from lendlake.functions.packed_dates import packed_to_date
from lendlake.operators.joins import union_all
from lendlake.plans.accounts import (
    SUMMARY_COLUMNS,
    finish_summaries,
    summary_merge_aggregates,
    compute_partial_summaries,
)
from lendlake.plans.features import LABEL, LOAN_TERMS
from lendlake.sources.bank import Source, open_bank


def _summarize_prior_transactions(
    trans: DataFrame, as_of_dates: DataFrame
) -> DataFrame:
    """Summarize the earlier transactions for each distinct `account_id` and `date` in `as_of_dates`.

    Transactions are aggregated by day, then accumulated over a per-account window with at most two
    rows per day, regardless of transaction volume. Joining them to the dates would cause fan-out.
    """
    daily_summaries = compute_partial_summaries(trans, "date").join(
        as_of_dates, "account_id", "left_semi"
    )
    account_window = Window.partitionBy("account_id").orderBy("date")
    prior_days_window = account_window.rangeBetween(Window.unboundedPreceding, -1)
    running_totals = (
        union_all([daily_summaries, as_of_dates.withColumn("wanted", lit(True))])
        .withColumns(
            {
                name: agg.over(prior_days_window)
                for name, agg in summary_merge_aggregates().items()
            }
        )
        .filter("wanted AND num_trans > 0")
    )
    return finish_summaries(running_totals, "date")


def loan_history_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan with its label and a summary of account transactions before the loan date.

    The summary is the same as in `account_trans_rollup`, and null if there are no earlier
    transactions. Loans with a missing or invalid date get no summary, and transactions with one
    are ignored.
    """
    bank = open_bank(spark, source)
    has_valid_date = isnotnull(packed_to_date(col("date")))
    as_of_dates = (
        bank.loan.filter(has_valid_date).select("account_id", "date").distinct()
    )
    summaries = _summarize_prior_transactions(
        bank.trans.filter(has_valid_date), as_of_dates
    )
    return bank.loan.join(summaries, ["account_id", "date"], "left").select(
        "loan_id",
        "account_id",
        *(col(name).alias(f"loan_{name}") for name in ("date", *LOAN_TERMS)),
        default_label(col("status")).alias(LABEL),
        *SUMMARY_COLUMNS,
    )
