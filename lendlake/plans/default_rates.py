"""Loan default rates by district, vintage, borrower and category, and account activity by region.

Default rates include only loans with a known status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, zeroifnull

from lendlake.functions import codes
from lendlake.functions.money import money_total, sum_money, to_money
from lendlake.functions.packed_dates import (
    age_group,
    age_in_years,
    birth_gender,
    packed_year,
)
from lendlake.plans.accounts import account_trans_rollup
from lendlake.plans.features import LABEL, loan_feature_table
from lendlake.plans.model_frame import get_feature_roles
from lendlake.plans.reports import DEFAULT_YEAR
from lendlake.sources.bank import Bank, Source, open_bank


def _labelled_loans(bank: Bank) -> DataFrame:
    labelled_df = bank.loan.withColumn(LABEL, codes.default_label(col("status")))
    return labelled_df.filter(
        col("status").isin(*codes.GOOD_STATUSES, *codes.DEFAULT_STATUSES)
    )


def _aggregate_loans_by_account(bank: Bank) -> DataFrame:
    """Pre-aggregate loans by account to avoid skew in downstream joins."""
    return (
        _labelled_loans(bank)
        .groupBy("account_id")
        .agg(
            count("*").alias("loan_count"),
            F.sum(LABEL).alias("default_count"),
            money_total(col("amount") * col(LABEL)).alias("defaulted_total"),
        )
    )


def _with_default_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "default_rate", try_divide("default_count", "loan_count")
    )


def default_rate_by_district(spark: SparkSession, source: Source) -> DataFrame:
    """Return each district's default rate, defaulted amount, average salary and unemployment."""
    bank = open_bank(spark, source)
    sum_cols = ["loan_count", "default_count", "defaulted_total"]
    totals_df = (
        _aggregate_loans_by_account(bank)
        .join(bank.account, "account_id")
        .groupBy("district_id")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    districts_df = bank.district.select(
        "district_id", "district_name", "region", "avg_salary", "unemployment_rate_96"
    )
    return (
        _with_default_rate(
            districts_df.join(totals_df, "district_id", "left").fillna(0, sum_cols)
        )
        .withColumn("defaulted_amount", to_money("defaulted_total"))
        .drop("defaulted_total")
    )


def default_rate_by_vintage(spark: SparkSession, source: Source) -> DataFrame:
    """Return default rates and loan amounts by origination year and term.

    Active loans can still default, so `running_count` indicates how much a rate may yet change.
    """
    amount = col("amount")
    vintages_df = (
        _labelled_loans(open_bank(spark, source))
        .groupBy(packed_year(col("date")).alias("year"), "duration")
        .agg(
            count("*").alias("loan_count"),
            count_if(col("status").isin(*codes.RUNNING_STATUSES)).alias(
                "running_count"
            ),
            F.sum(LABEL).alias("default_count"),
            zeroifnull(sum_money(amount)).alias("lent_amount"),
            zeroifnull(sum_money(amount * col(LABEL))).alias("defaulted_amount"),
        )
    )
    return _with_default_rate(vintages_df)


def default_rate_by_borrower(
    spark: SparkSession, source: Source, current_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return default rates by the account owner's gender, age group and cardholder status.

    A loan is counted once in each group that contains at least one of its owners.
    """
    bank = open_bank(spark, source)
    birth_number = col("birth_number")
    clients_df = bank.client.select(
        "client_id",
        birth_gender(birth_number).alias("gender"),
        age_group(age_in_years(birth_number, current_year)).alias("age_group"),
    ).distinct()
    cards_df = (
        bank.card.filter("type IS NOT NULL")
        .selectExpr("disp_id", "true AS has_card")
        .distinct()
    )
    group_cols = ["gender", "age_group", "card_type"]
    account_segments_df = (
        bank.relationship.filter(codes.is_owner("type"))
        .join(cards_df, "disp_id", "left")
        .join(clients_df, "client_id")
        .withColumn("card_type", codes.card_status(col("has_card")))
        .select("account_id", *group_cols)
        .distinct()
    )
    return _with_default_rate(
        account_segments_df.join(_aggregate_loans_by_account(bank), "account_id")
        .groupBy(group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("loan_count", "default_count")))
    )


def default_rate_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's default rate across distinct loans, and lift over the overall rate."""
    bank = open_bank(spark, source)
    loans_df = _labelled_loans(bank)
    df = loan_feature_table(spark, bank.replacing(loan=loans_df))
    category_counts_df = (
        df.withColumn(LABEL, codes.default_label(col("loan_status")))
        .unpivot(
            ["loan_id", LABEL], list(get_feature_roles(df).text), "column_name", "value"
        )
        .groupBy("column_name", "value", "loan_id")
        .agg(count("*").alias("row_count"), F.max(LABEL).alias(LABEL))
        .groupBy("column_name", "value")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("loan_count"),
            F.sum(LABEL).alias("default_count"),
        )
    )
    overall_rate = loans_df.agg(avg(LABEL)).scalar()
    return _with_default_rate(category_counts_df).withColumn(
        "lift", try_divide("default_rate", overall_rate)
    )


def region_account_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate accounts, borrowers, overdrafts and transactions by region and account type."""
    bank = open_bank(spark, source)
    loan_counts_df = bank.loan.groupBy("account_id").agg(count("*").alias("loans"))
    return (
        bank.account.join(bank.district, "district_id", "left")
        .join(account_trans_rollup(spark, bank), "account_id", "left")
        .join(loan_counts_df, "account_id", "left")
        .groupBy("region", "account_type")
        .agg(
            count("*").alias("account_count"),
            count("loans").alias("borrowing_accounts"),
            count_if(col("min_balance") < 0).alias("overdrawn_accounts"),
            zeroifnull(F.sum("num_trans")).alias("num_trans"),
            sum_money(col("total_actual_amount")).alias("total_actual_amount"),
        )
    )
