"""Loan-level features and row counts from per-account aggregates, without the wide join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lendlake.functions import codes
from lendlake.functions.money import sum_money
from lendlake.operators.joins import salted_lookup, union_all
from lendlake.plans.accounts import account_trans_rollup
from lendlake.plans.features import LABEL, LOAN_TERMS, get_amount_match_candidates
from lendlake.sources.bank import Bank, Source, open_bank


def count_feature_rows_per_loan(bank: Bank) -> DataFrame:
    """Compute feature table rows per loan by multiplying counts instead of running the wide join.

    Returns one row per loan `account_id` and `status`, with `loans`, `rows_per_loan`, and
    `matched`: whether the account has an amount-matched transaction.
    """
    client_counts = bank.client.groupBy("client_id").agg(count("*").alias("clients"))
    card_counts = bank.card.groupBy("disp_id").agg(count("*").alias("cards"))
    relationships = salted_lookup(
        bank.relationship, client_counts, "client_id", "disp_id"
    )
    accounts = bank.account.join(
        bank.district.select("district_id"), "district_id", "left"
    )
    fan_out_factors = union_all(
        [
            accounts.selectExpr("account_id", "1L AS profiles"),
            bank.order.selectExpr("account_id", "1L AS orders"),
            relationships.join(card_counts, "disp_id", "left").selectExpr(
                "account_id", "nvl(clients, 1) * nvl(cards, 1) AS users"
            ),
            get_amount_match_candidates(bank.trans).selectExpr(
                "account_id", "1L AS matches"
            ),
        ]
    )
    counts_per_account = (
        fan_out_factors.groupBy("account_id")
        .agg(*(F.sum(name).alias(name) for name in fan_out_factors.columns[1:]))
        .filter("profiles > 0")
    )
    return (
        bank.loan.groupBy("account_id", "status")
        .agg(count("*").alias("loans"))
        .join(counts_per_account, "account_id", "left")
        .selectExpr(
            "account_id",
            "status",
            "loans",
            "nvl(profiles, 1) * nvl(orders, 1) * nvl(users, 1) * nvl(matches, 1) AS rows_per_loan",
            "matches IS NOT NULL AS matched",
        )
    )


def loan_level_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return exactly one labelled row per loan, so high-volume accounts are not overrepresented.

    Orders, users and cards are counted per account instead of joined; re-sent duplicates count once.
    """
    bank = open_bank(spark, source)
    order_stats = (
        bank.order.select("order_id", "account_id", "amount")
        .distinct()
        .groupBy("account_id")
        .agg(
            count("*").alias("order_count"),
            sum_money(col("amount")).alias("order_total"),
        )
    )
    card_counts = bank.card.groupBy("disp_id").agg(
        count_distinct("card_id").alias("cards")
    )
    user_stats = (
        bank.relationship.join(card_counts, "disp_id", "left")
        .groupBy("account_id")
        .agg(count("*").alias("user_count"), F.sum("cards").alias("card_count"))
    )
    profile_columns = [
        "district_name",
        "region",
        "num_trans",
        "total_actual_amount",
        "min_balance",
    ]
    aggregate_columns = ["order_count", "order_total", "user_count", "card_count"]
    feature_columns = [*profile_columns, "account_type", *aggregate_columns]
    accounts = (
        bank.account.join(bank.district, "district_id", "left")
        .join(account_trans_rollup(spark, bank), "account_id", "left")
        .join(order_stats, "account_id", "left")
        .join(user_stats, "account_id", "left")
        .select("account_id", *feature_columns)
    )
    loans = bank.loan.withColumn(LABEL, codes.default_label(col("status"))).selectExpr(
        "loan_id",
        "account_id",
        *(f"{name} AS loan_{name}" for name in LOAN_TERMS),
        LABEL,
    )
    joined = salted_lookup(loans, accounts, "account_id", "loan_id")
    return joined.select(*loans.columns, *feature_columns).fillna(0, aggregate_columns)
