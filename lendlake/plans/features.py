"""The loan feature table: each loan joined with all the data related to its account.

A loan has one row for each combination of its account's standing orders, users with their cards,
and amount-matched transactions. A transaction is amount-matched if its amount equals the account's
id, whichever account it belongs to. This join is part of the table's established definition,
although it mostly finds account numbers entered in the wrong field; `match_amounts` toggles it.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, rint, zeroifnull

from lendlake.functions import codes
from lendlake.operators.fan_out import (
    MAX_ROWS_PER_KEY,
    ROW_NO,
    KeySkewStats,
    join_with_row_numbers,
    spread_numbered_join,
)
from lendlake.operators.joins import (
    hint_join_strategy,
    count_rows_per_key,
    skewed_left_join,
)
from lendlake.plans.accounts import (
    DISTRICT_COLUMNS,
    SUMMARY_COLUMNS,
    account_district_features,
    account_trans_rollup,
)
from lendlake.sources.bank import Bank, Source, open_bank
from lendlake.sources.scratch import materialize, materialize_all

ROW_KEY = ("loan_id", ROW_NO)
LABEL = "defaulter"

FEATURE_TABLE_COLUMNS = (
    *ROW_KEY,
    *("account_id", "acc_create_date", "acc_statement_issue_frequency"),
    *("loan_date", "loan_amount", "loan_duration", "loan_payments", "loan_status"),
    *DISTRICT_COLUMNS,
    *SUMMARY_COLUMNS,
    *("amount", "balance"),
    *("order_bank_recipient", "order_acc_recipient", "order_amount", "order_k_symbol"),
    *("disp_type", "client_birthdate", "card_type"),
)

LOAN_TERMS = ("amount", "duration", "payments")


def get_amount_match_candidates(trans: DataFrame) -> DataFrame:
    """Return transactions whose amount could be an account id, with that id as `account_id`.

    The amount is cast to bigint because casting the id to double would make large ids collide.
    """
    amount = col("amount")
    return trans.filter((amount == rint(amount)) & (amount < 2.0**63)).selectExpr(
        "try_cast(amount AS bigint) AS account_id",
        "trans_id",
        "account_id AS trans_account_id",
        "amount",
        "coalesce(balance, 0d) AS balance",
    )


def find_amount_matches(trans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return rows of `get_amount_match_candidates` whose amount is an `account_id` in `accounts`.

    Matching ids are found first from per-key counts. Few match, and they are broadcast if small
    enough, so unmatched transactions are not shuffled, regardless of how the ids are distributed.
    """
    candidates = get_amount_match_candidates(trans)
    matched_ids = materialize(
        count_rows_per_key(
            {"amounts": (candidates, "account_id"), "ids": (accounts, "account_id")}
        )
        .filter("amounts > 0 AND ids > 0 AND _key IS NOT NULL")
        .selectExpr("_key AS account_id")
    )
    id_count, min_id, max_id = matched_ids.selectExpr(
        "count(*)", "min(account_id)", "max(account_id)"
    ).first()
    return _filter_by_accounts(
        candidates.filter(col("amount").between(min_id, max_id)),
        hint_join_strategy(matched_ids, id_count),
    )


def amount_matched_trans(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions included in a loan's features because their amount is its account id."""
    bank = open_bank(spark, source)
    loans = materialize(
        _filter_by_accounts(bank.loan.select("loan_id", "account_id"), bank.account)
    )
    return loans.join(find_amount_matches(bank.trans, loans), "account_id").select(
        "loan_id", "account_id", "trans_id", "trans_account_id", "amount", "balance"
    )


def _loan_join_keys(loans: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """Return the loan keys to check for skew. Null account ids bypass the join and add no skew."""
    joinable_loans = loans.filter("account_id IS NOT NULL")
    return {"loans": (joinable_loans, "account_id"), "loan_ids": (loans, "loan_id")}


def _record_join_keys(
    bank: Bank, matches: DataFrame
) -> dict[str, tuple[DataFrame, str]]:
    join_keys = {
        "accounts": (bank.account, "account_id"),
        "districts": (bank.district, "district_id"),
        "orders": (bank.order, "account_id"),
        "rights": (bank.relationship, "account_id"),
        "clients": (bank.client, "client_id"),
        "cards": (bank.card, "disp_id"),
        "matches": (matches, "account_id"),
    }
    return {
        name: (df.filter(f"{key} IS NOT NULL"), key)
        for name, (df, key) in join_keys.items()
    }


class _JoinInputs(NamedTuple):
    """DataFrames joined to loans on `account_id`. Id columns come first to order a loan's rows."""

    profiles: DataFrame
    orders: DataFrame
    users: DataFrame
    matches: DataFrame

    def combined(self) -> DataFrame:
        """Left-join the other inputs to `profiles`, giving every row combination per account."""
        return reduce(lambda acc, df: acc.join(df, "account_id", "left"), self)


def _sides(
    bank: Bank, matches: DataFrame, crowding: KeySkewStats, max_rows: int
) -> _JoinInputs:
    spark = matches.sparkSession

    def left_join(left: DataFrame, right: DataFrame, key: str, name: str) -> DataFrame:
        is_skewed = crowding.peaks[name] > max_rows
        return (
            skewed_left_join(left, right, key)
            if is_skewed
            else left.join(right, key, "left")
        )

    profiles = (
        account_district_features(spark, bank)
        .join(account_trans_rollup(spark, bank), "account_id", "left")
        .withColumn("account_found", lit(True))
    )
    orders = bank.order.selectExpr(
        "account_id",
        "order_id",
        "bank_to AS order_bank_recipient",
        "account_to AS order_acc_recipient",
        "amount AS order_amount",
        "k_symbol",
    )
    clients = bank.client.select("client_id", "birth_number")
    cards = bank.card.selectExpr("disp_id", "card_id", "type IS NOT NULL AS has_card")
    relationships = left_join(bank.relationship, clients, "client_id", "clients")
    users = left_join(relationships, cards, "disp_id", "cards").selectExpr(
        "account_id",
        "disp_id",
        "card_id",
        "type AS disp_type",
        "birth_number AS client_birthdate",
        "has_card",
    )
    return _JoinInputs(profiles, orders, users, matches.drop("trans_account_id"))


def _filter_by_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    return rows.join(accounts, "account_id", "left_semi")


def _account_ids(loans: DataFrame) -> DataFrame:
    return loans.select("account_id").distinct()


def _materialize_join_inputs(
    bank: Bank, matches: DataFrame, crowding: KeySkewStats, max_rows: int
) -> _JoinInputs:
    """Drop rows of unknown accounts and materialize each join input separately.

    This lets adaptive query execution split skewed partitions in each input's joins.
    """
    orders, relationships, matches = (
        _filter_by_accounts(df, bank.account)
        for df in (bank.order, bank.relationship, matches)
    )
    join_inputs = _sides(
        bank.replacing(order=orders, relationship=relationships),
        matches,
        crowding,
        max_rows,
    )
    return _JoinInputs(*materialize_all(*join_inputs))


def _join_loans(
    loans: DataFrame, join_inputs: _JoinInputs, crowding: KeySkewStats, max_rows: int
) -> DataFrame:
    loan_columns = [
        f"{name} AS loan_{name}" for name in ("date", *LOAN_TERMS, "status")
    ]
    loans = loans.selectExpr("account_id", "loan_id", *loan_columns)
    keys = ("account_id", "loan_id")
    has_unique_ids = crowding.is_unique("loan_ids")
    if crowding.worst_case <= max_rows:
        constant_columns = (
            join_inputs.profiles.columns
            if crowding.is_unique("accounts", "districts")
            else ()
        )
        joined = join_with_row_numbers(
            loans,
            [join_inputs.combined()],
            *keys,
            unique_groups=has_unique_ids,
            fixed=constant_columns,
        )
    else:
        joined = spread_numbered_join(
            loans, join_inputs, *keys, unique_groups=has_unique_ids, max_rows=max_rows
        )
    return joined.withColumns(
        {
            "account_id": expr("if(account_found, account_id, NULL)"),
            "amount": zeroifnull("amount"),
            "balance": zeroifnull("balance"),
            "order_k_symbol": codes.order_purpose("k_symbol"),
            "card_type": codes.card_status(col("has_card")),
        }
    ).selectExpr(*FEATURE_TABLE_COLUMNS)


def loan_feature_table(
    spark: SparkSession,
    source: Source,
    match_amounts: bool = True,
    max_rows_per_key: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Build the wide table of 44 loan, account, district, order, user and transaction columns.

    `row_no` numbers a loan's rows by order, client-account relationship, card and transaction.
    Every loan has at least one row, and duplicate input rows fan out in the join.

    An initial pass over the key columns computes an upper bound on the output rows per key. If it
    exceeds `max_rows_per_key`, skewed accounts are identified and each is split across many tasks.
    That pass and the join share one materialized copy of the amount-matched transactions.
    """
    bank = open_bank(spark, source)
    matches = find_amount_matches(bank.trans.filter(lit(match_amounts)), bank.loan)
    matches = materialize(matches.drop("trans_account_id"))
    join_keys = _loan_join_keys(bank.loan) | _record_join_keys(bank, matches)
    skew_stats = KeySkewStats.measure("account_id", base="loans", **join_keys)
    if skew_stats.worst_case <= max_rows_per_key:
        loan_accounts = _filter_by_accounts(bank.account, bank.loan)
        build_inputs = _sides
    else:
        loan_accounts = materialize(
            _filter_by_accounts(bank.account, _account_ids(bank.loan))
        )
        build_inputs = _materialize_join_inputs
    join_inputs = build_inputs(
        bank.replacing(account=loan_accounts), matches, skew_stats, max_rows_per_key
    )
    return _join_loans(bank.loan, join_inputs, skew_stats, max_rows_per_key)


class AccountRecords:
    """Join inputs for all accounts, materialized once to build features for many loan batches."""

    def __init__(self, bank: Bank) -> None:
        matches = find_amount_matches(bank.trans, bank.account)
        self._crowding = KeySkewStats.measure(
            "account_id", **_record_join_keys(bank, matches)
        )
        self._sides = _materialize_join_inputs(
            bank, matches, self._crowding, MAX_ROWS_PER_KEY
        )

    def feature_rows(self, loans: DataFrame) -> DataFrame:
        """Return the `loan_feature_table` rows for `loans` without rescanning the transactions.

        The inputs are filtered to the loans' accounts first, so a small batch shuffles little data.
        """
        skew_stats = KeySkewStats.measure(
            "account_id", **_loan_join_keys(loans)
        ).joined_with(self._crowding)
        accounts = _account_ids(loans)
        join_inputs = _JoinInputs(
            *(_filter_by_accounts(df, accounts) for df in self._sides)
        )
        return _join_loans(loans, join_inputs, skew_stats, MAX_ROWS_PER_KEY)
