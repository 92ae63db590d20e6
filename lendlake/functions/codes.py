"""Lookup tables and decoding expressions for the bank's categorical codes.

Matching is case-insensitive on the full value, but whitespace and accents are significant. Loan
status is the exception: it must be the exact uppercase letter.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    equal_null,
    get,
    isnull,
    lit,
    raise_error,
    translate,
    try_element_at,
    when,
)

from lendlake.functions.arrays import array_literal, map_literal
from lendlake.functions.delimited import is_full_match

# How often an account's statements are sent.
STATEMENT_FREQUENCIES = {
    "POPLATEK MESICNE": "monthly issuance",
    "POPLATEK TYDNE": "weekly issuance",
    "POPLATEK PO OBRATU": "issuance after transaction",
}

# Payment purposes of standing orders.
ORDER_PURPOSES = {
    "POJISTNE": "insurance payment",
    "SIPO": "household payment",
    "LEASING": "leasing",
    "UVER": "loan payment",
}
OTHER_PURPOSE = "others"

# Transaction types. VYBER is a legacy code for a cash withdrawal.
CREDIT, WITHDRAWAL, CASH_WITHDRAWAL = TRANSACTION_TYPES = ("PRIJEM", "VYDAJ", "VYBER")

# Count feature names by transaction type and operation. Interest credits have a null operation.
TYPE_FEATURES = {CREDIT: "type_credit", WITHDRAWAL: "type_withdrawal"}
OPERATION_FEATURES = {
    "VYBER KARTOU": "operation_cc_withdrawal",
    "VKLAD": "operation_credit_in_cash",
    "PREVOD Z UCTU": "operation_col_other_bank",
    "VYBER": "operation_withdrawal_cash",
    "PREVOD NA UCET": "operation_remittance_other_bank",
    None: "operation_interest_credit",
}

# Loan statuses: A repaid, B finished but unpaid, C active in good standing, D active in arrears.
GOOD_STATUSES = ("A", "C")
DEFAULT_STATUSES = ("B", "D")
FINISHED_STATUSES = ("A", "B")
RUNNING_STATUSES = ("C", "D")

# Access rights a client can have on an account.
OWNER, FURTHER_USER = ACCOUNT_RIGHTS = ("OWNER", "DISPONENT")

# Whether an account user holds a card.
CARD_ISSUED = "card issued"
NO_CARD_ISSUED = "no card issued"

# Placeholder for missing values in the district statistics.
MISSING_STATISTIC_TOKEN = "?"

_DECIMAL_TEXT = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def code_index(value: Column | str, known_codes: Collection[str | None]) -> Column:
    """Return the value's 0-based index in `known_codes`, or null if absent. None matches null.

    Nearly all values match exactly, so uppercasing is only a fallback. Codes are ASCII, so this
    avoids `upper`, whose Unicode tables take seconds to load on each executor.
    """
    code_to_index = {code: i for i, code in enumerate(known_codes)}
    null_index = when(isnull(value), code_to_index.pop(None, None))
    lookup = map_literal(code_to_index, "int")
    uppercased = translate(value, ascii_lowercase, ascii_uppercase)
    return coalesce(
        null_index, try_element_at(lookup, value), try_element_at(lookup, uppercased)
    )


def code_flags(
    value: Column | str, known_codes: Collection[str | None]
) -> dict[str | None, Column]:
    """Map each known code to a non-null boolean column that is true where the value matches."""
    index = code_index(value, known_codes)
    return {code: equal_null(index, lit(i)) for i, code in enumerate(known_codes)}


def is_credit(trans_type: Column | str) -> Column:
    return code_flags(trans_type, TRANSACTION_TYPES)[CREDIT]


def is_owner(right_type: Column | str) -> Column:
    return code_flags(right_type, ACCOUNT_RIGHTS)[OWNER]


def _lookup_description(value: Column | str, descriptions: Mapping[str, str]) -> Column:
    return get(
        array_literal(descriptions.values(), "string"), code_index(value, descriptions)
    )


def statement_frequency(frequency: Column | str) -> Column:
    """Return the description of a statement frequency code, or null if it is unknown."""
    return _lookup_description(frequency, STATEMENT_FREQUENCIES)


def order_purpose(k_symbol: Column | str) -> Column:
    """Return the description of a standing order's purpose, defaulting to `OTHER_PURPOSE`."""
    return coalesce(_lookup_description(k_symbol, ORDER_PURPOSES), lit(OTHER_PURPOSE))


def card_status(has_card: Column) -> Column:
    return when(has_card, CARD_ISSUED).otherwise(NO_CARD_ISSUED)


def default_label(status: Column) -> Column:
    """Return 1 for a loan in default, 0 for a good loan, and null for any other status."""
    return when(status.isin(*GOOD_STATUSES), 0).when(status.isin(*DEFAULT_STATUSES), 1)


def parse_district_statistic(text: Column) -> Column:
    """Parse a district statistic as a double. '?' becomes 0; other non-numeric text raises."""
    return (
        when(text == MISSING_STATISTIC_TOKEN, 0.0)
        .when(text.isNull() | is_full_match(text, _DECIMAL_TEXT), text.cast("double"))
        .otherwise(raise_error(concat(lit("District figure is not a number: "), text)))
    )
