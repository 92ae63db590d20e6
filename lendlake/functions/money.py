"""Exact monetary sums that are independent of partitioning, batching and row order.

Summing doubles loses cent precision once the running total is large, even temporarily, such as
when an account number is entered as an amount and then reversed. Casting every amount to decimal
doubles the aggregation time. Instead, each amount is split into components that primitive types
can sum exactly, and only the component sums are cast to decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

# SQL type for unrounded totals, which can be stored and re-aggregated.
MONEY_TOTAL = "decimal(38, 6)"

# Block sums are exact for totals up to 10**20, and remainder sums for up to 10**13 rows.
_BLOCK = 2**14
_CENT = Decimal("0.01")


def money_total(amount: Column) -> Column:
    """Return the unrounded sum of the non-null amounts, or null if there are none."""
    blocks = rint(amount / _BLOCK)
    remainder_cents = (amount - blocks * _BLOCK) * 100
    cents = rint(remainder_cents)
    has_two_decimals = rint(amount * 100) / 100 == amount
    cent_fraction = when(has_two_decimals, 0.0).otherwise(remainder_cents - cents)

    total_cents = F.sum(cents.cast("bigint")) + F.sum(cent_fraction).cast(
        "decimal(18, 4)"
    )
    return (F.sum(blocks).cast("decimal(24, 0)") * _BLOCK + total_cents * _CENT).cast(
        MONEY_TOTAL
    )


def to_money(total: Column | str) -> Column:
    """Round a total to two decimal places and cast it to double."""
    return F.round(total, 2).cast("double")


def sum_money(amount: Column) -> Column:
    """Sum the non-null amounts and round to two decimal places. Return null if there are none."""
    return to_money(money_total(amount))
