"""Parse packed YYMMDD integer dates and derive age and gender from birth numbers.

A birth number is a packed date with 50 added to the month for women. Digits are extracted
arithmetically, so leading zeros are not required: 50101 is 1905-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    dayofmonth,
    last_day,
    lit,
    lpad,
    make_date,
    substring,
    when,
)

CENTURY = 1900
WOMEN_MONTH_OFFSET = 50

# Age group labels keyed by exclusive upper bound, followed by the fallback label.
AGE_GROUPS = {50: "Age 30-50", 70: "Age 50-70", 90: "Age 70-90"}
OLDEST_AGE_GROUP = "Age 90 and above"


def _digit_pair(packed: Column, place_value: int) -> Column:
    """Extract the two digits at `place_value`, or null if the number is outside 0 to 999999."""
    return when(packed.between(0, 999_999), (packed / place_value).cast("int") % 100)


def packed_year(packed: Column, century: int = CENTURY) -> Column:
    return _digit_pair(packed, 10_000) + century


def packed_month(packed: Column) -> Column:
    """Extract the raw month digits (0 to 99)."""
    return _digit_pair(packed, 100)


def packed_to_date(packed: Column, century: int = CENTURY) -> Column:
    """Convert a YYMMDD integer to a date, or null if it is invalid."""
    year = packed_year(packed, century)
    month = packed_month(packed)
    day = _digit_pair(packed, 1)
    month_start = when(month.between(1, 12), make_date(year, month, lit(1)))
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )


def packed_year_month(packed: Column, century: int = CENTURY) -> Column:
    """Format a packed date as 'YYYY-MM', ignoring the day. Return null if the month is invalid."""
    month = packed_month(packed)
    year_month = concat_ws("-", packed_year(packed, century), lpad(month, 2, "0"))
    return when(month.between(1, 12), year_month)


def leading_digits(text: Column, count: int) -> Column:
    """Parse the first `count` characters as an integer, or null unless all are ASCII digits."""
    return when(
        text.rlike(rf"\A[0-9]{{{count}}}"), substring(text, 1, count).cast("int")
    )


def issue_year(issued: Column, century: int = CENTURY) -> Column:
    """Extract the year from a card's issue timestamp, a string starting with YYMMDD."""
    return leading_digits(issued, 2) + century


def _is_woman(birth_number: Column) -> Column:
    return packed_month(birth_number) > WOMEN_MONTH_OFFSET


def normalise_birth_number(birth_number: Column) -> Column:
    """Convert a birth number to a packed date by removing the month offset for women."""
    without_offset = when(
        _is_woman(birth_number), birth_number - WOMEN_MONTH_OFFSET * 100
    )
    return without_offset.otherwise(birth_number)


def birth_gender(birth_number: Column) -> Column:
    """Return 'WOMEN' or 'MAN', defaulting to 'MAN' for an unknown birth number."""
    return when(_is_woman(birth_number), "WOMEN").otherwise("MAN")


def age_in_years(
    birth_number: Column, current_year: int, century: int = CENTURY
) -> Column:
    """Return the age reached during `current_year`, ignoring month and day."""
    return current_year - packed_year(birth_number, century)


def age_group(age: Column) -> Column:
    """Bucket ages into groups. Ages under 30 fall in the first group and nulls in the last."""
    groups = [
        when(age < upper_bound, label) for upper_bound, label in AGE_GROUPS.items()
    ]
    return coalesce(*groups, lit(OLDEST_AGE_GROUP))
