"""Strict parsing of delimited lines, using regular expressions that run in the JVM.

Spark's CSV reader repairs malformed quoting and trims or widens values it treats as numeric, so a
loader cannot use it to report why a line is invalid. Here a field either has no double quotes or is
fully quoted, with embedded quotes doubled. Backslashes are literal and nothing is trimmed.
All repetition is possessive, so fields of any length match without deep recursion.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    translate,
    when,
)

# Tokens that represent missing values in exported files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Numeric patterns by SQL type. An 18-digit integer always fits in 64 bits.
NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?",
}

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'


def any_field_pattern(separator: str) -> str:
    """Return a regex for one well-formed field, quoted or unquoted."""
    return rf'(?:"{_INSIDE_QUOTES}"|[^"{re.escape(separator)}]*+)'


def number_field_pattern(sql_type: str, *, nullable: bool = True) -> str:
    """Return a regex for an optionally quoted numeric field of the given SQL type."""
    alternatives = "|".join(
        [NUMBER_PATTERNS[sql_type], *(NULL_TOKENS if nullable else ())]
    )
    return f'(?:{alternatives}|"(?:{alternatives})")'


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def has_valid_quoting(line: Column, separator: str) -> Column:
    field_pattern = any_field_pattern(separator)
    return is_full_match(
        line, f"{field_pattern}(?:{re.escape(separator)}{field_pattern})*+"
    )


def has_fields(line: Column, separator: str, patterns: Sequence[str]) -> Column:
    """Check that the line has exactly one matching field per pattern, in order."""
    return is_full_match(line, re.escape(separator).join(patterns))


def split_fields(line: Column, separator: str, num_fields: int) -> Column:
    """Split a line into fields, assuming valid quoting and exactly `num_fields` fields.

    Enclosing quotes are stripped and embedded quotes stay doubled. Most lines have no embedded
    separators or quotes and use a simple split, which costs a third as much as the full regex.
    """
    sep_pattern = re.escape(separator)
    field_pattern = rf'"?((?<="){_INSIDE_QUOTES}|[^"{sep_pattern}]*+)"?{sep_pattern}'
    num_separators = octet_length(line) - octet_length(replace(line, lit(separator)))
    use_fast_path = (num_separators == num_fields - 1) & ~line.contains('""')
    return when(use_fast_path, split(replace(line, lit('"')), sep_pattern)).otherwise(
        regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)
    )


def shape(line: Column) -> Column:
    """Replace every digit with 0. Lines with the same shape have the same validation result."""
    return translate(line, "123456789", "000000000")


def parse_field(field: Column, sql_type: str) -> Column:
    """Parse a field from `split_fields` as `sql_type`, mapping missing-value tokens to null."""
    value = replace(field, lit('""'), lit('"')) if sql_type == "string" else field
    return when(~field.isin(*NULL_TOKENS), value).cast(sql_type)
