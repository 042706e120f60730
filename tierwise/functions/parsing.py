"""Expressions for parsing numbers and currency amounts from strings."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches only decimal numbers. A plain cast would also accept "12d", "nan" and padded strings.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_ZERO_PATTERN = r"\A[+-]?[0.]++(?:[eE]|\z)"

# Every character with the Unicode White_Space property; trim() only strips the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accounting format: the currency symbol and thousands separator, the placeholder for zero, and
# the strings that represent a missing amount.
CURRENCY_CHARS = "€,"
ZERO_PLACEHOLDER = "-"
NULL_STRINGS = ("", "nan")


def parse_double(text: Column) -> Column:
    """Strictly parse a finite decimal number, returning null for any other input."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer such as "12", "12.0" or "1.2E1" without losing precision.

    Returns null for fractions, values that overflow ``sql_type`` and non-numeric strings.
    """
    magnitude = F.abs(text.try_cast("double"))
    # Check the magnitude first because casting to decimal is very slow for huge exponents.
    decimal_value = F.when(magnitude.between(1, 1e19), text.try_cast("decimal(38,18)"))
    integer_value = F.when(
        decimal_value % 1 == 0, decimal_value.try_cast("bigint")
    ).when(text.rlike(_ZERO_PATTERN), 0)
    return (
        F.when(
            text.isin("0", "1") | text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")
        )
        .when(text.rlike(DECIMAL_PATTERN), integer_value)
        .try_cast(sql_type)
    )


def clean_text(text: Column, words: Sequence[str] = ()) -> Column:
    """Remove ``words`` (ASCII case-insensitive), then currency characters, then trim whitespace."""
    text = text.cast("string")
    if words:
        text = F.regexp_replace(text, "(?i)" + "|".join(map(re.escape, words)), "")
    for char in CURRENCY_CHARS:
        text = F.replace(text, F.lit(char))
    return F.btrim(text, F.lit(WHITESPACE))


def parse_currency(text: Column, words: Sequence[str] = ()) -> Column:
    """Parse an amount such as " €  3,406.15 ". Returns 0 for a dash, null or invalid input.

    A comma is always treated as a thousands separator, so "2.345,67" parses as 2.34567.
    """
    return F.coalesce(parse_double(clean_text(text, words)), F.lit(0.0))


def currency_status(text: Column, words: Sequence[str] = ()) -> Column:
    """Classify the input to ``parse_currency`` as "missing", "dash", "number" or "unparsed"."""
    cleaned = clean_text(text, words)
    return (
        F.when(cleaned.isNull() | cleaned.isin(*NULL_STRINGS), "missing")
        .when(cleaned == ZERO_PLACEHOLDER, "dash")
        .when(parse_double(cleaned).isNotNull(), "number")
        .otherwise("unparsed")
    )
