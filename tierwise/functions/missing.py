"""Expressions for detecting and filling missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_missing(value: Column) -> Column:
    """Return whether a numeric value is neither null nor NaN. The result is never null."""
    return value.isNotNull() & ~F.isnan(value.try_cast("double"))


def value_to_null(column: Column, sentinel: object) -> Column:
    """Replace a sentinel value, such as age 0, with null."""
    return F.when(column != sentinel, column)


def fill_constant(column: Column, value: object) -> Column:
    """Fill nulls. A fractional ``value`` widens an integer column, whereas ``fillna`` truncates."""
    return F.coalesce(column, F.lit(value))


def unknown_category(column: Column, label: str = "unknown") -> Column:
    """Cast the column to string and fill nulls with ``label``."""
    return fill_constant(column.cast("string"), label)
