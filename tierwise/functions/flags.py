"""Row-wise expressions over many flag columns.

A set of columns is encoded as a bitmask, where bit ``i`` represents ``columns[i]``. Rows can then
be grouped by a single integer, and only the distinct masks need decoding into column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions import sqltext

MASK_BITS = 63


def sum_flags(columns: Sequence[str]) -> Column:
    """Sum flag columns as a bigint, treating null and NaN as 0. Fractional values raise an error."""

    def build_term(column: str) -> str:
        flag = sqltext.name(column)
        error_message = sqltext.text(f"flag {column} is no whole number")
        # The type is resolved at planning time, so this check adds no cost for integer flags.
        is_fractional_type = f"typeof({flag}) RLIKE 'double|float|decimal'"
        return f"""if({is_fractional_type} AND nanvl(double({flag}), 0) % 1 != 0,
                      raise_error({error_message}), coalesce(try_cast({flag} AS bigint), 0L))"""

    return F.expr(" + ".join(map(build_term, columns)) or "0L")


def bitmask_where(columns: Sequence[str], predicate: str) -> Column:
    """Return a bitmask of the columns matching a SQL ``predicate`` such as "= 1" or "IS NULL"."""
    if len(columns) > MASK_BITS:
        raise ValueError(
            f"a mask holds at most {MASK_BITS} columns, got {len(columns)}"
        )
    terms = (
        f"if({sqltext.name(column)} {predicate}, {1 << bit}L, 0L)"
        for bit, column in enumerate(columns)
    )
    return F.expr(" | ".join(terms) or "0L")


def holdings_bitmask(products: Sequence[str]) -> Column:
    """Return a bitmask of the products a row holds, i.e. those whose flag equals 1."""
    return bitmask_where(products, "<=> 1")


def bitmask_to_names(mask: Column, columns: Sequence[str]) -> Column:
    """Decode a bitmask into an array of column names, in the order of ``columns``."""
    names = F.expr(sqltext.array(map(sqltext.text, columns)))
    return F.filter(names, lambda _, bit: F.getbit(mask, bit) == 1)


def join_sorted_names(names: Column) -> Column:
    """Sort an array of names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")
