"""Quoting helpers for building SQL expression strings.

An expression over dozens of columns is much faster to pass to Spark as a single string than to
build with the Column API, where every call is a round trip to the JVM.
"""

from collections.abc import Iterable, Mapping


def name(column: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Quote a string literal, also escaping dollar signs so Spark does not expand ``${name}``."""
    escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
    return f"'{escaped}'"


def double(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(items: Iterable[str]) -> str:
    """Build a SQL array from expressions that are already quoted."""
    return f"array({', '.join(items)})"


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name(column)} {sql_type}" for column, sql_type in types.items())
