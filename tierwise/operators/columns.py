"""Schema validation, column selection and reshaping."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tierwise.functions import sqltext
from tierwise.functions.numeric import index_to_label

log = logging.getLogger(__name__)

Measures = Sequence[str] | Mapping[str, Column]
"""Numeric values to analyse: column names, or a mapping of alias to column expression."""


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Validate column names and SQL types, raising a ``SchemaError`` that lists every mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {expected}"
            if column in actual_types
            else f"{column} is absent"
        )
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if errors:
        raise SchemaError("unusable input: " + "; ".join(errors))


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, logging a warning for any missing."""
    existing = set(df.columns)
    if missing := [column for column in columns if column not in existing]:
        log.warning("skipping absent columns: %s", ", ".join(missing))
    return [column for column in columns if column in existing]


def get_columns_by_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``."""
    return [column for column in df.columns if column.startswith(prefix)]


def get_numeric_columns(
    df: DataFrame, subset: Sequence[str] | None = None
) -> list[str]:
    """Return the names of the numeric columns, optionally restricted to ``subset``."""
    types = {field.name: field.dataType for field in df.schema}
    return [
        c
        for c in (types if subset is None else subset)
        if isinstance(types[c], NumericType)
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark counts NaN, sorts it last and propagates it in sums."""
    columns = ((sqltext.name(column), sql_type) for column, sql_type in df.dtypes)
    return df.selectExpr(
        *(
            (
                f"nanvl({column}, NULL) AS {column}"
                if sql_type in ("double", "float")
                else column
            )
            for column, sql_type in columns
        )
    )


def to_long(
    df: DataFrame, measures: Measures, id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot measures to ``id_cols``, ``series`` and ``value`` (double), dropping null and NaN.

    ``series`` is the measure's 0-based index, because an integer is cheaper to group by than a
    name. Use ``get_series_name`` to map it back to the name.
    """
    if isinstance(measures, Mapping):
        values = F.array(*(value.cast("double") for value in measures.values()))
    else:
        values = F.expr(
            sqltext.array(f"double({sqltext.name(column)})" for column in measures)
        )
    long_df = df.select(
        *id_cols, F.posexplode(values.cast("array<double>")).alias("series", "value")
    )
    return long_df.filter("value IS NOT NULL AND NOT isnan(value)")


def get_series_name(measures: Measures) -> Column:
    """Map the ``series`` index produced by ``to_long`` to its measure name."""
    return index_to_label(F.col("series") + 1, list(measures))
