"""Compact layout for the customer table, with large groups of related columns packed into arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierwise.functions import sqltext
from tierwise.schema import FLAGS, HOUSEHOLD_COUNTS, MEASURES

ARRAY_GROUPS = {
    "measures": MEASURES,
    "flags": FLAGS,
    "household_counts": HOUSEHOLD_COUNTS,
}
ARRAY_ELEMENT_TYPES = {
    "integers": "bigint",
    "doubles": "double",
    "booleans": "boolean",
    "texts": "string",
}


def pack_columns(df: DataFrame) -> DataFrame:
    """Replace each column group with an array column at the position of its first column."""
    array_exprs = {
        columns[0]: f"{sqltext.array(columns)} AS {name}"
        for name, columns in ARRAY_GROUPS.items()
    }
    dropped_cols = {
        column for columns in ARRAY_GROUPS.values() for column in columns[1:]
    }
    return df.selectExpr(
        *(
            array_exprs.get(c, sqltext.name(c))
            for c in df.columns
            if c not in dropped_cols
        )
    )


def pack_columns_by_type(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Pack all columns except ``keep`` into one array per data type, for an unknown schema."""

    def build_array_sql(element_type: str) -> str:
        columns = (
            c for c, sql_type in df.dtypes if sql_type == element_type and c not in keep
        )
        return f"cast({sqltext.array(map(sqltext.name, columns))} AS array<{element_type}>)"

    return df.selectExpr(
        *keep,
        *(
            f"{build_array_sql(dtype)} AS {name}"
            for name, dtype in ARRAY_ELEMENT_TYPES.items()
        ),
    )


def unpack_columns(df: DataFrame) -> DataFrame:
    """Unpack the arrays created by ``pack_columns`` into named columns."""
    select_exprs = []
    for name in df.columns:
        element_exprs = [
            f"{name}[{i}] AS {column}"
            for i, column in enumerate(ARRAY_GROUPS.get(name, ()))
        ]
        select_exprs += element_exprs or [sqltext.name(name)]
    return df.selectExpr(*select_exprs)
