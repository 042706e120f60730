"""Median imputation. Imputed columns are cast to double; all-null columns stay null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.operators.joins import lookup
from tierwise.operators.quantiles import compute_group_quantiles, compute_medians


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls and NaNs in each column with its fill value."""
    return df.withColumns(
        {
            column: F.expr(fill_null_sql(sqltext.name(column), value))
            for column, value in fill_values.items()
        }
    )


def fill_null_sql(expression: str, fill_value: float | None) -> str:
    """Build SQL that casts ``expression`` to double and replaces null or NaN with the fill value."""
    return f"coalesce(nanvl(double({expression}), NULL), {sqltext.double(fill_value)})"


def impute_median(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Impute missing values in each column with that column's median."""
    return fill_nulls(df, compute_medians(df, columns, exact))


def impute_by_group(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Impute missing values with the group median, falling back to the overall median.

    Null keys form their own group. Adds a ``<column>_missing`` indicator (1 or 0), because
    missingness is itself informative, and ``fill_source`` ("given", "level" or "overall").
    """
    overall_median = compute_medians(df, [column])[column]
    observed = F.nanvl(F.col(column).cast("double"), F.lit(None))
    fill_source = F.when(observed.isNotNull(), "given").when(
        F.col("_median").isNotNull(), "level"
    )
    output_cols = {
        column: F.coalesce(observed, "_median", F.lit(overall_median)),
        f"{column}_missing": observed.isNull().cast("int"),
        "fill_source": fill_source.otherwise("overall"),
    }
    group_medians_df = compute_group_quantiles(df, by, column, ["_median"])
    return lookup(df, group_medians_df, by).withColumns(output_cols).drop("_median")
