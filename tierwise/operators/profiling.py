"""Data profiling for wide tables. Each profile processes all columns together, not one by one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.flags import (
    MASK_BITS,
    bitmask_to_names,
    bitmask_where,
    join_sorted_names,
)
from tierwise.functions.numeric import ratio, rounded_ratio
from tierwise.operators.columns import (
    nan_to_null,
    get_numeric_columns,
    get_series_name,
    to_long,
)
from tierwise.operators.cuts import compute_bucket_stats
from tierwise.operators.frames import label_series, with_materialized_column
from tierwise.operators.moments import PARTIAL_MOMENTS, merge_moments
from tierwise.operators.quantiles import SKETCH_ACCURACY, quantiles
from tierwise.operators.ranking import with_global_row_number
from tierwise.sources.storage import checkpoint

# Maps the output columns of ``describe`` to their row labels in ``describe_by_statistic``.
STATISTICS = {
    "n_values": "count",
    "mean": "mean",
    "std": "std",
    "min_value": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max_value": "max",
}


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    label: str = "column_name",
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate many columns in one pass, returning one row per column (and group).

    Each aggregate is a SQL template with ``{0}`` as the column placeholder, as in
    ``holders="count_if({0} = 1)"``. Without ``by``, every column has a row even if ``df`` is empty.
    """

    def build_struct(column: str) -> str:
        fields = (
            f"{sql.format(sqltext.name(column))} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({sqltext.text(column)} AS {label}, {', '.join(fields)})"

    structs = F.expr(sqltext.array(map(build_struct, columns))).alias("_entries")
    return df.groupBy(*by).agg(structs).select(*by, F.inline("_entries"))


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    Returns one row per column. Non-numeric columns are skipped.
    """
    columns = get_numeric_columns(df, columns)
    buckets_df = checkpoint(compute_bucket_stats(df, columns, extra=PARTIAL_MOMENTS))
    quartiles = [
        (column, *values)
        for column, values in quantiles(df, columns, 4, buckets_df).items()
    ]
    schema = "column_name string, p25 double, p50 double, p75 double"
    return (
        label_series(merge_moments(buckets_df), quartiles, schema, zero=["n_values"])
        .withColumn("std", F.expr("sqrt(try_divide(squares, n_values - 1))"))
        .select("column_name", *STATISTICS)
    )


def describe_by_statistic(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``describe`` transposed: one row per statistic and one column per input column."""
    columns = get_numeric_columns(df, columns)
    row_exprs = (
        f"""struct({sqltext.text(label)} AS statistic,
                   map_from_entries(collect_list((column_name, double({stat})))) AS figures)"""
        for stat, label in STATISTICS.items()
    )
    column_exprs = (
        f"figures[{sqltext.text(name)}] AS {sqltext.name(name)}" for name in columns
    )
    return (
        describe(df, columns)
        .agg(F.expr(sqltext.array(row_exprs)).alias("statistics"))
        .select(F.inline("statistics"))
        .selectExpr("statistic", *column_exprs)
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, in a single pass."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], SKETCH_ACCURACY)
    aggregates = (
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        F.max("value").alias("max_value"),
    )
    report_df = to_long(df, columns).groupBy("series").agg(*aggregates)
    return label_series(
        report_df, zip(columns), "column_name string", zero=["n_values"]
    )


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``null_count`` (including NaN), ``row_count`` and ``data_type`` for each column."""
    return aggregate_columns(
        nan_to_null(df),
        df.columns if columns is None else columns,
        null_count="count(*) - count({0})",
        row_count="count(*)",
    ).withColumn("data_type", _lookup_data_type(df))


def count_zeros(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count zeros, negative values and nulls per column, with zeros as a share of all rows."""
    return (
        aggregate_columns(
            nan_to_null(df),
            columns,
            zero_count="count_if({0} = 0)",
            negative_count="count_if({0} < 0)",
            null_count="count(*) - count({0})",
            row_count="count(*)",
        )
        .withColumn("zero_share", ratio("zero_count", "row_count"))
        .drop("row_count")
    )


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows for each distinct combination of columns with missing values."""
    chunks = {
        f"_mask_{start}": columns[start : start + MASK_BITS]
        for start in range(0, len(columns), MASK_BITS)
    }
    missing_names = F.concat(
        *(bitmask_to_names(F.col(mask), chunk) for mask, chunk in chunks.items())
    )
    bitmask_df = nan_to_null(df)
    for mask, chunk in chunks.items():
        bitmask_df = with_materialized_column(
            bitmask_df, mask, bitmask_where(chunk, "IS NULL")
        )
    return (
        bitmask_df.groupBy(*chunks)
        .agg(F.count("*").alias("row_count"))
        .select(
            join_sorted_names(missing_names).alias("missing_columns"),
            F.size(missing_names).alias("n_missing"),
            "row_count",
            ratio("row_count", df.agg(F.count("*")).scalar()).alias("share"),
        )
    )


def compare_means_by_missingness(
    df: DataFrame, column: str, measures: Sequence[str]
) -> DataFrame:
    """Compare the mean of each measure between rows where ``column`` is missing and present."""
    indicator_col = f"{column}_missing"
    return aggregate_columns(
        nan_to_null(df).withColumn(indicator_col, F.col(column).isNull()),
        measures,
        label="measure",
        by=[indicator_col],
        row_count="count(*)",
        n_values="count({0})",
        mean="avg({0})",
    )


def count_outliers(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Count values more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    Also reports the most frequent outlier, which helps detect sentinel values.
    """
    bounds = [
        (
            (column, None, None)
            if q1 is None
            else (column, *_compute_iqr_bounds(q1, q3, iqr_multiplier))
        )
        for column, (q1, _, q3) in quantiles(df, columns, 4).items()
    ]
    is_below = (
        f"value < {sqltext.array(sqltext.double(low) for _, low, _ in bounds)}[series]"
    )
    is_above = f"value > {sqltext.array(sqltext.double(high) for _, _, high in bounds)}[series]"
    report_df = (
        to_long(df, columns)
        .filter(f"{is_below} OR {is_above}")
        .groupBy("series", "value")
        .count()
        .groupBy("series")
        .agg(
            F.expr(f"sum(if({is_below}, count, 0)) AS n_below"),
            F.expr(f"sum(if({is_above}, count, 0)) AS n_above"),
            F.expr("max_by(value, struct(count, value)) AS top_outlier"),
            F.expr("max(count) AS top_outlier_rows"),
        )
    )
    schema = "column_name string, low_fence double, high_fence double"
    return label_series(
        report_df, bounds, schema, zero=["n_below", "n_above", "top_outlier_rows"]
    )


def compute_value_frequencies(
    df: DataFrame, columns: Sequence[str], digits: int = 3
) -> DataFrame:
    """Compute the count, share and descending frequency rank of each column's non-null values."""
    values_sql = sqltext.array(f"string({sqltext.name(column)})" for column in columns)
    counts_df = (
        nan_to_null(df)
        .selectExpr(f"posexplode({values_sql}) AS (series, category)")
        .filter("category IS NOT NULL")
        .groupBy("series", "category")
        .agg(F.count("*").alias("row_count"))
    )
    numbered_df = with_global_row_number(
        counts_df, ["series", F.desc("row_count"), "category"], "position"
    )
    column_stats_df = numbered_df.groupBy("series").agg(
        F.min("position").alias("first"), F.sum("row_count").alias("total")
    )
    return numbered_df.join(F.broadcast(column_stats_df), "series").select(
        get_series_name(columns).alias("column_name"),
        "category",
        "row_count",
        rounded_ratio("row_count", "total", digits).alias("share"),
        F.expr("position - first + 1 AS place"),
    )


def _lookup_data_type(df: DataFrame) -> Column:
    """Build an expression that maps ``column_name`` to that column's data type in ``df``."""
    entries = ", ".join(sqltext.text(text) for pair in df.dtypes for text in pair)
    return F.expr(f"map({entries})[column_name]")


def _compute_iqr_bounds(q1: float, q3: float, multiplier: float) -> tuple[float, float]:
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
