"""Data profiling of the raw sheet: summary statistics, missing values, zeros and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.flags import sum_flags
from tierwise.functions.numeric import rounded_ratio
from tierwise.operators import profiling
from tierwise.operators.ranking import top_k
from tierwise.plans.cleaning import customers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import AMOUNTS, FLAGS, MEASURES, SCORES, SHEET_COLUMNS

KEY_COLUMNS = (
    "tenure",
    "age",
    "wealth",
    "income",
    "spend_text",
    "income_level",
    *AMOUNTS,
)
OUTLIER_COLUMNS = ("tenure", "age", "wealth", "income", "margin", "outflows")
CATEGORY_COLUMNS = ("household_type", "portfolio_code", "income_level")


def describe_key_columns(sheet: DataFrame) -> DataFrame:
    """Summarize the profile and consumption columns. Spending is still a string and is skipped."""
    return profiling.describe(sheet, KEY_COLUMNS)


def describe_table(sheet: DataFrame) -> DataFrame:
    """Summarize every numeric column, with one row per statistic."""
    return profiling.describe_by_statistic(sheet, SHEET_COLUMNS)


def key_columns_of(described: DataFrame) -> DataFrame:
    """Derive the ``describe_key_columns`` report from ``describe_table`` output without a rescan."""
    columns = [column for column in KEY_COLUMNS if column in described.columns]
    agg_templates = {
        stat_name: f"max(if(statistic = '{label}', {{0}}, NULL))"
        for stat_name, label in profiling.STATISTICS.items()
    }
    report_df = profiling.aggregate_columns(described, columns, **agg_templates)
    return report_df.withColumn("n_values", F.col("n_values").cast("bigint"))


def compute_approx_quartiles(sheet: DataFrame) -> DataFrame:
    """Compute approximate quartiles of tenure, age, wealth, income and ``MEASURES`` in one pass."""
    columns = ("tenure", "age", "wealth", "income", *MEASURES)
    return profiling.approx_describe(sheet, columns)


def null_profile(sheet: DataFrame, top_n: int = 20) -> DataFrame:
    """List the ``top_n`` columns with the most nulls, with data type, count and percentage."""
    report_df = profiling.count_nulls(sheet, SHEET_COLUMNS).select(
        "column_name",
        "data_type",
        "null_count",
        rounded_ratio("null_count", "row_count", digits=1, scale=100).alias("null_pct"),
    )
    return top_k(report_df, [F.desc("null_pct"), "column_name"], top_n)


def profile_zeros(sheet: DataFrame) -> DataFrame:
    """Count zeros that have a business meaning: child accounts, no funds, outflows or products."""
    columns = ("age", "wealth", "income", "outflows", *AMOUNTS, "n_products")
    return profiling.count_zeros(
        sheet.withColumn("n_products", sum_flags(FLAGS)), columns
    )


def profile_missing_patterns(sheet: DataFrame) -> DataFrame:
    """Report which columns are missing together, which indicates a gap in the source system."""
    return profiling.count_missing_patterns(sheet, SHEET_COLUMNS)


def compare_by_income_missingness(sheet: DataFrame) -> DataFrame:
    """Compare means for customers with and without income, to check for informative missingness."""
    return profiling.compare_means_by_missingness(
        sheet, "income", ("age", "tenure", "wealth", *SCORES)
    )


def profile_outliers(sheet: DataFrame) -> DataFrame:
    """Count outliers in ``OUTLIER_COLUMNS``, which also reveals sentinel values."""
    return profiling.count_outliers(sheet, OUTLIER_COLUMNS)


def profile_categories(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the share of customers with each household type, portfolio code and income level."""
    return profiling.compute_value_frequencies(
        customers(sheet, rules), CATEGORY_COLUMNS
    )
