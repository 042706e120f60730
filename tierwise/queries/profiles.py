"""Data profiling queries for the customer sheet."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import profiles
from tierwise.plans.layout import pack_columns
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.inputs import read_sheet


def describe_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for the customer profile and consumption columns."""
    return profiles.describe_key_columns(read_sheet(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for every numeric column, one row per statistic."""
    return pack_columns(profiles.describe_table(read_sheet(spark, data_dir)))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every measure in a single pass."""
    return profiles.compute_approx_quartiles(read_sheet(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 columns with the highest null percentage."""
    return profiles.null_profile(read_sheet(spark, data_dir))


def zero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero, negative and null values in columns where zero has a business meaning."""
    return profiles.profile_zeros(read_sheet(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of null columns."""
    return profiles.profile_missing_patterns(read_sheet(spark, data_dir))


def income_missing_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers with null and non-null income."""
    return profiles.compare_by_income_missingness(read_sheet(spark, data_dir))


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize IQR outliers in the key columns, including sentinel values."""
    return profiles.profile_outliers(read_sheet(spark, data_dir))


def value_shares(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the relative frequency of each value in the categorical columns, highest first."""
    return profiles.profile_categories(read_sheet(spark, data_dir), rules)
