"""Queries on customer segments, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import distributions, segments
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.inputs import read_sheet


def segment_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize customers by age band and wealth tier, with subtotals and a grand total."""
    return segments.summarize_segments(read_sheet(spark, data_dir), rules)


def penetration_by_segment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each product's penetration by age band and wealth tier."""
    return segments.compute_penetration_by_segment(read_sheet(spark, data_dir), rules)


def child_account_band_shift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare age band sizes and investor counts with age 0 imputed vs. kept as a child account."""
    return segments.compute_child_account_band_shift(read_sheet(spark, data_dir), rules)


def age_wealth_density(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a 2D histogram of age and log-scaled wealth."""
    return distributions.compute_age_wealth_density(read_sheet(spark, data_dir), rules)


def age_wealth_scatter_sample(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a weighted sample of 1,000 customers per age band for an age-wealth scatter plot."""
    return distributions.sample_age_wealth(read_sheet(spark, data_dir), rules)


def income_histogram_by_age_band(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a histogram of non-null income for each age band, using shared bin edges."""
    return distributions.compute_income_histogram(read_sheet(spark, data_dir), rules)


def wealth_by_age(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute wealth quartiles and total wealth per 10-year age bucket."""
    return distributions.summarize_wealth_by_age(read_sheet(spark, data_dir), rules)


def correlation_matrix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Pearson correlation for each pair of customer profile columns."""
    return distributions.compute_correlation_matrix(read_sheet(spark, data_dir), rules)


def wealth_rank_correlation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Spearman correlation of wealth with age, tenure, income and engagement."""
    return distributions.compute_wealth_rank_correlation(
        read_sheet(spark, data_dir), rules
    )


def portfolio_code_separation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank numeric columns by the share of variance explained by portfolio code (eta squared)."""
    return distributions.compute_desk_separation(read_sheet(spark, data_dir), rules)
