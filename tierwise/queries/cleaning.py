"""Queries that validate, clean and enrich the sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.jobs import portfolio, reports
from tierwise.operators.columns import nan_to_null
from tierwise.plans import cleaning, enrichment, quality
from tierwise.plans.layout import pack_columns
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.inputs import read_sheet
from tierwise.sources.storage import fresh_folder


def portfolio_reports_run(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the full analysis and return the shape of each of its thirteen output tables."""
    return reports.run_reports(spark, data_dir, fresh_folder(spark, "reports"), rules)


def clean_portfolio(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the customers with scores, income and age imputed and spend parsed."""
    return pack_columns(
        portfolio.clean_sheet(
            read_sheet(spark, data_dir), fresh_folder(spark, "clean"), rules
        )
    )


def enrich_portfolio(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned customers with investment count, age band, wealth tier and gap."""
    return pack_columns(
        portfolio.enrich_sheet(
            read_sheet(spark, data_dir), fresh_folder(spark, "enrich"), rules
        )
    )


def remaining_nulls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the columns that still contain nulls after cleaning and enrichment."""
    return enrichment.find_remaining_nulls(
        enrichment.enrich(read_sheet(spark, data_dir), rules)
    )


def sentinel_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the full rows that cleaning drops as non-customers, for review before removal."""
    return pack_columns(
        nan_to_null(cleaning.non_customers(read_sheet(spark, data_dir), rules))
    )


def cleaning_control_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute row, key, tenure and wealth control totals for the loaded, removed and kept rows."""
    return quality.control_totals(read_sheet(spark, data_dir), rules)


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids, distinguishing exact duplicates from conflicting rows."""
    return quality.find_duplicate_customer_ids(read_sheet(spark, data_dir))


def validate_portfolio_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every validation failure of each quarantined row."""
    quarantined = portfolio.validate_sheet(
        read_sheet(spark, data_dir), fresh_folder(spark, "validate"), rules
    )
    return quarantined.select(
        "sheet_row", F.explode("faults").alias("fault"), "customer_id"
    )


def dormant_customers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the customers with no products, no funds or no outflows."""
    return quality.find_dormant_customers(read_sheet(spark, data_dir), rules)


def parse_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's spend as a number, showing which values silently default to zero."""
    return cleaning.audit_spend_parsing(read_sheet(spark, data_dir))


def imputation_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each column's imputed median and its effect on the mean and standard deviation."""
    return cleaning.compute_imputation_impact(read_sheet(spark, data_dir), rules)


def approx_median_imputation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute scores, phase, income and age with approximate medians computed in a single pass."""
    return cleaning.impute_approx_medians(read_sheet(spark, data_dir), rules)


def impute_income_by_level(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute income with the median of the customer's income level, and flag the imputed rows."""
    return cleaning.income_by_level(read_sheet(spark, data_dir), rules)


def household_unknown_category(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert the household columns to categories, with "unknown" for missing values."""
    return cleaning.categorize_household_columns(read_sheet(spark, data_dir), rules)
