"""Queries on wealth tiers and upgrades."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs import extracts
from tierwise.plans import tiers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.inputs import read_sheet
from tierwise.sources.storage import fresh_folder


def upgrade_candidates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The ten customers closest to their next wealth tier."""
    return tiers.upgrade_candidates(_load_tiered_customers(spark, data_dir, rules))


def upgrade_candidates_per_portfolio_code(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each desk's ten customers closest to the next portfolio-wide tier."""
    return tiers.find_upgrade_candidates_per_desk(
        _load_tiered_customers(spark, data_dir, rules)
    )


def sorted_upgrade_list(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write all customers as a call list, sorted across files by ascending gap to the next tier."""
    return extracts.write_call_list(
        read_sheet(spark, data_dir), fresh_folder(spark, "calls"), rules
    )


def upgrade_reach(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customers within set percentages of the next tier threshold and sum their gaps."""
    return tiers.compute_upgrade_reach(_load_tiered_customers(spark, data_dir, rules))


def tier_ladder(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each tier's size, minimum wealth and next tier."""
    return tiers.tier_ladder(_load_tiered_customers(spark, data_dir, rules), rules)


def tier_mix_by_portfolio_code(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate wealth tiers against the bank's portfolio codes."""
    return tiers.compute_tier_mix_by_desk(
        _load_tiered_customers(spark, data_dir, rules)
    )


def wealth_rank(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's exact wealth rank and the tier derived from it."""
    return tiers.rank_by_wealth(read_sheet(spark, data_dir), rules)


def tiers_within_portfolio_code(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's rank, tier and gap to the next tier within their portfolio code."""
    return tiers.assign_tiers_by_desk(read_sheet(spark, data_dir), rules)


def deciles_by_measure(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's income, margin, tenure and mortgage balance deciles."""
    return tiers.assign_deciles(read_sheet(spark, data_dir), rules)


def wealth_concentration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share and cumulative share of total wealth for each wealth percentile."""
    return tiers.compute_wealth_concentration(read_sheet(spark, data_dir), rules)


def approx_wealth_tiers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign tiers from approximate quantiles, so customers with equal wealth share a tier."""
    return tiers.assign_approx_tiers(read_sheet(spark, data_dir), rules)


def _load_tiered_customers(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    return tiers.assign_customer_tiers(read_sheet(spark, data_dir), rules)
