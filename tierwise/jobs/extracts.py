"""Extracts for the commercial teams. Each job overwrites its table and returns it as read back."""

from pyspark.sql import DataFrame

from tierwise.models import clusters
from tierwise.plans import products, tiers, young
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.published import Published


def write_call_list(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``call_list``, sorted by ascending gap when its files are read in name order."""
    call_list_df = tiers.build_call_list(tiers.assign_customer_tiers(sheet, rules))
    return Published(sheet.sparkSession, f"{output}/call_list").replace(call_list_df)


def write_young_cohort(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``young_cohort``: young customers with their account, card and savings flags."""
    cohort_df = young.build_campaign_extract(young.build_young_cohort(sheet, rules))
    return Published(sheet.sparkSession, f"{output}/young_cohort").replace(cohort_df)


def write_holdings(
    sheet: DataFrame, catalog: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``holdings``: one row per customer row and product, with the product family."""
    holdings_df = products.holdings(sheet, catalog, rules)
    return Published(sheet.sparkSession, f"{output}/holdings").replace(holdings_df)


def write_segments(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``segments`` (one row per customer) and ``segment_profile`` (one row per segment)."""
    segments_df, profile_df = clusters.cluster_by_scores(sheet, rules)
    Published(sheet.sparkSession, f"{output}/segment_profile").replace(profile_df)
    return Published(sheet.sparkSession, f"{output}/segments").replace(segments_df)
