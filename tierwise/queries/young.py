"""Queries on the investment holdings of young customers."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs import extracts
from tierwise.plans import young
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.inputs import read_sheet
from tierwise.sources.storage import fresh_folder


def young_investment_share(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the size of the young cohort and its share of investors."""
    return young.compute_investment_share(_load_cohort(spark, data_dir, rules))


def young_investment_histogram(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a histogram of the number of investment products per young customer."""
    return young.compute_investment_histogram(_load_cohort(spark, data_dir, rules))


def young_gateway_products(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank investment products by the number of young investors who hold them."""
    return young.rank_gateway_products(_load_cohort(spark, data_dir, rules))


def young_investment_mixes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize young investors by the exact combination of products they hold."""
    return young.summarize_investment_mixes(_load_cohort(spark, data_dir, rules))


def young_cohort_extract(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the young cohort and its account, card and savings flags as a campaign table."""
    return extracts.write_young_cohort(
        read_sheet(spark, data_dir), fresh_folder(spark, "cohort"), rules
    )


def young_investor_feature_auc(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each feature's univariate ROC AUC for identifying investors in the young cohort."""
    return young.compute_feature_auc(_load_cohort(spark, data_dir, rules))


def _load_cohort(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return young.build_young_cohort(read_sheet(spark, data_dir), rules)
