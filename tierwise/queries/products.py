"""Queries on customer product holdings."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs import extracts
from tierwise.plans import products
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.inputs import read_catalog, read_sheet
from tierwise.sources.storage import fresh_folder


def product_penetration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the holders of each product selected by the catalog, ranked in descending order."""
    return products.product_penetration(
        read_sheet(spark, data_dir), read_catalog(spark, data_dir), rules
    )


def family_penetration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the distinct customers who hold at least one product in each family."""
    return products.compute_family_penetration(
        read_sheet(spark, data_dir), read_catalog(spark, data_dir), rules
    )


def top_products(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten account, card and savings products by holder count."""
    return products.top_products(read_sheet(spark, data_dir), rules)


def indicator_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each flag's total with its holder count."""
    return products.reconcile_indicator_totals(read_sheet(spark, data_dir), rules)


def everyday_product_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select each customer's key and their account, card and savings flags."""
    return products.select_everyday_flags(read_sheet(spark, data_dir), rules)


def product_family_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each customer's products in each of the five families."""
    return products.count_products_by_family(read_sheet(spark, data_dir), rules)


def product_holdings_long(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write holdings in long format: one row per customer row and product, with its family."""
    sheet = read_sheet(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return extracts.write_holdings(
        sheet, catalog, fresh_folder(spark, "holdings"), rules
    )


def approx_product_reach(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the distinct customer count per product and desk."""
    return products.estimate_reach_by_desk(read_sheet(spark, data_dir), rules)


def product_cross_holding(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute confidence and lift for every pair of co-occurring products."""
    return products.compute_cross_holding(read_sheet(spark, data_dir), rules)


def next_product_offer(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recommend an investment to each customer, with the held product it is based on."""
    return products.recommend_next_offers(read_sheet(spark, data_dir), rules)


def frequent_product_bundles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find all product bundles held by at least 0.5% of customers (frequent itemsets)."""
    return products.find_frequent_bundles(read_sheet(spark, data_dir), rules)
