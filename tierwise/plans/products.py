"""Product holdings, penetration and cross-sell analyses."""

import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.flags import holdings_bitmask, bitmask_to_names, sum_flags
from tierwise.functions.numeric import ratio
from tierwise.operators import baskets, indicators
from tierwise.operators.columns import (
    get_existing_columns,
    get_columns_by_prefix,
    get_series_name,
)
from tierwise.operators.frames import with_materialized_column
from tierwise.operators.ranking import top_k
from tierwise.plans.cleaning import customers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import EVERYDAY_PRODUCTS, FLAGS, INVESTMENTS
from tierwise.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Maps each product family's count column to the prefix of its flag columns.
FAMILY_PREFIXES = {
    "n_accounts": "acct_",
    "n_cards": "card_",
    "n_investments": "inv_",
    "n_protection": "prot_",
    "n_financing": "loan_",
}


def product_penetration(
    sheet: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the percentage of customers holding each catalog product marked ``in_report``."""
    report_products = _get_available_products(sheet, catalog.filter("in_report"))
    return indicators.compute_penetration(
        customers(sheet, rules), "customer_id", report_products
    )


def top_products(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES, k: int = 10
) -> DataFrame:
    """Return the top ``k`` account, card and savings products by flag total."""
    totals_df = reconcile_indicator_totals(sheet, rules, EVERYDAY_PRODUCTS).select(
        "product", "total"
    )
    return top_k(totals_df, [F.desc("total"), "product"], k)


def reconcile_indicator_totals(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES, products: Sequence[str] = FLAGS
) -> DataFrame:
    """Reconcile each flag's total across customers with its holder count."""
    return indicators.compute_indicator_totals(customers(sheet, rules), products)


def select_everyday_flags(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select each customer's key columns and account, card and savings flags."""
    products = get_existing_columns(sheet, EVERYDAY_PRODUCTS)
    return customers(sheet, rules).select("sheet_row", "customer_id", *products)


def count_products_by_family(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each row's products per family. New flags are picked up by their column prefix."""
    count_exprs = (
        sum_flags(get_columns_by_prefix(sheet, prefix)).alias(count_col)
        for count_col, prefix in FAMILY_PREFIXES.items()
    )
    n_families = F.expr(
        " + ".join(f"int({count_col} > 0)" for count_col in FAMILY_PREFIXES)
    )
    counts_df = customers(sheet, rules).select("sheet_row", "customer_id", *count_exprs)
    return counts_df.withColumn("n_families", n_families)


def holdings(
    sheet: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot the flags to one row per customer row and product, dropping null and zero flags."""
    return (
        _explode_flags(customers(sheet, rules))
        .filter("flag_value != 0")
        .withColumn("product", get_series_name(FLAGS))
        .join(_build_family_lookup(catalog), "product", "left")
        .select("sheet_row", "product", "customer_id", "flag_value", "product_family")
    )


def compute_family_penetration(
    sheet: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct customers holding any product, and multiple products, per catalog family."""
    products = _get_available_products(sheet, catalog)
    has_column = F.col("product").isin(products)
    basket_counts_df = checkpoint(
        with_materialized_column(
            customers(sheet, rules), "basket", holdings_bitmask(products)
        )
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.bit_or("basket").alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("customers"))
    )
    holder_counts_df = (
        basket_counts_df.withColumn(
            "product", F.explode(bitmask_to_names(F.col("basket"), products))
        )
        .join(_build_family_lookup(catalog), "product")
        .groupBy("product_family", "basket", "customers")
        .agg(F.count("*").alias("held"))
        .groupBy("product_family")
        .agg(
            F.sum("customers").alias("holders"),
            F.sum(F.when(F.col("held") > 1, F.col("customers"))).alias("multi_holders"),
        )
    )
    return (
        catalog.filter("product_family IS NOT NULL")
        .groupBy("product_family")
        .agg(
            F.count_if(has_column).cast("int").alias("n_products"),
            F.count_if(~has_column).cast("int").alias("n_absent"),
        )
        .join(F.broadcast(holder_counts_df), "product_family", "left")
        .fillna(0)
        .withColumn(
            "share", ratio("holders", basket_counts_df.agg(F.sum("customers")).scalar())
        )
    )


def estimate_reach_by_desk(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the distinct holders of each product per portfolio code, with about 1% error.

    Shuffles only a HyperLogLog sketch per code and product, rather than the customer IDs.
    """
    sketch = F.hll_sketch_agg("customer_id", lgConfigK=13)
    return (
        _explode_flags(customers(sheet, rules))
        .filter(
            "flag_value = 1 AND customer_id IS NOT NULL AND portfolio_code IS NOT NULL"
        )
        .groupBy("portfolio_code", "series")
        .agg(
            get_series_name(FLAGS).alias("product"),
            F.count("*").alias("holder_rows"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("holders"),
        )
        .drop("series")
    )


def compute_cross_holding(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute association rules between products, for cross-selling."""
    return baskets.compute_association_rules(customers(sheet, rules), FLAGS)


def recommend_next_offers(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recommend the investment most often held alongside each customer's current products."""
    offers_df = baskets.recommend_offers(customers(sheet, rules), FLAGS, INVESTMENTS)
    return offers_df.select(
        "sheet_row", "customer_id", "offer", "because_of", "confidence"
    )


def find_frequent_bundles(
    sheet: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_support: Fraction = Fraction(5, 1000),
) -> DataFrame:
    """Find frequent product itemsets of any size, held by at least ``min_support`` of customers."""
    return baskets.find_frequent_itemsets(customers(sheet, rules), FLAGS, min_support)


def _explode_flags(df: DataFrame) -> DataFrame:
    """Explode each row into one row per flag, adding its ``series`` index and ``flag_value``."""
    flags_sql = sqltext.array(f"int({flag})" for flag in FLAGS)
    return df.selectExpr("*", f"posexplode({flags_sql}) AS (series, flag_value)")


def _build_family_lookup(catalog: DataFrame) -> DataFrame:
    """Build a broadcast product-to-family lookup. Products are unique, so it has one row per flag."""
    flag_products_df = catalog.filter(F.col("product").isin(*FLAGS))
    return F.broadcast(flag_products_df.select("product", "product_family"))


def _get_available_products(sheet: DataFrame, catalog: DataFrame) -> list[str]:
    """Return the catalog products that have a flag column in the sheet, and warn about the rest."""
    is_flag = F.col("product").isin(sorted(set(FLAGS) & set(sheet.columns)))
    # Group all missing products under a null key to limit the rows collected to the driver.
    product_counts = dict(
        catalog.groupBy(F.when(is_flag, F.col("product"))).count().collect()
    )
    if n_missing := product_counts.pop(None, 0):
        examples = (
            catalog.filter(~is_flag).select("product").orderBy("product").take(20)
        )
        example_names = ", ".join(row.product for row in examples)
        log.warning(
            "skipping %d catalog products with no column: %s", n_missing, example_names
        )
    return sorted(product_counts)
