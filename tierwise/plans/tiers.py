"""Wealth tier assignment and upgrade candidate reports.

Reports that take ``tiered`` accept the output of ``assign_customer_tiers`` or ``restore_tier``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.numeric import index_to_label
from tierwise.operators import tiers
from tierwise.operators.quantiles import approx_quantiles
from tierwise.operators.ranking import (
    nulls_last,
    with_global_row_number,
    top_k,
    top_k_per_group,
)
from tierwise.plans.cleaning import customers
from tierwise.plans.enrichment import build_wealth_tier_transform
from tierwise.rules import DEFAULT_RULES, Rules

# Maps each measure that is bucketed into deciles to its output column.
DECILE_COLUMNS = {
    "income": "income_decile",
    "margin": "margin_decile",
    "tenure": "tenure_decile",
    "mortgage_balance": "mortgage_decile",
}


def assign_customer_tiers(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the customers with their tier and gap. Skips cleaning, which tiering does not need."""
    return customers(sheet, rules).transform(build_wealth_tier_transform(sheet, rules))


def restore_tier(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``tier`` number to a stored enriched table, which has only the label."""
    tier = F.array_position(F.lit(list(rules.tier_labels)), F.col("tier_label"))
    return enriched.withColumn("tier", tier.cast("int"))


def tier_ladder(tiered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each non-empty tier's row count and wealth range, with the next tier's threshold."""
    return tiers.tier_ladder(tiered, "wealth").select(
        "tier",
        index_to_label(F.col("tier"), rules.tier_labels).alias("tier_label"),
        "row_count",
        "threshold",
        F.col("max_value").alias("max_wealth"),
        index_to_label(F.col("next_tier"), rules.tier_labels).alias("next_tier_label"),
        "next_threshold",
    )


def upgrade_candidates(tiered: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` customers with the smallest wealth gap to their next tier."""
    columns = (
        "sheet_row",
        "customer_id",
        "tier_label",
        "wealth",
        "next_tier_label",
        "next_threshold",
        "gap",
    )
    candidates = top_k(tiered.select(*columns), [nulls_last("gap"), "sheet_row"], k)
    return candidates.select("place", *columns)


def find_upgrade_candidates_per_desk(tiered: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` customers per portfolio code closest to the next portfolio-wide tier."""
    columns = ("sheet_row", "customer_id", "wealth", "tier", "next_threshold", "gap")
    eligible = tiered.select("portfolio_code", *columns).dropna(
        subset=["portfolio_code", "gap"]
    )
    candidates = top_k_per_group(eligible, ["portfolio_code"], ["gap", "sheet_row"], k)
    return candidates.select("portfolio_code", "place", *columns)


def build_call_list(tiered: DataFrame) -> DataFrame:
    """Rank all customers by ascending gap. The output partitions follow the same order."""
    customer_gaps = tiered.select(
        "sheet_row", "customer_id", "tier", "next_threshold", "gap"
    )
    return with_global_row_number(
        customer_gaps, [nulls_last("gap"), "sheet_row"], "place"
    )


def compute_upgrade_reach(
    tiered: DataFrame, within_pct: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Count the customers within each percentage of the next tier's threshold and sum their gaps."""
    reach_expr = sqltext.array(
        f"""struct({int(pct)} AS within_pct,
                   count_if(100 * gap <= {pct} * next_threshold) AS reachable,
                   sum(if(100 * gap <= {pct} * next_threshold, gap, 0)) AS total_gap)"""
        for pct in within_pct
    )
    return (
        tiered.groupBy("tier", "next_threshold")
        .agg(F.count("gap").alias("tier_rows"), F.expr(reach_expr).alias("reaches"))
        .filter("tier_rows > 0")
        .select("*", F.inline("reaches"))
        .select(
            "tier",
            "within_pct",
            "next_threshold",
            "tier_rows",
            "reachable",
            "total_gap",
        )
    )


def compute_tier_mix_by_desk(tiered: DataFrame) -> DataFrame:
    """Cross-tabulate tiers and portfolio codes to show how closely they align."""
    valid_rows = tiered.filter("wealth IS NOT NULL AND portfolio_code IS NOT NULL")
    counts = valid_rows.groupBy("portfolio_code", "tier").agg(
        F.count("*").alias("row_count")
    )
    tier_totals = counts.groupBy("tier").agg(F.sum("row_count").alias("tier_rows"))
    code_window = Window.partitionBy("portfolio_code")
    return counts.join(F.broadcast(tier_totals), "tier").select(
        "portfolio_code",
        "tier",
        "row_count",
        (F.col("row_count") / F.sum("row_count").over(code_window)).alias(
            "share_of_code"
        ),
        (F.col("row_count") / F.col("tier_rows")).alias("share_of_tier"),
        (
            F.row_number().over(code_window.orderBy(F.desc("row_count"), "tier")) == 1
        ).alias("is_main"),
    )


def rank_by_wealth(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each customer's exact global wealth rank and the tier derived from it."""
    customer_wealth = customers(sheet, rules).select(
        "sheet_row", "customer_id", "wealth"
    )
    ranked = tiers.with_global_rank(
        customer_wealth, "wealth", rules.n_tiers, "sheet_row"
    )
    return ranked.withColumnRenamed("rank", "wealth_rank")


def assign_tiers_by_desk(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank and tier customers within each portfolio code, using per-desk thresholds."""
    customer_wealth = customers(sheet, rules).select(
        "sheet_row", "portfolio_code", "wealth"
    )
    ranked = tiers.assign_tiers_by_group(
        customer_wealth, ["portfolio_code"], "wealth", rules.n_tiers, "sheet_row"
    )
    return ranked.withColumnRenamed("rank", "wealth_rank").drop("wealth")


def assign_deciles(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bucket the customers into deciles of each measure in ``DECILE_COLUMNS``."""
    customer_rows = customers(sheet, rules)
    deciles = tiers.build_tier_columns(
        customer_rows, list(DECILE_COLUMNS), 10, "sheet_row"
    )
    return customer_rows.select(
        "sheet_row", *(deciles[m].alias(name) for m, name in DECILE_COLUMNS.items())
    )


def compute_wealth_concentration(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the wealth share and cumulative share per centile of customers with positive wealth."""
    funded_customers = customers(sheet, rules).filter("wealth > 0")
    centile = tiers.build_tier_columns(funded_customers, ["wealth"], 100, "sheet_row")[
        "wealth"
    ]
    cumulative_window = Window.orderBy("centile")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grand_total = F.sum("total_wealth").over(unbounded_window)
    return (
        funded_customers.groupBy(centile.alias("centile"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("wealth").alias("min_wealth"),
            F.sum("wealth").alias("total_wealth"),
        )
        .withColumn("wealth_share", F.col("total_wealth") / grand_total)
        .withColumn(
            "cumulative_share",
            F.sum("total_wealth").over(cumulative_window) / grand_total,
        )
    )


def assign_approx_tiers(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign tiers from approximate quantiles, so equal wealth always maps to the same tier."""
    customer_wealth = customers(sheet, rules).select("sheet_row", "wealth")
    quantiles = approx_quantiles(customer_wealth, ["wealth"], rules.n_tiers)["wealth"]
    cut_points = [sqltext.double(cut) for cut in quantiles]
    tier_expr = " + ".join(["1", *(f"int(wealth > {cut})" for cut in cut_points)])
    return customer_wealth.selectExpr(
        "*",
        f"{tier_expr} AS tier",
        f"get({sqltext.array(cut_points)}, tier - 1) AS upper_cut",
    )
