"""Upsert customer updates into the portfolio.

A customer's latest update is the one with the greatest effective time, then the greatest id. Taking
a maximum makes the merge idempotent and independent of the order and batching of updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.missing import fill_constant
from tierwise.operators.columns import nan_to_null
from tierwise.operators.rows import get_latest_per_key
from tierwise.operators.tiers import build_tier_columns
from tierwise.plans.cleaning import is_customer
from tierwise.plans.enrichment import enrich
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import SHEET_COLUMNS
from tierwise.sources.storage import checkpoint

RECENCY_ORDER = ("effective_at", "update_id")


def with_effective_time(updates: DataFrame) -> DataFrame:
    """Add ``effective_at``, which is ``changed_at`` with a fallback to ``sent_at``."""
    return nan_to_null(updates).withColumn(
        "effective_at", F.coalesce("changed_at", "sent_at")
    )


def filter_keyed_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null ``customer_id`` and add the effective time."""
    return with_effective_time(updates.filter("customer_id IS NOT NULL"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each customer."""
    keyed_updates = filter_keyed_updates(updates).drop("changed_at", "sent_at")
    return get_latest_per_key(keyed_updates, "customer_id", RECENCY_ORDER)


def sheet_to_versions(sheet: DataFrame) -> DataFrame:
    """Convert each customer's last sheet row to a baseline version that any update supersedes."""
    keyed_rows = nan_to_null(sheet.filter("customer_id IS NOT NULL"))
    return get_latest_per_key(keyed_rows, "customer_id", ["sheet_row"]).selectExpr(
        *SHEET_COLUMNS,
        "timestamp(NULL) AS effective_at",
        "bigint(NULL) AS update_id",
        "true AS in_sheet",
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert updates with a non-null ``customer_id`` to the stored version schema."""
    return filter_keyed_updates(updates).selectExpr(
        *SHEET_COLUMNS, *RECENCY_ORDER, "false AS in_sheet"
    )


def winning_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate stored versions, keeping the latest for each customer.

    Former customers are kept as tombstones, so a late-arriving older update cannot reinstate them.
    """
    return get_latest_per_key(
        versions, "customer_id", RECENCY_ORDER, in_sheet=F.max("in_sheet")
    )


def with_origin(latest_versions: DataFrame) -> DataFrame:
    """Select each version's sheet columns, its ``origin`` and its source ``update_id``."""
    origin_expr = "if(update_id IS NULL, 'sheet', if(in_sheet, 'updated', 'inserted'))"
    return latest_versions.selectExpr(
        *SHEET_COLUMNS, f"{origin_expr} AS origin", "update_id"
    )


def get_current_portfolio(
    latest_versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the current customers with their ``origin`` and ``update_id``."""
    return with_origin(latest_versions.filter(is_customer(rules)))


def enrich_current_portfolio(
    latest_versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean and re-tier the current customers. Former customers are excluded from all medians."""
    return enrich_by_customer(get_current_portfolio(latest_versions, rules), rules)


def enrich_by_customer(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Enrich the output of ``with_origin``, breaking ties by ``customer_id``."""
    enriched = enrich(df.withColumn("sheet_row", F.col("customer_id")), rules)
    lineage_columns = ("origin", "update_id")
    return enriched.select(
        *enriched.drop("sheet_row", *lineage_columns).columns, *lineage_columns
    )


def compute_tier_migration(
    sheet: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign tiers before and after the updates, and count the transitions between tiers.

    Absent customers, non-customers and customers with null wealth get tier 0 and count as wealth 0.
    """
    wealth = F.when(is_customer(rules), F.col("wealth")).alias("wealth")
    baseline = nan_to_null(sheet.filter("customer_id IS NOT NULL"))
    versions = baseline.select("customer_id", wealth, "sheet_row").unionByName(
        filter_keyed_updates(updates).select("customer_id", wealth, *RECENCY_ORDER),
        allowMissingColumns=True,
    )
    wealth_snapshots = checkpoint(
        versions.groupBy("customer_id").agg(
            F.max_by("wealth", "sheet_row").alias("before"),
            F.max_by("wealth", F.struct(*RECENCY_ORDER, "sheet_row")).alias("after"),
        )
    )
    tier_columns = build_tier_columns(
        wealth_snapshots, ["before", "after"], rules.n_tiers, "customer_id"
    )
    group_keys = (
        fill_constant(tier, 0).alias(f"tier_{snapshot}")
        for snapshot, tier in tier_columns.items()
    )
    return wealth_snapshots.groupBy(*group_keys).agg(
        F.expr("count(*) AS customers"),
        F.expr("sum(coalesce(after, 0) - coalesce(before, 0)) AS wealth_change"),
    )
