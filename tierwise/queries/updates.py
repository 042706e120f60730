"""Queries on customer updates. Merge and streaming queries replay stored updates in batches."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs.history import HistoryStore, write_month_end_snapshots
from tierwise.jobs.refresh import PortfolioStore, split_by_sent_at, refresh_portfolio
from tierwise.plans import refresh
from tierwise.plans.layout import pack_columns
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import SHEET_COLUMNS
from tierwise.sources.inputs import (
    UPDATES_TABLE,
    read_sheet,
    read_updates,
    get_table_path,
)
from tierwise.sources.storage import fresh_folder
from tierwise.streaming import crossings, customers, enrichment, penetration, quality
from tierwise.streaming.feed import replay_table

BATCHES = 3


def merge_portfolio_updates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert all updates into the stored portfolio and return it without former customers."""
    portfolio_store = PortfolioStore(spark, fresh_folder(spark, "refresh"))
    portfolio_store.start_from(read_sheet(spark, data_dir))
    for batch_df in split_by_sent_at(read_updates(spark, data_dir), BATCHES):
        portfolio_store.merge(batch_df)
    return pack_columns(portfolio_store.customers(rules))


def refresh_published_portfolio(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the updates, rerun cleaning and tiering, and publish the portfolio at a fixed path."""
    sheet_df = read_sheet(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    return pack_columns(
        refresh_portfolio(sheet_df, updates_df, fresh_folder(spark, "published"), rules)
    )


def customer_history(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the SCD Type 2 customer history, with validity periods and changed columns."""
    history_store = HistoryStore(spark, fresh_folder(spark, "history"))
    history_store.start_from(read_sheet(spark, data_dir))
    for batch_df in split_by_sent_at(read_updates(spark, data_dir), BATCHES):
        history_store.add(batch_df)
    return history_store.versions(rules).drop(
        *set(SHEET_COLUMNS) - {"customer_id", "wealth"}
    )


def month_end_portfolio_trend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize customers, investors and wealth by age band and tier as of each month end."""
    sheet_df = read_sheet(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    return write_month_end_snapshots(
        sheet_df, updates_df, fresh_folder(spark, "month-ends"), rules
    )


def tier_migration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customers by their wealth tier before and after the updates."""
    return refresh.compute_tier_migration(
        read_sheet(spark, data_dir), read_updates(spark, data_dir), rules
    )


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean and enrich streamed updates using the sheet's medians and tier thresholds."""
    sheet_df = read_sheet(spark, data_dir)
    output_dir = fresh_folder(spark, "enriched-updates")
    return enrichment.run(
        _replay_updates(spark, data_dir), sheet_df, output_dir, rules
    ).read()


def stream_latest_customer_state(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's latest state, handling late and duplicate updates."""
    output_dir = fresh_folder(spark, "customer-state")
    return customers.run(_replay_updates(spark, data_dir), output_dir, rules).rows()


def stream_product_penetration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute product penetration from each customer's latest update."""
    output_dir = fresh_folder(spark, "penetration")
    return penetration.run(_replay_updates(spark, data_dir), output_dir, rules).read()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missing values, sentinel values and late arrivals in the updates per day."""
    output_dir = fresh_folder(spark, "daily-quality")
    return quality.run(_replay_updates(spark, data_dir), output_dir, rules).rows()


def stream_tier_crossings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the updates that moved a customer's wealth up or down across a tier threshold."""
    sheet_df = read_sheet(spark, data_dir)
    output_dir = fresh_folder(spark, "crossings")
    return crossings.read_active_crossings(
        crossings.run(_replay_updates(spark, data_dir), sheet_df, output_dir, rules)
    )


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, get_table_path(data_dir, UPDATES_TABLE), BATCHES)
