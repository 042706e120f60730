"""Jobs that incrementally refresh a stored portfolio by merging batches of updates."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.columns import require_columns
from tierwise.plans import refresh
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import ROW_TYPES, UPDATE_TYPES
from tierwise.sources.keyed import KeyedTable
from tierwise.sources.published import Published
from tierwise.sources.storage import checkpoint_to_parquet
from tierwise.tasks import run_concurrently

log = logging.getLogger(__name__)


class PortfolioStore:
    """Manages the ``portfolio`` and ``updates_without_id`` tables in an output folder.

    Merge cost scales with batch size, and the previous portfolio stays readable until the commit.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.versions = KeyedTable(
            spark, f"{output}/portfolio", "customer_id", refresh.winning_versions
        )
        self.quarantine = KeyedTable(spark, f"{output}/updates_without_id", "update_id")

    def start_from(self, sheet: DataFrame) -> None:
        """Overwrite the portfolio with each customer's last sheet row."""
        require_columns(sheet, ROW_TYPES)
        self.versions.replace(refresh.sheet_to_versions(sheet))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Batches may arrive out of order, overlap or be replayed."""
        require_columns(updates, UPDATE_TYPES)
        run_concurrently(
            updates.sparkSession,
            lambda: self.quarantine.upsert(updates.filter("customer_id IS NULL")),
            lambda: self.versions.upsert(refresh.updates_to_versions(updates)),
        )

    def customers(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Read the current portfolio, with one row per customer."""
        return refresh.get_current_portfolio(self.versions.rows(), rules)


def refresh_portfolio(
    sheet: DataFrame, updates: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply all updates, rerun cleaning and tiering, and publish the portfolio to ``path``.

    If nothing is published there yet, the sheet's customers are published first so that readers
    have a version available while the updates are merged.
    """
    require_columns(sheet, ROW_TYPES)
    require_columns(updates, UPDATE_TYPES)
    dataset = Published(sheet.sparkSession, path)
    base_df = checkpoint_to_parquet(
        refresh.sheet_to_versions(sheet), "starting-portfolio"
    )
    if not dataset.exists():
        initial_df = dataset.replace(
            refresh.enrich_by_customer(refresh.with_origin(base_df), rules)
        )
        log.info("the first edition has %d rows", initial_df.count())
    merged_df = refresh.winning_versions(
        base_df.unionByName(refresh.updates_to_versions(updates))
    )
    refreshed_df = dataset.replace(
        refresh.enrich_current_portfolio(
            checkpoint_to_parquet(merged_df, "merged"), rules
        )
    )
    log.info("the refreshed edition has %d rows", refreshed_df.count())
    return refreshed_df


def split_by_sent_at(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of updates into equal ``sent_at`` intervals, oldest first."""
    sent_micros = F.unix_micros("sent_at")
    min_micros, max_micros = updates.agg(F.min(sent_micros), F.max(sent_micros)).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // num_batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval - 1)
        )
        yield updates.filter(F.col("sent_at").between(*bounds))
