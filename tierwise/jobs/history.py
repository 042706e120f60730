"""Jobs that maintain customer version history (SCD Type 2) and month-end portfolio snapshots."""

import logging
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.columns import require_columns
from tierwise.operators.frames import create_small_df, union_all
from tierwise.operators.joins import filter_by_keys
from tierwise.operators.rows import get_latest_per_key
from tierwise.plans import history, refresh
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import ROW_TYPES, UPDATE_TYPES
from tierwise.sources.keyed import KeyedTable
from tierwise.sources.published import Published
from tierwise.sources.storage import checkpoint_to_parquet
from tierwise.tasks import run_concurrently

log = logging.getLogger(__name__)

MAX_CONCURRENT_MONTHS = 3


class HistoryStore:
    """Manages the ``customer_history`` table in an output folder.

    Each batch writes a new revision of its customers' states. Other customers are not rewritten.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.states = KeyedTable(
            spark, f"{output}/customer_history", "customer_id", _get_latest_revision
        )

    def start_from(self, sheet: DataFrame) -> None:
        """Overwrite the history, using each customer's last sheet row as their first version."""
        require_columns(sheet, ROW_TYPES)
        initial_df = refresh.sheet_to_versions(sheet).selectExpr(
            *history.STATE_COLUMNS,
            "string(NULL) AS changed_columns",
            "timestamp(NULL) AS valid_to",
            "1L AS version",
            "0 AS revision",
        )
        self.states.replace(initial_df)

    def add(self, updates: DataFrame) -> None:
        """Upsert a batch, correcting validity periods for late updates. Batches may overlap or repeat."""
        require_columns(updates, UPDATE_TYPES)
        incoming_df = refresh.updates_to_versions(updates).select(
            *history.STATE_COLUMNS
        )
        existing_df = filter_by_keys(
            self.states.read().select(*incoming_df.columns), incoming_df, "customer_id"
        )
        revision = F.lit(self.states.current_writes()[-1].number)
        history_df = history.build_version_history(existing_df.unionByName(incoming_df))
        self.states.upsert(history_df.withColumn("revision", revision))

    def versions(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Read every version of every customer."""
        return history.versions(self.states.rows(), rules)


def write_month_end_snapshots(
    sheet: DataFrame, updates: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish an enriched snapshot for each month with updates and return the segment totals.

    Each snapshot is written to ``month_ends/month_end=<date>`` and overwritten on rerun. Versions
    are resolved once for all months; each month then selects its own and computes its own medians
    and tiers.
    """
    require_columns(sheet, ROW_TYPES)
    require_columns(updates, UPDATE_TYPES)
    spark = sheet.sparkSession
    changes_df = refresh.updates_to_versions(updates)
    month_end = history.month_end("effective_at")
    states = checkpoint_to_parquet(
        history.month_end_states(sheet, updates), "month-end-states"
    )

    def publish_snapshot(snapshot_date: date) -> DataFrame:
        enriched_df = Published(
            spark, f"{output}/month_ends/month_end={snapshot_date}"
        ).replace(
            refresh.enrich_current_portfolio(
                history.get_snapshot_as_of(states, snapshot_date), rules
            )
        )
        log.info(
            "the portfolio had %d customers on %s", enriched_df.count(), snapshot_date
        )
        return history.compute_segment_totals(enriched_df).withColumn(
            "month_end", F.lit(snapshot_date)
        )

    totals = [create_small_df(spark, [], history.TREND_SCHEMA)]
    for date_rows in batched(
        sorted(changes_df.select(month_end).distinct().collect()), MAX_CONCURRENT_MONTHS
    ):
        totals += run_concurrently(
            spark,
            *(
                partial(publish_snapshot, snapshot_date)
                for (snapshot_date,) in date_rows
            ),
        )
    return union_all(totals)


def _get_latest_revision(states: DataFrame) -> DataFrame:
    return get_latest_per_key(states, history.STATE_KEY, ["revision"])
