"""Detect when a customer's wealth crosses a published tier threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.operators.joins import lookup
from tierwise.operators.ranking import with_previous_value
from tierwise.operators.rows import get_latest_per_key
from tierwise.plans.cleaning import is_customer
from tierwise.plans.refresh import RECENCY_ORDER, filter_keyed_updates
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.keyed import KeyedTable
from tierwise.sources.tables import VersionedTable
from tierwise.streaming.baseline import get_or_create_thresholds
from tierwise.streaming.runner import run_available_now
from tierwise.streaming.state import with_previous_updates

# History files are sorted by bucket, so Parquet statistics let reads skip other buckets' pages.
HISTORY_BUCKETS = 1024


def run(
    updates: DataFrame, sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> KeyedTable:
    """Incrementally update the ``tier_crossings`` table. Read it with ``read_active_crossings``.

    The state store holds each customer's latest update, which is enough for in-order updates.
    A late update is ordered against ``tier_history``, reading only that customer's bucket. It may
    be a crossing itself, and may add, change or retract the crossing of the following update. Only
    those two rows are written.
    """
    spark = updates.sparkSession
    thresholds = get_or_create_thresholds(sheet, output, rules)
    crossings = KeyedTable(
        spark, f"{output}/tier_crossings", "update_id", _get_latest_revisions
    )
    history = VersionedTable(spark, f"{output}/tier_history")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        incoming_df = batch_df.filter("NOT remembered").drop("remembered")
        # Write crossings first, because they depend on the history as it was before this batch.
        if not crossings.has(tag):
            crossings.upsert(
                _compute_revisions(incoming_df, _get_known_updates(batch_df, history)),
                tag,
            )
        history.append(
            incoming_df.withColumn("bucket", _history_bucket()).sortWithinPartitions(
                "bucket"
            ),
            tag,
        )

    tiered_df = (
        filter_keyed_updates(updates)
        .filter(is_customer(rules) & F.col("wealth").isNotNull())
        .select(
            "customer_id",
            *RECENCY_ORDER,
            thresholds.tier(F.col("wealth")).alias("tier"),
            "wealth",
        )
    )
    run_available_now(
        with_previous_updates(tiered_df, "tier"),
        f"{crossings.folder}/progress",
        write_batch,
    )
    return crossings


def read_active_crossings(crossings: KeyedTable) -> DataFrame:
    """Read the crossings that have not been retracted by a late update."""
    return (
        crossings.rows()
        .filter("previous.tier != tier")
        .selectExpr(
            "update_id",
            "customer_id",
            "effective_at",
            "previous.tier AS from_tier",
            "tier AS to_tier",
            "wealth",
        )
    )


def _history_bucket() -> Column:
    return F.pmod(F.hash("customer_id"), F.lit(HISTORY_BUCKETS))


def _get_known_updates(batch_df: DataFrame, history: VersionedTable) -> DataFrame:
    """Return the batch's state store rows, plus the history of buckets with late updates."""
    recency = F.struct(*RECENCY_ORDER)
    is_from_state = F.col("remembered")
    is_late = F.min(F.when(~is_from_state, recency)) <= F.max(
        F.when(is_from_state, recency)
    )
    late_df = (
        batch_df.groupBy("customer_id").agg(is_late.alias("is_late")).filter("is_late")
    )
    known = batch_df.filter(is_from_state).drop("remembered")
    if buckets := ", ".join(
        str(row[0]) for row in late_df.select(_history_bucket()).distinct().collect()
    ):
        return known.unionByName(
            history.read().filter(f"bucket IN ({buckets})").drop("bucket")
        )
    return known


def _compute_revisions(batch_df: DataFrame, known: DataFrame) -> DataFrame:
    """Return new updates that change tier, and known updates whose predecessor is a new update.

    Of the history before a customer's earliest update in the batch, only the latest row matters.
    Those rows share one ``slot``, so partial aggregation reduces them to it before the shuffle.
    """
    step_expr = "struct(effective_at, update_id, tier, wealth) AS step"
    timeline_df = batch_df.selectExpr(
        "customer_id", "update_id AS slot", step_expr, "true AS is_new"
    )
    affected_customers_df = batch_df.groupBy("customer_id").agg(
        F.min("effective_at").alias("since")
    )
    slot_expr = "if(effective_at < since, NULL, update_id)"
    affected_history_df = lookup(known, affected_customers_df, ["customer_id"], "inner")
    timeline_df = timeline_df.union(
        affected_history_df.selectExpr("customer_id", slot_expr, step_expr, "false")
    )
    deduplicated_df = (
        timeline_df.groupBy("customer_id", "slot")
        .agg(F.max("step").alias("step"), F.bool_and("is_new").alias("is_new"))
        .select("customer_id", "step.*", "is_new")
        .withColumn("step", F.struct(*RECENCY_ORDER, "tier", "is_new"))
    )
    return (
        with_previous_value(
            deduplicated_df, ["customer_id"], RECENCY_ORDER, "step", "previous"
        )
        .filter("if(is_new, previous.tier != tier, previous.is_new)")
        .drop("step", "is_new")
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revision with the most recent predecessor for each update.

    Late data can only move an update's predecessor forward in time, so that revision is current.
    """
    return get_latest_per_key(revisions, "update_id", ["previous"])
