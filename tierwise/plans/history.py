"""Customer version history (SCD Type 2) and month-end portfolio snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.missing import fill_constant
from tierwise.operators.joins import lookup, measure
from tierwise.operators.ranking import with_global_row_number, with_previous_value
from tierwise.operators.rows import get_latest_per_key
from tierwise.plans.cleaning import is_customer
from tierwise.plans.enrichment import UNBANDED
from tierwise.plans.refresh import RECENCY_ORDER, sheet_to_versions, updates_to_versions
from tierwise.plans.segments import UNTIERED
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import SHEET_COLUMNS
from tierwise.sources.storage import checkpoint

STATE_KEY = ("customer_id", "effective_at")
STATE_COLUMNS = (*SHEET_COLUMNS, "effective_at", "update_id")
TREND_SCHEMA = (
    "month_end date, age_band string, tier_label string, customers bigint, investors bigint,"
    " total_wealth double, total_gap double, mean_tenure double"
)

# Skew threshold: the maximum number of states for one customer processed in a single task.
STATES_PER_TASK = 50_000

_IS_VERSION = "changed_columns IS DISTINCT FROM ''"


def build_version_history(states_df: DataFrame) -> DataFrame:
    """Order each customer's full set of states by time and add the versioning columns.

    The initial state from the sheet has a null ``effective_at`` and sorts first. Updates with the
    same timestamp are deduplicated, keeping the highest ``update_id``. A state identical to the
    previous one gets a null ``version`` but is kept, because a late-arriving update may fall
    between them. Most customers need one shuffle. Skewed customers with many states are
    range-partitioned by time rather than processed in a single task.

    Returns:
        The states with ``changed_columns``, ``version`` and ``valid_to``.
    """
    states_df = states_df.select(*STATE_COLUMNS)
    counts_df = states_df.groupBy("customer_id").count()
    skewed_keys = measure(
        checkpoint(counts_df.filter(F.col("count") > STATES_PER_TASK).drop("count"))
    )
    if not skewed_keys.rows:
        return _number_with_windows(states_df)
    non_skewed_df = _number_with_windows(
        lookup(states_df, skewed_keys, ["customer_id"], "anti")
    )
    return non_skewed_df.unionByName(
        _number_with_range_sort(lookup(states_df, skewed_keys, ["customer_id"], "semi"))
    )


def versions(states_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the states that have a version, with their validity periods and all sheet columns."""
    return states_df.filter("version IS NOT NULL").select(
        "customer_id",
        "version",
        "update_id",
        F.col("effective_at").alias("valid_from"),
        "valid_to",
        is_customer(rules).alias("is_customer"),
        *(column for column in SHEET_COLUMNS if column != "customer_id"),
        "changed_columns",
    )


def month_end(timestamp_col: str) -> Column:
    """Return the last day of a timestamp's UTC month, regardless of the session time zone."""
    return F.last_day(
        F.date_from_unix_date(
            F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
        )
    )


def month_end_states(sheet: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each customer's sheet version and their latest version in each month with an update.

    A version is valid from the month end ``since`` (inclusive) to the month end ``until``
    (exclusive). A null bound is open-ended. The result is cheap to reread: conflicting versions are
    resolved once and stored, and most rows of single-state customers come straight from the sheet.
    """
    changes_df = updates_to_versions(updates_df).withColumn(
        "since", month_end("effective_at")
    )
    first_changes_df = changes_df.groupBy("customer_id").agg(
        F.min("since").alias("until")
    )
    initial_df = sheet_to_versions(sheet).join(
        first_changes_df.hint("merge"), "customer_id", "left"
    )

    sheet_ids_df = (
        sheet.select("customer_id").distinct().withColumn("in_sheet", F.lit(True))
    )
    month_window = Window.partitionBy("customer_id").orderBy("since")
    updated_df = (
        get_latest_per_key(
            changes_df.drop("in_sheet"), ["customer_id", "since"], RECENCY_ORDER
        )
        .withColumn("until", F.lead("since").over(month_window))
        .join(sheet_ids_df.hint("merge"), "customer_id", "left")
        .fillna(False, ["in_sheet"])
    )
    return initial_df.unionByName(updated_df, allowMissingColumns=True)


def get_snapshot_as_of(states_df: DataFrame, as_of_date: date) -> DataFrame:
    """Filter the output of ``month_end_states`` to each customer's version at a given month end."""
    has_started = F.col("since").isNull() | (F.col("since") <= as_of_date)
    not_expired = F.col("until").isNull() | (F.col("until") > as_of_date)
    return states_df.filter(has_started & not_expired).drop("since", "until")


def compute_segment_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate customer and investor counts, wealth, gap and mean tenure by age band and tier."""
    band = fill_constant(F.col("age_band"), UNBANDED).alias("age_band")
    tier = fill_constant(F.col("tier_label"), UNTIERED).alias("tier_label")
    return enriched.groupBy(band, tier).agg(
        F.expr("count(*) AS customers"),
        F.expr("count_if(has_investment = 1) AS investors"),
        F.expr("coalesce(sum(wealth), 0) AS total_wealth"),
        F.expr("coalesce(sum(gap), 0) AS total_gap"),
        F.expr("avg(tenure) AS mean_tenure"),
    )


def _number_with_windows(states_df: DataFrame) -> DataFrame:
    """Assign version numbers using window functions that share one shuffle and one sort."""
    window_spec = "PARTITION BY customer_id ORDER BY effective_at"
    deduped_df = get_latest_per_key(
        states_df.repartition("customer_id"), STATE_KEY, ["update_id"]
    )
    lagged_df = _pack_state(deduped_df).selectExpr(
        "*", f"lag(now) OVER ({window_spec}) AS before"
    )
    version_sql = (
        f"count_if({_IS_VERSION}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    valid_to_sql = (
        f"lead(if({_IS_VERSION}, effective_at, NULL)) IGNORE NULLS OVER ({window_spec})"
    )
    return _with_changed_columns(lagged_df).selectExpr(
        "*",
        f"if({_IS_VERSION}, {valid_to_sql}, NULL) AS valid_to",
        f"if({_IS_VERSION}, {version_sql}, NULL) AS version",
    )


def _number_with_range_sort(states_df: DataFrame) -> DataFrame:
    """Assign version numbers using range-partitioned sorts, which spread a customer over tasks."""
    deduped_df = checkpoint(get_latest_per_key(states_df, STATE_KEY, ["update_id"]))
    lagged_df = with_previous_value(
        _pack_state(deduped_df), ["customer_id"], ["effective_at"], "now", "before"
    )
    diff_df = checkpoint(_with_changed_columns(lagged_df))

    is_version = F.expr(_IS_VERSION)
    numbered_df = with_global_row_number(diff_df.filter(is_version), STATE_KEY, "place")
    offsets_df = numbered_df.groupBy("customer_id").agg(F.min("place").alias("first"))
    next_versions_df = numbered_df.selectExpr(
        "customer_id", "place - 1 AS place", "effective_at AS valid_to"
    )
    return (
        lookup(numbered_df, offsets_df, ["customer_id"])
        .join(next_versions_df.hint("merge"), ["customer_id", "place"], "left")
        .withColumn("version", F.expr("place - first + 1"))
        .drop("place", "first")
        .unionByName(diff_df.filter(~is_version), allowMissingColumns=True)
    )


def _pack_state(states_df: DataFrame) -> DataFrame:
    return states_df.select(
        *STATE_KEY, "update_id", F.struct(*SHEET_COLUMNS).alias("now")
    )


def _with_changed_columns(lagged_df: DataFrame) -> DataFrame:
    """Flatten the ``now`` struct and list the columns that differ from ``before``."""
    diff_exprs = (
        f"if(now.{column} <=> before.{column}, NULL, {sqltext.text(column)})"
        for column in sorted(SHEET_COLUMNS)
    )
    changes_sql = f"if(before IS NULL, NULL, concat_ws(',', {', '.join(diff_exprs)})) AS changed_columns"
    value_exprs = (
        f"now.{column}" for column in SHEET_COLUMNS if column != "customer_id"
    )
    return lagged_df.selectExpr(
        "customer_id", *value_exprs, "effective_at", "update_id", changes_sql
    )
