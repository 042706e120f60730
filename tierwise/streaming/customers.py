"""Maintain each customer's current state from late, duplicate and out-of-order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.flags import sum_flags
from tierwise.operators.rows import get_latest_per_key
from tierwise.plans.cleaning import is_customer
from tierwise.plans.refresh import RECENCY_ORDER, filter_keyed_updates
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import INVESTMENTS
from tierwise.sources.keyed import KeyedTable
from tierwise.streaming.runner import run_available_now
from tierwise.streaming.state import deduplicate_updates


def run(updates: DataFrame, output: str, rules: Rules = DEFAULT_RULES) -> KeyedTable:
    """Upsert each micro-batch into the ``customer_state`` table. Former customers are retained."""
    states = filter_keyed_updates(updates).select(
        "customer_id",
        "update_id",
        "effective_at",
        is_customer(rules).alias("is_customer"),
        "wealth",
        sum_flags(INVESTMENTS).alias("n_investments"),
    )
    spark = updates.sparkSession
    table = KeyedTable(
        spark, f"{output}/customer_state", "customer_id", _get_latest_state
    )
    deduplicated_df = deduplicate_updates(states).withColumn("n_updates", F.lit(1))
    run_available_now(deduplicated_df, f"{table.folder}/progress", table.upsert)
    return table


def _get_latest_state(states: DataFrame) -> DataFrame:
    return get_latest_per_key(
        states, "customer_id", RECENCY_ORDER, n_updates=F.sum("n_updates")
    )
