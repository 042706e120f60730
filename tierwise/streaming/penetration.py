"""Incrementally update product penetration as customers add products, drop them or churn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.flags import holdings_bitmask
from tierwise.functions.numeric import ratio
from tierwise.operators.frames import union_all
from tierwise.operators.rows import get_latest_per_key
from tierwise.plans.cleaning import is_customer
from tierwise.plans.refresh import RECENCY_ORDER, filter_keyed_updates
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import FLAGS
from tierwise.sources.tables import VersionedTable
from tierwise.streaming.runner import run_available_now
from tierwise.streaming.state import with_previous_updates

# Sentinel ``basket`` value for a former customer.
_LEFT = -1


def run(
    updates: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> VersionedTable:
    """Publish the ``live_penetration`` table after each micro-batch.

    Only deltas for the batch's customers are applied, so other customers are never read. The state
    store holds the holdings bitmask (``basket``) that each customer was last counted with.
    """
    report = VersionedTable(updates.sparkSession, f"{output}/live_penetration")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if not report.has(tag):
            previous_totals = [report.read().drop("share")] if report.exists() else []
            deltas = _count_holders(batch_df.filter("remembered"), -1), _count_holders(
                _latest(batch_df), 1
            )
            report.replace(_aggregate_counts(*deltas, *previous_totals), tag)

    holdings = (
        F.when(is_customer(rules), holdings_bitmask(FLAGS))
        .otherwise(_LEFT)
        .alias("basket")
    )
    stream = filter_keyed_updates(updates).select(
        "customer_id", *RECENCY_ORDER, holdings
    )
    run_available_now(
        with_previous_updates(stream, "basket"),
        f"{report.folder}/progress",
        write_batch,
    )
    return report


def _latest(holdings_df: DataFrame) -> DataFrame:
    return get_latest_per_key(holdings_df, "customer_id", RECENCY_ORDER)


def _count_holders(holdings_df: DataFrame, sign: int) -> DataFrame:
    """Count holders per product and total customers, multiplied by ``sign`` to form a delta."""
    count_exprs = (
        f"'{flag}', count_if(getbit(basket, {bit}) = 1)"
        for bit, flag in enumerate(FLAGS)
    )
    return (
        holdings_df.filter(F.col("basket") != _LEFT)
        .selectExpr(
            f"map({', '.join(count_exprs)}) AS holders", "count(basket) AS customers"
        )
        .selectExpr("explode(holders) AS (product, holders)", "customers")
        .selectExpr(
            "product",
            f"{sign} * holders AS holders",
            f"{sign} * customers AS customers",
        )
    )


def _aggregate_counts(*count_dfs: DataFrame) -> DataFrame:
    return (
        union_all(count_dfs)
        .groupBy("product")
        .agg(F.sum("holders").alias("holders"), F.sum("customers").alias("customers"))
        .withColumn("share", ratio("holders", "customers"))
    )
