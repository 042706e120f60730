"""Daily data quality metrics for updates: missing values, sentinel values and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.plans.refresh import with_effective_time
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import SCORES
from tierwise.sources.keyed import KeyedTable
from tierwise.streaming.runner import run_available_now
from tierwise.streaming.state import deduplicate_updates

SECONDS_PER_DAY = 24 * 60 * 60


def run(updates: DataFrame, output: str, rules: Rules = DEFAULT_RULES) -> KeyedTable:
    """Upsert metrics into ``daily_quality``. Late updates count toward their effective UTC date."""
    metrics = {
        "n_updates": "true",
        "n_late": f"unix_micros(sent_at) - unix_micros(changed_at) > {SECONDS_PER_DAY * 10**6}",
        "n_no_id": "customer_id IS NULL",
        "n_sentinel": f"tenure = {rules.non_customer_tenure}",
        "n_zero_age": "age = 0",
        "n_no_income": "income IS NULL",
        "n_no_scores": f"coalesce({', '.join(SCORES)}) IS NULL",
    }
    epoch_day = f"int(floor(unix_seconds(effective_at) / {SECONDS_PER_DAY}))"
    indicators_df = with_effective_time(updates).selectExpr(
        "update_id",
        f"date_from_unix_date({epoch_day}) AS change_day",
        *(f"if({condition}, 1L, 0L) AS {name}" for name, condition in metrics.items()),
    )

    def aggregate_by_day(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("change_day").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    table = KeyedTable(
        updates.sparkSession, f"{output}/daily_quality", "change_day", aggregate_by_day
    )
    run_available_now(
        deduplicate_updates(indicators_df), f"{table.folder}/progress", table.upsert
    )
    return table
