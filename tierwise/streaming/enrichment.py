"""Clean and enrich the stream of customer updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.plans import cleaning
from tierwise.plans.enrichment import age_band, with_investments
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.tables import VersionedTable
from tierwise.streaming.baseline import (
    TierThresholds,
    get_or_create_fill_values,
    get_or_create_thresholds,
)
from tierwise.streaming.runner import run_available_now
from tierwise.streaming.state import deduplicate_updates
from tierwise.tasks import run_concurrently


def enrich_updates(
    updates: DataFrame,
    fill_values: cleaning.FillValues,
    thresholds: TierThresholds,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean customer updates and add the age band, tier and wealth gap to the next tier."""
    wealth = F.col("wealth")
    cleaned_df = with_investments(cleaning.clean_with(updates, fill_values, rules))
    return cleaned_df.withColumn("tier", thresholds.tier(wealth)).select(
        "update_id",
        "customer_id",
        "age",
        "income",
        "spend",
        "n_investments",
        age_band(rules).alias("age_band"),
        "tier",
        (thresholds.next_threshold(F.col("tier")) - wealth).alias("gap"),
    )


def run(
    updates: DataFrame, sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> VersionedTable:
    """Append each update once to ``enriched_updates``, or to ``non_customer_updates``."""
    spark = updates.sparkSession
    enriched = VersionedTable(spark, f"{output}/enriched_updates")
    quarantine = VersionedTable(spark, f"{output}/non_customer_updates")
    fill_values, thresholds = run_concurrently(
        spark,
        lambda: get_or_create_fill_values(sheet, output, rules),
        lambda: get_or_create_thresholds(sheet, output, rules),
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            spark,
            lambda: enriched.append(
                batch_df.filter("leaver IS NULL").drop("leaver"), tag
            ),
            lambda: quarantine.append(
                batch_df.filter("leaver IS NOT NULL").select("leaver.*"), tag
            ),
        )

    # Only non-customer rows carry all their columns through the shuffle.
    non_customers_df = cleaning.non_customers(updates, rules).selectExpr(
        "update_id", "struct(*) AS leaver"
    )
    combined_df = enrich_updates(updates, fill_values, thresholds, rules).unionByName(
        non_customers_df, allowMissingColumns=True
    )
    run_available_now(
        deduplicate_updates(combined_df), f"{enriched.folder}/progress", write_batch
    )
    return enriched
