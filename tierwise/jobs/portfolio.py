"""Jobs for validating, cleaning and enriching a loaded sheet."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.jobs.controls import reconcile_row_counts
from tierwise.operators.columns import require_columns
from tierwise.plans import cleaning, enrichment, quality, tiers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import ROW_TYPES
from tierwise.sources.published import Published
from tierwise.tasks import run_concurrently

log = logging.getLogger(__name__)


def validate_sheet(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write valid rows to ``sound_rows`` and invalid rows to ``faulty_rows``; return the latter."""
    require_columns(sheet, ROW_TYPES)
    spark = sheet.sparkSession
    validated_df = quality.with_validation_errors(sheet, rules)
    is_valid = F.size("faults") == 0
    invalid_df, valid_df = run_concurrently(
        spark,
        lambda: Published(spark, f"{output}/faulty_rows").replace(
            validated_df.filter(~is_valid)
        ),
        lambda: Published(spark, f"{output}/sound_rows").replace(
            validated_df.filter(is_valid).drop("faults")
        ),
    )
    counts = {"sound": valid_df.count(), "faulty": invalid_df.count()}
    reconcile_row_counts(sheet.count(), **counts)
    log.info("%(sound)d rows are sound and %(faulty)d are in quarantine", counts)
    return invalid_df


def clean_sheet(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the ``cleaned`` and ``non_customers`` tables and return the former."""
    require_columns(sheet, ROW_TYPES)
    table = Published(sheet.sparkSession, f"{output}/cleaned")
    cleaned_df, removed_count = run_concurrently(
        sheet.sparkSession,
        lambda: table.replace(cleaning.clean(sheet, rules)),
        lambda: quarantine_non_customers(sheet, output, rules),
    )
    reconcile_row_counts(sheet.count(), kept=cleaned_df.count(), removed=removed_count)
    return cleaned_df


def enrich_sheet(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write and return the ``enriched`` table, logging its counts, tiers and remaining nulls."""
    require_columns(sheet, ROW_TYPES)
    table = Published(sheet.sparkSession, f"{output}/enriched")
    enriched_df = table.replace(enrichment.enrich(sheet, rules))

    is_customer = cleaning.is_customer(rules)
    loaded_count, removed_count, id_count_before, id_count_after = sheet.agg(
        F.count("*"),
        F.count_if(~is_customer),
        F.count("customer_id"),
        F.count(F.when(is_customer, F.col("customer_id"))),
    ).first()
    written_count = enriched_df.count()
    reconcile_row_counts(loaded_count, enriched=written_count, removed=removed_count)
    log.info(
        "customers: %d as loaded, %d after removing non-customers",
        id_count_before,
        id_count_after,
    )
    log_audit(enriched_df, rules)
    log.info("wrote %d rows to %s", written_count, table.folder)
    return enriched_df


def quarantine_non_customers(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> int:
    """Write the rows removed by cleaning to the ``non_customers`` table and return their count."""
    table = Published(sheet.sparkSession, f"{output}/non_customers")
    removed_count = table.replace(cleaning.non_customers(sheet, rules)).count()
    log.info(
        "set aside %d rows with tenure %d", removed_count, rules.non_customer_tenure
    )
    return removed_count


def log_audit(enriched_df: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Log each tier's wealth threshold and the columns that still contain nulls."""
    tier_summary, null_counts = run_concurrently(
        enriched_df.sparkSession,
        tiers.tier_ladder(tiers.restore_tier(enriched_df, rules), rules).collect,
        enrichment.find_remaining_nulls(enriched_df).collect,
    )
    for tier in tier_summary:
        log.info(
            "%s starts at %s and has %d rows",
            tier.tier_label,
            tier.threshold,
            tier.row_count,
        )
    null_summary = ", ".join(
        f"{row.column_name} ({row.null_count})" for row in null_counts
    )
    log.info("columns that still hold nulls: %s", null_summary or "none")
