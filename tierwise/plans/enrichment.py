"""Derived columns of the customer table: investments, age band, tier and gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.flags import sum_flags
from tierwise.functions.missing import fill_constant
from tierwise.functions.numeric import band, index_to_label, threshold_flag
from tierwise.operators.frames import with_materialized_column
from tierwise.operators.profiling import count_nulls
from tierwise.operators.tiers import Transform, build_tier_transform
from tierwise.plans.cleaning import clean, customers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import INVESTMENTS
from tierwise.tasks import run_concurrently

UNBANDED = "Unbanded"


def age_band(rules: Rules = DEFAULT_RULES, default: str | None = None) -> Column:
    """Return the band label for ``age``, or ``default`` if the age is missing or out of range."""
    return fill_constant(band(F.col("age"), rules.age_edges, rules.age_labels), default)


def with_investments(df: DataFrame) -> DataFrame:
    """Add ``n_investments``, the sum of the investment flags, and ``has_investment``."""
    counts_df = with_materialized_column(df, "n_investments", sum_flags(INVESTMENTS))
    return counts_df.withColumn(
        "has_investment", threshold_flag(F.col("n_investments"))
    )


def build_wealth_tier_transform(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> Transform:
    """Build a transform that tiers the sheet's customers by wealth, breaking ties by ``sheet_row``.

    Returns:
        A transform that adds ``tier``, ``tier_label``, ``next_tier_label``, ``next_threshold``
        and ``gap`` to those customers' raw or cleaned rows.
    """
    add_tiers = build_tier_transform(
        customers(sheet, rules), "wealth", rules.n_tiers, "sheet_row"
    )
    tier_cols = (
        "tier",
        index_to_label(F.col("tier"), rules.tier_labels).alias("tier_label"),
        index_to_label(F.col("next_tier"), rules.tier_labels).alias("next_tier_label"),
        "next_threshold",
        "gap",
    )
    return lambda df: add_tiers(df).select(df["*"], *tier_cols)


def enrich(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the sheet and add the seven derived columns.

    Medians and tier cut points are computed up front from a few narrow columns. The returned plan
    is just a filter and projection, so the wide rows are never shuffled.
    """
    cleaned_df, add_tiers = run_concurrently(
        sheet.sparkSession,
        lambda: clean(sheet, rules),
        lambda: build_wealth_tier_transform(sheet, rules),
    )
    features_df = with_investments(cleaned_df).withColumn("age_band", age_band(rules))
    return add_tiers(features_df).drop("tier")


def find_remaining_nulls(enriched_df: DataFrame) -> DataFrame:
    """List the columns of an enriched table that still contain nulls. Empty if there are none."""
    data_df = enriched_df.drop("sheet_row")
    return (
        count_nulls(data_df)
        .filter("null_count > 0")
        .select(
            "column_name",
            "null_count",
            F.col("row_count").alias("final_rows"),
            F.lit(len(data_df.columns)).alias("final_columns"),
        )
    )
