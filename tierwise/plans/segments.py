"""Customer segmentation by age band and wealth tier."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.missing import fill_constant
from tierwise.functions.numeric import band, index_to_label, ratio
from tierwise.operators.frames import with_materialized_column
from tierwise.operators.profiling import aggregate_columns
from tierwise.operators.quantiles import compute_group_quantiles, compute_medians
from tierwise.operators.tiers import build_tier_columns
from tierwise.plans.cleaning import customers, age_or_null, with_filled_age
from tierwise.plans.enrichment import UNBANDED, age_band, with_investments
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import FLAGS
from tierwise.sources.storage import checkpoint
from tierwise.tasks import run_concurrently

UNTIERED = "Untiered"
ALL = "All"

# Segments are grouped by integer keys and labelled afterwards: 0 means no band or tier, -1 a total.
# The rules bound the number of segments, so tables with one row per segment are broadcast.
_SEGMENT_KEYS = ["band", "tier"]


def summarize_segments(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate metrics per segment, with subtotals per band and per tier and a grand total."""
    required_columns = (
        *_SEGMENT_KEYS,
        "customer_id",
        "wealth",
        "tenure",
        "has_investment",
    )
    segmented = checkpoint(
        with_investments(_assign_segments(sheet, rules)).select(*required_columns)
    )
    partial_aggregates = segmented.groupBy(*_SEGMENT_KEYS).agg(
        F.count("*").alias("rows"),
        F.sum("wealth").alias("wealth"),
        F.sum(F.col("tenure").cast("double")).alias("tenure"),
        F.count("tenure").alias("tenures"),
        F.sum("has_investment").alias("investors"),
    )
    metrics = (
        _expand_grouping_sets(partial_aggregates)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("coalesce(sum(wealth), 0) AS total_wealth"),
            F.expr("try_divide(sum(tenure), sum(tenures)) AS mean_tenure"),
            F.expr("sum(investors) / sum(rows) AS investor_share"),
        )
    )
    expanded_wealth = _expand_grouping_sets(segmented.select(*_SEGMENT_KEYS, "wealth"))
    median_wealth = compute_group_quantiles(
        expanded_wealth, _SEGMENT_KEYS, "wealth", ["median_wealth"]
    )
    return (
        metrics.join(
            F.broadcast(_count_distinct_customers(segmented, rules)), _SEGMENT_KEYS
        )
        .join(F.broadcast(median_wealth), _SEGMENT_KEYS, "left")
        .select(
            _band_label(rules),
            index_to_label(
                F.col("tier") + 2, (ALL, UNTIERED, *rules.tier_labels)
            ).alias("tier_label"),
            "row_count",
            "customers",
            "total_wealth",
            "median_wealth",
            "mean_tenure",
            "investor_share",
        )
    )


def compute_penetration_by_segment(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute product penetration per segment: holder rows divided by distinct customers."""
    segmented = _assign_segments(sheet, rules)
    return (
        aggregate_columns(
            segmented,
            FLAGS,
            label="product",
            by=_SEGMENT_KEYS,
            holders="count_if({0} = 1)",
        )
        .join(F.broadcast(_count_distinct_customers(segmented, rules)), _SEGMENT_KEYS)
        .select(_band_label(rules), "tier", "product", "holders", "customers")
        .withColumn("share", ratio("holders", "customers"))
    )


def compute_child_account_band_shift(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows and investors per age band, with age 0 imputed ("filled") and unchanged ("kept")."""
    customer_rows = with_investments(customers(sheet, rules))
    age_columns = {
        "filled": age_or_null(replace(rules, zero_age_is_missing=True)),
        "kept": age_or_null(replace(rules, zero_age_is_missing=False)),
    }
    medians = compute_medians(customer_rows, age_columns)
    scenarios = (
        F.struct(
            F.lit(name).alias("zero_age"),
            fill_constant(age, medians[name]).alias("age"),
        )
        for name, age in age_columns.items()
    )
    return (
        customer_rows.select("has_investment", F.inline(F.array(*scenarios)))
        .groupBy("zero_age", age_band(rules, UNBANDED).alias("age_band"))
        .agg(
            F.count("*").alias("row_count"), F.sum("has_investment").alias("investors")
        )
        .withColumn("investor_share", ratio("investors", "row_count"))
    )


def _assign_segments(sheet: DataFrame, rules: Rules) -> DataFrame:
    """Return the customers with their integer ``band`` and ``tier`` keys."""
    age_imputed, tier_columns = run_concurrently(
        sheet.sparkSession,
        lambda: with_filled_age(sheet, rules),
        lambda: build_tier_columns(
            customers(sheet, rules), ["wealth"], rules.n_tiers, "sheet_row"
        ),
    )
    key_columns = {
        "band": band(F.col("age"), rules.age_edges, range(1, len(rules.age_edges))),
        "tier": tier_columns["wealth"],
    }
    return age_imputed.withColumns(
        {name: fill_constant(column, 0) for name, column in key_columns.items()}
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for its band subtotal, its tier subtotal and the grand total."""
    for column in _SEGMENT_KEYS:
        df = df.withColumn(column, F.explode(F.array(column, F.lit(-1))))
    return df


def _count_distinct_customers(segmented: DataFrame, rules: Rules) -> DataFrame:
    """Count distinct customers per segment and total, shuffling on ``customer_id`` only once.

    Each customer is aggregated to a bitmap of the segments that their rows belong to. There are few
    distinct bitmaps, so the remaining steps run on a small table.
    """
    bits_per_band = rules.n_tiers + 1
    n_segments = len(rules.age_edges) * bits_per_band
    word_exprs = (
        f"bit_or(if(bit div 64 = {word_index}, shiftleft(1L, bit % 64), 0L))"
        for word_index in range(math.ceil(n_segments / 64))
    )
    memberships = (
        with_materialized_column(
            segmented, "bit", F.col("band") * bits_per_band + F.col("tier")
        )
        .groupBy("customer_id")
        .agg(F.expr(sqltext.array(word_exprs)).alias("bitmap"))
        .groupBy("bitmap")
        .agg(F.count("customer_id").alias("customers"))
        .withColumn("bit", F.expr(f"explode(sequence(0, {n_segments - 1}))"))
        .filter("getbit(bitmap[int(bit div 64)], bit % 64) = 1")
        .selectExpr(
            "bitmap",
            "customers",
            f"bit div {bits_per_band} AS band",
            f"bit % {bits_per_band} AS tier",
        )
    )
    distinct_memberships = _expand_grouping_sets(memberships).distinct()
    return distinct_memberships.groupBy(*_SEGMENT_KEYS).agg(
        F.sum("customers").alias("customers")
    )


def _band_label(rules: Rules) -> Column:
    return index_to_label(F.col("band") + 2, (ALL, UNBANDED, *rules.age_labels)).alias(
        "age_band"
    )
