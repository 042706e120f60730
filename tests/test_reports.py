"""Tests for report operators and business rules, using inputs small enough to verify by hand."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_table_equal
from tests.samples import make_sheet
from tierwise import Rules
from tierwise.operators import (
    association,
    charts,
    columns,
    evaluation,
    joins,
    profiling,
)
from tierwise.operators.frames import create_small_df
from tierwise.plans import (
    cleaning,
    distributions,
    enrichment,
    layout,
    products,
    segments,
    tiers,
)
from tierwise.sources.inputs import read_sheet

CATALOG_SCHEMA = "product string, product_family string, in_report boolean"


def test_imputes_scores_before_and_income_after_filtering_non_customers(spark):
    rows = [
        {"tenure": 1, "score_savings": 1.0, "income": 1.0, "age": 20.0},
        {"tenure": None, "score_savings": 3.0, "income": 3.0, "age": 41.0},
        {"tenure": 9999, "score_savings": 50.0, "income": 50.0, "age": 90.0},
        {"tenure": 3, "score_savings": math.nan, "age": 0.0},
    ]
    cleaned_df = cleaning.clean(make_sheet(spark, rows))
    assert_rows_equal(
        cleaned_df.select("sheet_row", "score_savings", "income", "age"),
        [(1, 1.0, 1.0, 20.0), (2, 3.0, 3.0, 41.0), (4, 3.0, 2.0, 30.5)],
    )


def test_enrich_applies_custom_rules(spark):
    rules = Rules(
        non_customer_tenure=-1,
        age_edges=(0, 17, 120),
        age_labels=("Minor", "Adult"),
        tier_labels=("Low", "High"),
        zero_age_is_missing=False,
        currency_words=("euro",),
        income_by_level=True,
        label_unknown_households=True,
    )
    rows = [
        {
            "tenure": 9999,
            "age": 0.0,
            "wealth": 1.0,
            "income_level": 1,
            "spend_text": "euro 5",
        },
        {
            "age": 40.0,
            "wealth": 4.0,
            "income_level": 1,
            "income": 10.0,
            "household_size": 2,
        },
        {"age": 50.0, "income_level": 2, "income": 90.0},
        {"tenure": -1},
    ]
    enriched_df = enrichment.enrich(make_sheet(spark, rows), rules)
    checked_columns = (
        "age_band",
        "spend",
        "income",
        "income_missing",
        "household_size",
        "tier_label",
        "gap",
    )
    assert_rows_equal(
        enriched_df.select(*checked_columns),
        [
            ("Minor", 5.0, 10.0, 1, "unknown", "Low", 3.0),
            ("Adult", 0.0, 10.0, 0, "2", "High", None),
            ("Adult", 0.0, 90.0, 0, "unknown", None, None),
        ],
    )
    tier_summary_df = tiers.tier_ladder(tiers.restore_tier(enriched_df, rules), rules)
    assert_rows_equal(
        tier_summary_df.select("tier", "next_tier_label"), [(1, "High"), (2, None)]
    )


def test_segment_summary_counts_distinct_customers_with_many_tiers(spark):
    rules = Rules(tier_labels=tuple(f"T{tier}" for tier in range(1, 41)))
    rows = [
        {"customer_id": n % 3, "age": 20.0 + n // 2, "wealth": float(n)}
        for n in range(160)
    ]
    summary = segments.summarize_segments(make_sheet(spark, rows), rules).collect()
    assert len(summary) > 80
    assert all(row.customers == min(row.row_count, 3) for row in summary)


def test_penetration_counts_flags_equal_to_one_and_totals_sum_values(spark, caplog):
    rows = [
        {"customer_id": 1, "acct_child": 1, "card_plus": 2},
        {"customer_id": 1, "acct_child": 1, "card_plus": 0},
    ]
    sheet_df = make_sheet(spark, rows)
    product_names = ["acct_child", "card_plus", "acct_withdrawn"]
    catalog_df = create_small_df(
        spark, [(name, None, True) for name in product_names], CATALOG_SCHEMA
    )
    assert_rows_equal(
        products.product_penetration(sheet_df, catalog_df),
        [("acct_child", 2, 1, "200.00%", 1), ("card_plus", 0, 1, "0.00%", 2)],
    )
    assert_rows_equal(
        products.reconcile_indicator_totals(sheet_df, products=product_names),
        [("acct_child", 2, 2, 0, 0), ("card_plus", 2, 0, 0, 1)],
    )
    assert sum("acct_withdrawn" in message for message in caplog.messages) == 2


def test_new_boolean_flag_is_counted_in_its_product_family(spark):
    sheet_df = make_sheet(spark, [{"card_plus": 2}]).withColumn("card_new", F.lit(True))
    assert products.count_products_by_family(sheet_df).select(
        "n_cards", "n_families"
    ).collect() == [(3, 1)]
    assert_rows_equal(
        products.reconcile_indicator_totals(sheet_df, products=["card_new"]),
        [("card_new", 1, 1, 0, 0)],
    )


def test_describe_skips_string_columns_and_handles_special_characters_in_names(spark):
    df = create_small_df(
        spark, [(1.0, "a"), (math.nan, "b")], "`it's x.y` double, s string"
    )
    assert_rows_equal(
        profiling.describe(df), [("it's x.y", 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    )
    assert profiling.describe_by_statistic(df).columns == ["statistic", "it's x.y"]
    assert_rows_equal(
        profiling.count_nulls(df), [("it's x.y", 1, 2, "double"), ("s", 0, 2, "string")]
    )
    assert_rows_equal(profiling.get_table_shape(df), [(2, 2)])


@pytest.mark.parametrize(
    ("sql_type", "values", "expected"),
    [
        (
            "double",
            [0.0, 2.0, 10.0, None],
            [(1, 0.0, 2.0, 1), (2, 2.0, 4.0, 1), (5, 8.0, 10.0, 1)],
        ),
        ("double", [3.0, 3.0], [(1, 3.0, 3.0, 2)]),
        ("bigint", [-1, 1, 2, 9], [(1, -1, 1, 2), (2, 2, 4, 1), (4, 8, 10, 1)]),
    ],
)
def test_histogram_bins(spark, sql_type, values, expected):
    df = create_small_df(spark, [(value,) for value in values], f"x {sql_type}")
    assert_rows_equal(
        charts.compute_grouped_histogram(df, "x", [], max_bins=5), expected
    )


def test_density_grid_log_bins_include_lower_bound(spark):
    rows = [(-1.0, 1000.0), (4.9, 999.99), (5.0, 0.001), (5.0, 0.0), (None, 1.0)]
    grid_df = charts.compute_density_grid(
        create_small_df(spark, rows, "x double, y double"), "x", "y", 5
    )
    assert_rows_equal(grid_df, [(-5, 3, 1), (0, 2, 1), (5, -3, 1)])


def test_auc_matches_pairwise_concordance(spark, many_partitions):
    rng = random.Random(2)
    rows = [(y, rng.choice([None, 0, rng.randrange(30) + 5 * y])) for y in [0, 1] * 150]
    scores = [
        [x for label, x in rows if label == target and x is not None]
        for target in (1, 0)
    ]
    concordance = [(a > b) + (a == b) / 2 for a, b in product(*scores)]
    assert_rows_equal(
        evaluation.roc_auc(
            create_small_df(spark, rows, "label int, x int"), ["x"], "label"
        ),
        [("x", len(scores[0]), len(scores[1]), sum(concordance) / len(concordance))],
    )


def test_stddev_and_correlation_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(3)
    x = 1e10 + rng.integers(0, 1000, 30_000)
    y = x + rng.integers(0, 1000, len(x))
    df = create_small_df(spark, zip(x, y), "x double, y double").repartition(5)
    (pair,) = association.compute_pearson_correlations(df, ["x", "y"]).collect()
    assert pair.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-8)
    assert profiling.describe(df, ["x"]).first().std == pytest.approx(
        x.std(ddof=1), rel=1e-8
    )


def test_rank_correlation_is_unchanged_without_broadcast_joins(
    spark, awkward_dir, monkeypatch
):
    sheet_df = read_sheet(spark, awkward_dir)
    expected = distributions.compute_wealth_rank_correlation(sheet_df).toArrow()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    rescaled_df = sheet_df.withColumn("wealth", F.cbrt("wealth"))
    assert_table_equal(
        distributions.compute_wealth_rank_correlation(rescaled_df), expected
    )


def test_require_columns_reports_all_schema_errors(spark):
    df = create_small_df(spark, [], "age string, tenure bigint")
    with pytest.raises(
        columns.SchemaError, match="age is string, not double; wealth is absent"
    ):
        columns.require_columns(
            df, {"age": "double", "tenure": "bigint", "wealth": "double"}
        )


def test_pack_unpack_round_trip(spark, awkward_dir):
    sheet_df = columns.nan_to_null(read_sheet(spark, awkward_dir))
    assert_table_equal(
        layout.unpack_columns(layout.pack_columns(sheet_df)).select(*sheet_df.columns),
        sheet_df,
    )
