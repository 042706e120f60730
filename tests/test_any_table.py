"""Tests for public operators on arbitrary tables with NaNs, fractional flags or dense baskets."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal
from tierwise.functions.flags import sum_flags
from tierwise.operators import baskets, charts, indicators, profiling, tiers
from tierwise.operators.frames import create_small_df


@pytest.fixture
def with_nan(spark):
    rows = [(1, "a", 10.0), (2, "a", math.nan), (3, "a", 30.0)]
    return create_small_df(spark, rows, "id bigint, desk string, x double")


def test_nan_gets_null_rank_and_tier(with_nan):
    expected = [(1, 1, 1), (2, None, None), (3, 2, 5)]
    for ranked_df in (
        tiers.with_global_rank(with_nan, "x", 5, "id"),
        tiers.assign_tiers_by_group(with_nan, ["desk"], "x", 5, "id"),
    ):
        assert_rows_equal(ranked_df.select("id", "rank", "tier"), expected)


def test_histogram_excludes_nan(with_nan):
    histogram_df = charts.compute_grouped_histogram(with_nan, "x", [], max_bins=2)
    assert_rows_equal(histogram_df, [(1, 10.0, 20.0, 1), (2, 20.0, 30.0, 1)])


def test_density_grid_excludes_nan(with_nan):
    assert_rows_equal(charts.compute_density_grid(with_nan, "id", "x", 5), [(0, 1, 2)])
    assert_rows_equal(charts.compute_density_grid(with_nan, "x", "id", 50), [(0, 0, 2)])


def test_value_frequencies_exclude_nan(with_nan):
    shares_df = profiling.compute_value_frequencies(with_nan, ["x"]).select(
        "category", "share"
    )
    assert_rows_equal(shares_df, [("10.0", 0.5), ("30.0", 0.5)])


def test_indicator_totals_preserve_fractional_values(spark):
    flags_df = create_small_df(spark, zip([1.0, 1.5, 0.5, math.nan]), "held double")
    assert_rows_equal(
        indicators.compute_indicator_totals(flags_df, ["held"]),
        [("held", 3.0, 1, 1, 2)],
    )


def test_sum_flags_skips_nan_and_rejects_fractions(spark):
    flags_df = create_small_df(
        spark, [(math.nan, True), (2.0, None)], "a double, b boolean"
    )
    assert_rows_equal(flags_df.select(sum_flags(["a", "b"])), [(1,), (2,)])
    with pytest.raises(Exception, match="flag a is no whole number"):
        flags_df.selectExpr("a / 4 AS a").select(sum_flags(["a"])).collect()


def test_frequent_itemsets_on_dense_baskets_match_brute_force(spark):
    rng = random.Random(3)
    products = [f"p{i:02d}" for i in range(16)]
    rows = [(1,) * 14 + (0, 0)] * 200
    rows += [tuple(int(rng.random() < 0.1) for _ in products) for _ in range(9800)]
    support_counts = Counter()
    for flags, count in Counter(rows).items():
        basket = [product for product, flag in zip(products, flags) if flag]
        for size in range(2, len(basket) + 1):
            support_counts.update(
                dict.fromkeys(map(",".join, combinations(basket, size)), count)
            )
    baskets_df = create_small_df(
        spark, rows, ", ".join(f"{product} int" for product in products)
    )
    itemsets_df = baskets.find_frequent_itemsets(
        baskets_df, products, Fraction(5, 1000)
    )
    assert_rows_equal(
        itemsets_df.select("bundle", "holders"),
        [pair for pair in support_counts.items() if pair[1] >= 50],
    )
