"""Tests for exact quantiles and tiers against sort-based Python reference implementations."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tierwise.operators import joins, tiers
from tierwise.operators.cuts import find_column_cut_points
from tierwise.operators.frames import create_small_df
from tierwise.operators.imputation import impute_median
from tierwise.operators.quantiles import compute_group_quantiles, quantiles

VALUES = st.lists(
    st.none()
    | st.sampled_from([0.0, -0.0, 1.0, 1.0000000000000002, 1.001])
    | st.floats(-1e300, 1e300),
    max_size=40,
)


def compute_expected_tiers(rows, num_tiers):
    """Return (id, value, rank, tier, next tier, next threshold, gap) for each (id, value) row."""
    ordered = sorted((value, key) for key, value in rows if value is not None)
    span = max(len(ordered) - 1, 1)
    tier_numbers = [
        max(1, math.ceil(Fraction(num_tiers * index, span)))
        for index in range(len(ordered))
    ]
    result = [(key, *[None] * 6) for key, value in rows if value is None]
    for index, (value, key) in enumerate(ordered):
        higher = [
            (tier, v)
            for tier, (v, _) in zip(tier_numbers, ordered)
            if tier > tier_numbers[index]
        ]
        next_tier_fields = (
            (*higher[0], higher[0][1] - value) if higher else (None, None, None)
        )
        result.append((key, value, index + 1, tier_numbers[index], *next_tier_fields))
    return result


def test_quartiles_interpolate_and_skip_missing_values(spark):
    rows = [
        (1, 1.0, None),
        (2, math.nan, None),
        (3, None, None),
        (4, None, None),
        (None,) * 3,
    ]
    df = create_small_df(spark, rows, "whole int, single double, empty double")
    assert quantiles(df, df.columns, 4) == {
        "whole": [1.75, 2.5, 3.25],
        "single": [1.0, 1.0, 1.0],
        "empty": [None, None, None],
    }
    assert impute_median(df, df.columns).collect()[-1] == (2.5, 1.0, None)


def test_cut_points_are_exact_for_extreme_distributions(spark):
    rng = np.random.default_rng(1)
    size = 50_000
    columns = {
        "money": rng.lognormal(8, 2, size).round(2),
        "adjacent_doubles": 1 + rng.integers(0, 2**14, size) * 2.0**-52,
        "nested_clusters": 7 + rng.random(size) * 10.0 ** rng.integers(-14, -2, size),
        "all_magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-323, 308, size),
        "mostly_zero": np.where(rng.random(size) < 0.88, 0, rng.normal(size=size)),
    }
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    for name, cut_points in find_column_cut_points(
        df.repartition(5), list(columns), 10
    ).items():
        ordered = np.sort(columns[name])
        positions = [decile * (size - 1) // 10 for decile in range(1, 10)]
        expected = [
            (ordered[position], ordered[position + 1]) for position in positions
        ]
        assert [(cut.value, cut.next_value) for cut in cut_points] == expected


@given(VALUES, st.sampled_from([2, 5, 10]))
@example([10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0], 5)
@example([10.0, 30.0, None], 5)
@example([0.0] * 5, 5)
@example([3.0], 5)
def test_tiers_by_cut_points_and_by_rank_match_reference(spark, values, num_tiers):
    keys = random.Random(0).sample(range(-(2**62), 2**62 - 1), len(values))
    rows = list(zip(keys, values))
    df = create_small_df(spark, rows, "id bigint, value double")
    expected = compute_expected_tiers(rows, num_tiers)
    tiered_df = df.transform(tiers.build_tier_transform(df, "value", num_tiers, "id"))
    assert_rows_equal(tiered_df, (r[:2] + r[3:] for r in expected))
    assert_rows_equal(
        tiers.with_global_rank(df, "value", num_tiers, "id"), (r[:4] for r in expected)
    )


def test_tied_values_are_split_across_tiers_in_tie_break_order(spark):
    df = spark.range(-100_000, 100_001).selectExpr(f"id * {2**45} AS id", "0 AS x")
    tier_col = tiers.build_tier_columns(df, ["x"], 4, "id")["x"]
    tier_stats_df = df.groupBy(tier_col.alias("tier")).agg(
        F.count("*"), F.max("id") / 2**45
    )
    assert_rows_equal(
        tier_stats_df,
        [(1, 50_001, -5e4), (2, 50_000, 0.0), (3, 50_000, 5e4), (4, 50_000, 1e5)],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_tiers_and_quantiles_are_computed_per_group(
    spark, many_partitions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"g{rng.randrange(40)}"]),
            key,
            rng.choice([None, 5.0, rng.uniform(5, 5.01), rng.uniform(-9, 9)]),
        )
        for key in range(400)
    ]
    df = create_small_df(spark, rows, "desk string, id bigint, x double")
    groups = {desk: [row[1:] for row in rows if row[0] == desk] for desk, _, _ in rows}

    expected_tiers = [
        (desk, *row)
        for desk in groups
        for row in compute_expected_tiers(groups[desk], 5)
    ]
    assert_rows_equal(
        tiers.assign_tiers_by_group(df, ["desk"], "x", 5, "id"),
        (r[:5] + r[6:] for r in expected_tiers),
    )

    non_null_values = {
        desk: [x for _, x in groups[desk] if x is not None] for desk in groups
    }
    expected_quartiles = [
        (desk, *np.percentile(xs, [25, 50, 75]))
        for desk, xs in non_null_values.items()
        if xs
    ]
    assert_rows_equal(
        compute_group_quantiles(df, ["desk"], "x", ["p25", "p50", "p75"]),
        expected_quartiles,
    )
