"""Tests for row-level column expressions."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tierwise import DEFAULT_RULES, Rules
from tierwise.functions import flags, missing, numeric, parsing, sqltext
from tierwise.operators.frames import create_small_df


def evaluate(spark, expression, values, sql_type):
    """Evaluate ``expression`` on a column ``x`` holding ``values`` and return the results."""
    df = create_small_df(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_parse_currency_amount_and_status(spark):
    # Synthetic amounts, several of them deliberately malformed.
    cases = {
        " €  3,406.15 ": (3406.15, "number"),
        "€ -12.50": (-12.5, "number"),
        "2.345,67 €": (2.34567, "number"),
        "\xa0€\u20095.\u3000\n": (5.0, "number"),
        "+.5e1": (5.0, "number"),
        " €   -  ": (0.0, "dash"),
        None: (0.0, "missing"),
        " €, ": (0.0, "missing"),
        "nan": (0.0, "missing"),
        **dict.fromkeys(
            "NaN|inf|1e999|12d|0x1p3|(3.50)|1 2|- 5|١٢|euro 5|.|\x1f5".split("|"),
            (0.0, "unparsed"),
        ),
    }
    amounts = evaluate(spark, parsing.parse_currency, cases, "string")
    statuses = evaluate(spark, parsing.currency_status, cases, "string")
    assert dict(zip(cases, zip(amounts, statuses))) == cases


def test_parse_currency_strips_words_before_symbols(spark):
    texts = ["EURO 1,200.5", "eu,ro 5", "US$ 7"]
    amounts = evaluate(
        spark, lambda x: parsing.parse_currency(x, ["euro", "US$"]), texts, "string"
    )
    assert amounts == [1200.5, 0.0, 7.0]


def test_parse_integer_preserves_precision(spark):
    cases = {
        "9007199254740993": 2**53 + 1,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "1.2E1": 12,
        "+5.": 5,
        "-0.0": 0,
        "9223372036854775808": None,
        "9007199254740992.5": None,
        "1.5": None,
        "1e-30": None,
        "1e30": None,
        "1e99999999999": None,
        "1e-999999999": None,
        " 1": None,
        "1\n": None,
    }
    assert (
        dict(zip(cases, evaluate(spark, parsing.parse_integer, cases, "string")))
        == cases
    )
    overflow = evaluate(
        spark, lambda x: parsing.parse_integer(x, "int"), ["2147483648"], "string"
    )
    assert overflow == [None]


def test_bands_are_right_inclusive(spark):
    cases = {
        -1.0: None,
        0.0: "Young",
        30.0: "Young",
        30.5: "Adult",
        45.0: "Adult",
        65.0: "Senior",
        120.0: "Retired",
        121.0: None,
        math.nan: None,
        None: None,
    }
    edges = DEFAULT_RULES.age_edges
    labels = DEFAULT_RULES.age_labels
    bands = evaluate(spark, lambda x: numeric.band(x, edges, labels), cases, "double")
    assert bands == list(cases.values())


@pytest.mark.parametrize("n", [1, 2, 7, 9936, 3 * 10**15 + 1])
def test_rank_to_tier_is_exact(spark, n):
    ranks = sorted(
        {min(n, 1 + (n - 1) * k // 5 + offset) for k in range(6) for offset in (0, 1)}
    )
    tiers = evaluate(
        spark, lambda x: numeric.rank_to_tier(x, F.lit(n), 5), [*ranks, None], "long"
    )
    expected = [
        max(1, math.ceil(Fraction(5 * (rank - 1), max(n - 1, 1)))) for rank in ranks
    ]
    assert tiers == [*expected, None]


def test_percentages_round_half_to_even(spark):
    def to_percent(x):
        return numeric.rounded_ratio(F.lit(1), x, digits=1, scale=100)

    assert evaluate(spark, to_percent, [16, 0], "int") == [6.2, 0.0]
    texts = evaluate(
        spark, numeric.format_percent, [1 / 32, 3 / 32, 0.075, 0.0, 25.0], "double"
    )
    assert texts == ["3.12%", "9.38%", "7.50%", "0.00%", "2500.00%"]


def test_clipped_gap_floors_at_zero_and_is_null_without_target(spark):
    gaps = evaluate(
        spark, lambda x: numeric.clipped_gap(x, F.lit(5.0)), [8.0, 2.0, None], "double"
    )
    assert gaps == [3.0, 0.0, None]


def test_missing_value_handling(spark):
    values = [0, 3, None]
    assert evaluate(spark, lambda x: missing.value_to_null(x, 0), values, "int") == [
        None,
        3,
        None,
    ]
    assert evaluate(spark, lambda x: missing.fill_constant(x, 2.5), values, "int") == [
        0,
        3,
        2.5,
    ]
    assert evaluate(spark, missing.unknown_category, values, "int") == [
        "0",
        "3",
        "unknown",
    ]
    assert evaluate(spark, numeric.threshold_flag, values, "int") == [0, 1, 0]


def test_flag_sums_and_bitmasks(spark):
    columns = ["z", "a.b", "m"]
    rows = [(2**31 - 1, 1, True), (1, None, False), (None, None, None)]
    mask = flags.bitmask_where(columns, "IS NOT NULL")
    result = create_small_df(spark, rows, "z int, `a.b` int, m boolean").select(
        flags.sum_flags(columns),
        flags.join_sorted_names(flags.bitmask_to_names(mask, columns)),
    )
    assert result.collect() == [(2**31 + 1, "a.b,m,z"), (1, "m,z"), (0, "")]
    with pytest.raises(ValueError, match="at most 63"):
        flags.bitmask_where([f"c{i}" for i in range(64)], "= 1")


def test_sql_literals_round_trip(spark):
    texts = ["it's", "back\\slash\\n", "line\nbreak", "${system:user.dir}", "100%_"]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    literals = [*map(sqltext.text, texts), *map(sqltext.double, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [*texts, *numbers]


@pytest.mark.parametrize(
    "changes",
    [
        {"age_edges": (0, 30)},
        {"age_edges": (0, 30, 30, 65, 120)},
        {"tier_labels": ("A",)},
    ],
)
def test_inconsistent_rules_are_rejected(changes):
    with pytest.raises(ValueError):
        Rules(**changes)
