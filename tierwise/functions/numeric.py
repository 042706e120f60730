"""Expressions for ratios, rounding, binning and tier assignment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions import sqltext


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int, scale: int = 1
) -> Column:
    """Return ``ratio`` times ``scale``, rounded half to even to ``digits`` decimal places."""
    factor = 10.0**digits
    return F.rint(ratio(numerator, denominator) * scale * factor) / factor


def format_percent(share: Column) -> Column:
    """Format a share as a percentage with two decimals, rounding half to even: 0.075 is "7.50%"."""
    return F.concat(
        F.call_function("format_number", share * 100, F.lit("0.00")), F.lit("%")
    )


def threshold_flag(value: Column, above: float = 0) -> Column:
    """Return 1 if the value exceeds ``above`` and 0 otherwise, including for nulls."""
    return F.when(value > above, 1).otherwise(0)


def clipped_gap(target: Column, value: Column, lower: float = 0.0) -> Column:
    """Return ``target - value``, clipped to a minimum of ``lower``; null if either is null."""
    gap = target - value
    return F.when(gap < lower, lower).otherwise(gap)


def band(value: Column, edges: Sequence[float], labels: Sequence[str | int]) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range.

    Bins include their upper edge, and the first bin also includes its lower edge.
    """
    label = F.when(value < edges[0], None)
    for upper, band_label in zip(edges[1:], labels, strict=True):
        label = label.when(value <= upper, band_label)
    return label


def rank_to_tier(rank: Column, n: Column, num_tiers: int) -> Column:
    """Bucket ranks 1..n into ``num_tiers`` equal quantile tiers. A null rank yields null.

    This differs from ``ntile``: seven rows get tiers 1, 1, 2, 3, 4, 5, 5.
    """
    span = F.greatest(n - 1, F.lit(1))
    ceiling = F.call_function("div", (rank - 1) * num_tiers + span - 1, span)
    return F.when(rank == 1, 1).otherwise(ceiling).cast("int")


def index_to_label(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based index, or null if the index is out of range."""
    return F.get(F.expr(sqltext.array(map(sqltext.text, labels))), index - 1).cast(
        "string"
    )


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash the seed and key to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / 2.0**53
