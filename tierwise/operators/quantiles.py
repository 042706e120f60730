"""Medians and other quantiles. Exact quantiles ignore nulls and use linear interpolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.columns import Measures, to_long
from tierwise.operators.cuts import (
    CutPoint,
    find_column_cut_points,
    find_group_cut_points,
)

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def quantiles(
    df: DataFrame, measures: Measures, parts: int, cells: DataFrame | None = None
) -> dict[str, list[float | None]]:
    """Compute the exact quantiles 1/parts, 2/parts, ... of each measure; all None if it is empty.

    ``cells`` is the precomputed result of ``compute_bucket_stats``, if available.
    """
    return {
        name: [_interpolate(cut, parts) for cut in cuts] or [None] * (parts - 1)
        for name, cuts in find_column_cut_points(
            df, measures, parts, cells=cells
        ).items()
    }


def approx_quantiles(
    df: DataFrame, measures: Measures, parts: int
) -> dict[str, list[float | None]]:
    """Approximate the quantiles 1/parts, 2/parts, ... of each measure in a single pass."""
    probabilities = [part / parts for part in range(1, parts)]
    quantiles_expr = F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    estimates = dict(
        to_long(df, measures).groupBy("series").agg(quantiles_expr).collect()
    )
    return {
        name: estimates.get(series_id, [None] * (parts - 1))
        for series_id, name in enumerate(measures)
    }


def compute_medians(
    df: DataFrame, measures: Measures, exact: bool = True
) -> dict[str, float | None]:
    """Return the median of each measure, or None if it has no values."""
    medians = (quantiles if exact else approx_quantiles)(df, measures, 2)
    return {name: median for name, (median,) in medians.items()}


def compute_group_quantiles(
    df: DataFrame, by: Sequence[str], column: str, output_cols: Sequence[str]
) -> DataFrame:
    """Compute evenly spaced exact quantiles, one per output column, for each group with values.

    For example, one output column yields the median and three yield the quartiles.
    """
    parts = len(output_cols) + 1
    weight = f"((n - 1) * part % {parts} / {parts})"
    quantile = F.expr(f"""if({weight} = 0 OR value = next_value, value,
               (1 - {weight}) * value + {weight} * next_value)""")
    aggregates = (
        F.max(F.when(F.col("part") == part, quantile)).alias(name)
        for part, name in enumerate(output_cols, 1)
    )
    return find_group_cut_points(df, by, column, parts).groupBy(*by).agg(*aggregates)


def _interpolate(cut: CutPoint, parts: int) -> float:
    weight = (cut.n - 1) * cut.part % parts / parts
    if weight == 0 or cut.value == cut.next_value:
        return cut.value
    return (1 - weight) * cut.value + weight * cut.next_value
