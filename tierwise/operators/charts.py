"""Binning and sampling that reduce large tables to a size suitable for plotting."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierwise.functions.missing import is_not_missing
from tierwise.functions.numeric import deterministic_uniform
from tierwise.operators.joins import lookup
from tierwise.operators.ranking import top_k_per_group


def compute_density_grid(df: DataFrame, x: str, y: str, x_width: int) -> DataFrame:
    """Count rows per grid cell of a scatter plot with a logarithmic y axis.

    Rows with non-positive ``y`` are excluded because a log axis cannot show them.

    Returns:
        ``<x>_from``, ``<y>_power`` (base-10 exponent of the cell's lower bound) and ``row_count``.
    """
    x_from = F.floor(F.col(x) / x_width).cast("double") * x_width
    return (
        df.filter(is_not_missing(F.col(x)) & is_not_missing(F.col(y)) & (F.col(y) > 0))
        .groupBy(
            F.floor(x_from).alias(f"{x}_from"),
            F.floor(F.log10(y)).cast("int").alias(f"{y}_power"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def compute_grouped_histogram(
    df: DataFrame, x: str, group_cols: Sequence[str], max_bins: int = 25
) -> DataFrame:
    """Count the non-missing values of ``x`` per group, in equal-width bins shared by all groups.

    Integer columns use an integer bin width, with ``bin_to`` as the inclusive upper bound.

    Returns:
        ``group_cols``, ``bin`` (1-based), ``bin_from``, ``bin_to`` and ``row_count``.
    """
    valid_df = df.filter(is_not_missing(F.col(x)))
    lo, hi = (bound or 0 for bound in valid_df.agg(F.min(x), F.max(x)).first())
    offset, bin_number = F.col(x) - lo, F.col("bin")
    if isinstance(df.schema[x].dataType, IntegralType):
        width = F.lit(-(-(hi - lo + 1) // max_bins)).cast("bigint")
        index = F.call_function("div", offset, width)
        bin_from = lo + (bin_number - 1) * width
        bin_to = lo + bin_number * width - 1
    else:
        span = float(hi - lo)
        index = F.least(F.floor(max_bins * offset / (span or 1)), F.lit(max_bins - 1))
        bin_from, bin_to = (
            lo + edge * span / max_bins for edge in (bin_number - 1, bin_number)
        )
    return (
        valid_df.groupBy(*group_cols, (index + 1).cast("int").alias("bin"))
        .agg(F.count("*").alias("row_count"))
        .select(
            *group_cols,
            "bin",
            bin_from.alias("bin_from"),
            bin_to.alias("bin_to"),
            "row_count",
        )
    )


def stratified_sample(
    df: DataFrame, group_cols: Sequence[str], size: int, key: str, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly from each group, or all rows of a smaller group.

    Each row gets a pseudorandom value from its unique ``key`` and the lowest values are kept, so
    the sample is independent of partitioning. ``weight`` is the number of rows in the group that
    each sampled row represents.
    """
    group_sizes_df = df.groupBy(*group_cols).agg(F.count("*").alias("_group_rows"))
    # Pre-filter to likely candidates before the sort. The margin is twelve standard deviations,
    # so the probability of keeping fewer than ``size`` rows is below 1e-30.
    expected_candidates = size + 12 * math.sqrt(size) + 144
    candidates_df = (
        lookup(df, group_sizes_df, group_cols)
        .withColumn("_lot", deterministic_uniform(seed, key))
        .filter(F.col("_lot") * F.col("_group_rows") < expected_candidates)
    )
    return (
        top_k_per_group(candidates_df, group_cols, ["_lot", key], size)
        .withColumn("weight", F.greatest(F.col("_group_rows") / size, F.lit(1.0)))
        .drop("_lot", "_group_rows", "place")
    )
