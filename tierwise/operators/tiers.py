"""Rank-based tiers of near-equal size, with the threshold and gap to the next tier.

Equal values are ordered by a tie-break column, so they may fall in different tiers. Null and NaN
values get a null rank and tier.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.missing import is_not_missing
from tierwise.functions.numeric import clipped_gap, rank_to_tier
from tierwise.operators.cuts import CutPoint, find_column_cut_points
from tierwise.operators.joins import lookup
from tierwise.operators.ranking import with_global_row_number

Transform = Callable[[DataFrame], DataFrame]


def build_tier_columns(
    df: DataFrame, value_cols: Sequence[str], n_tiers: int, tie_break_col: str
) -> dict[str, Column]:
    """Build an expression per value column that assigns each row a tier from 1 to ``n_tiers``.

    The tiers match ``with_global_rank``, but rows are only compared with the cut points, which
    avoids ranking or shuffling them. ``tie_break_col`` must be a unique, non-null integer column.
    """
    cuts = find_column_cut_points(df, value_cols, n_tiers, tie_break_col)
    return {
        column: _build_tier_expr(column, tie_break_col, cuts[column])
        for column in value_cols
    }


def build_tier_transform(
    df: DataFrame, value_col: str, n_tiers: int, tie_break_col: str
) -> Transform:
    """Compute the cut points of ``df`` and return a transform that assigns its rows to tiers.

    The transform adds ``tier``, ``next_tier``, ``next_threshold`` and ``gap`` without a shuffle.
    The next tier is the next non-empty one, and its threshold is its minimum value. For the top
    tier, the next tier, threshold and gap are null.
    """
    cuts = find_column_cut_points(df, [value_col], n_tiers, tie_break_col)[value_col]
    cuts_with_next = [cut for cut in cuts if cut.next_value is not None]
    next_tiers = sqltext.array(
        str(_get_tier_after_cut(cut, n_tiers)) for cut in cuts_with_next
    )
    thresholds = sqltext.array(sqltext.double(cut.next_value) for cut in cuts_with_next)
    threshold = F.expr(f"double(get({thresholds}, tier - 1))")
    next_tier_cols = {
        "next_tier": F.expr(f"int(get({next_tiers}, tier - 1))"),
        "next_threshold": threshold,
        "gap": clipped_gap(threshold, F.col(value_col)),
    }
    return lambda input_df: input_df.withColumn(
        "tier", _build_tier_expr(value_col, tie_break_col, cuts)
    ).withColumns(next_tier_cols)


def with_global_rank(
    df: DataFrame, value_col: str, n_tiers: int, tie_break_col: str
) -> DataFrame:
    """Add each row's exact ascending ``rank``, starting at 1, and the corresponding ``tier``."""
    has_value = is_not_missing(F.col(value_col))
    ranked_df = with_global_row_number(
        df.filter(has_value), [value_col, tie_break_col], "rank", total="_n"
    )
    tiered_df = ranked_df.withColumn(
        "tier", rank_to_tier(F.col("rank"), F.col("_n"), n_tiers)
    )
    return tiered_df.drop("_n").unionByName(
        df.filter(~has_value), allowMissingColumns=True
    )


def tier_ladder(
    tiered_df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarize each non-empty ``tier``, per group if ``group_cols`` is given.

    Returns:
        The group columns, ``tier``, ``row_count``, ``threshold`` (the minimum value),
        ``max_value``, ``next_tier`` and ``next_threshold``.
    """
    tier_window = Window.partitionBy(*group_cols).orderBy("tier")
    return (
        tiered_df.filter("tier IS NOT NULL")
        .groupBy(*group_cols, "tier")
        .agg(
            F.count("*").alias("row_count"),
            F.min(value_col).alias("threshold"),
            F.max(value_col).alias("max_value"),
        )
        .withColumn("next_tier", F.lead("tier").over(tier_window))
        .withColumn("next_threshold", F.lead("threshold").over(tier_window))
    )


def assign_tiers_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    n_tiers: int,
    tie_break_col: str,
) -> DataFrame:
    """Add ``rank``, ``tier``, ``next_threshold`` and ``gap``, computed within each group.

    All groups are numbered in one range-partitioned sort, which spreads a large group over many
    tasks. A row's rank is its 1-based offset from the first row of its group.
    """
    has_value = is_not_missing(F.col(value_col))
    numbered_df = with_global_row_number(
        df.filter(has_value), [*group_cols, value_col, tie_break_col], "_position"
    )
    group_stats_df = numbered_df.groupBy(*group_cols).agg(
        F.min("_position").alias("_first"), F.count("*").alias("_n")
    )
    tiered_df = (
        lookup(numbered_df, group_stats_df, group_cols)
        .withColumn("rank", F.expr("_position - _first + 1"))
        .withColumn("tier", rank_to_tier(F.col("rank"), F.col("_n"), n_tiers))
        .drop("_position", "_first", "_n")
    )
    thresholds_df = tier_ladder(tiered_df, value_col, group_cols).select(
        *group_cols, "tier", "next_threshold"
    )
    return (
        lookup(tiered_df, thresholds_df, [*group_cols, "tier"])
        .withColumn("gap", clipped_gap(F.col("next_threshold"), F.col(value_col)))
        .unionByName(df.filter(~has_value), allowMissingColumns=True)
    )


def _build_tier_expr(
    value_col: str, tie_break_col: str, cuts: Sequence[CutPoint]
) -> Column:
    """Build a binary search over the cut points, so 100 tiers need only seven comparisons."""
    value_sql = f"double({sqltext.name(value_col)})"
    tie_break_sql = sqltext.name(tie_break_col)

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        cut = cuts[mid - 1]
        cut_sql = sqltext.double(cut.value)
        condition = f"{value_sql} <= {cut_sql}"
        if cut.value == cut.next_value:
            condition += (
                f" AND ({value_sql} < {cut_sql} OR {tie_break_sql} <= {cut.tie}L)"
            )
        return f"if({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(
        f"if({value_sql} IS NULL OR isnan({value_sql}), NULL, {build_search_sql(1, len(cuts) + 1)})"
    )


def _get_tier_after_cut(cut: CutPoint, n_tiers: int) -> int:
    """Return the tier of the first row after a cut. Small inputs may leave some tiers empty."""
    position = (cut.n - 1) * cut.part // n_tiers + 1
    return -(-n_tiers * position // (cut.n - 1))
