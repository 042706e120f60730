"""Compute exact quantile cut points of a column without a global sort.

Cut point ``k`` of ``parts`` lies just after zero-based position ``floor(k * (n - 1) / parts)`` of
the sorted values. The two adjacent values give the interpolated quantile ``k / parts``, and the
rows up to it are exactly tiers 1 to ``k``. Medians, quartiles and wealth tiers all build on this.

The first pass builds a histogram with fixed logarithmic buckets (the ``cell`` column), and uses
cumulative counts to find the bucket containing each cut point. Later passes subdivide only those
buckets, until the cut point is at the end of its bucket or the bucket has one distinct value. Ages
and scores usually take one pass and monetary amounts two. Equal values always share a bucket; if
their rows must be ordered, the bucket is subdivided on a tie-break column in the same way.

Only per-bucket aggregates are shuffled, whereas Spark's built-in ``percentile`` would collect every
distinct value of a column in a single task.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.operators.columns import Measures, to_long
from tierwise.operators.frames import create_small_df, union_all
from tierwise.operators.joins import lookup, measure
from tierwise.sources.storage import checkpoint

NUM_SUB_BUCKETS = 2**14

# Buckets are 0.2% wide and monotonic in the value. The 750 offset keeps the log of the smallest
# double positive. The full double range spans 1.5 million buckets, monetary amounts about 10,000.
_BUCKET_EXPR = (
    "if(value = 0, 0L, floor(signum(value) * (ln(abs(value)) + 750) * 512)) AS cell"
)

# Small buckets are split into individual rows. Larger ones are split into equal-width ranges of the
# value or, if all values are equal, of the tie-break column.
_SUB_BUCKET_EXPR = (
    f"""CASE WHEN size <= {NUM_SUB_BUCKETS} OR lo = hi THEN value
             ELSE floor((value - lo) / (hi - lo) * {NUM_SUB_BUCKETS}) END AS sub""",
    f"""CASE WHEN size <= {NUM_SUB_BUCKETS} THEN tie
             WHEN lo = hi THEN tie div (tie_hi div {NUM_SUB_BUCKETS} - tie_lo div {NUM_SUB_BUCKETS} + 1)
             ELSE 0 END AS tie_sub""",
)

_BUCKET_AGGREGATES = (
    "count(*) AS size",
    "min(value) AS lo",
    "max(value) AS hi",
    "min(tie) AS tie_lo",
    "max(tie) AS tie_hi",
)


class CutPoint(NamedTuple):
    """A quantile boundary in ``n`` sorted values. Rows up to ``(value, tie)`` inclusive precede it.

    ``next_value`` is the first value after the boundary, and is None only if ``n`` is 1.
    """

    part: int
    n: int
    value: float
    tie: int
    next_value: float | None


def compute_bucket_stats(
    df: DataFrame,
    measures: Measures,
    tie_break: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute the first-pass histogram: ``size``, ``lo`` and ``hi`` per ``series`` and ``cell``.

    ``extra`` lists additional SQL aggregates of ``value`` to compute in the same pass.
    """
    return _aggregate_buckets(
        _bucketize(df, measures, tie_break), ["series", "cell"], extra
    )


def find_column_cut_points(
    df: DataFrame,
    measures: Measures,
    parts: int,
    tie_break: str | None = None,
    cells: DataFrame | None = None,
) -> dict[str, list[CutPoint]]:
    """Return the ``parts - 1`` sorted cut points of each measure, or none if it has no values.

    All measures share each pass, and later passes read only the unresolved ones. Each pass collects
    just one row per cut point to the driver.

    Args:
        tie_break: A unique, non-null integer column that orders equal values.
        cells: The precomputed result of ``compute_bucket_stats``, if available.
    """
    names = list(measures)
    cut_points: dict[str, list[CutPoint]] = {name: [] for name in names}
    if cells is None:
        cells = compute_bucket_stats(df, measures, tie_break)
    searches_df = _init_searches(cells, ["series"], parts)
    values_df = None
    with ExitStack() as cleanup:
        while True:
            unresolved = []
            for row in searches_df.collect():
                if row.settled:
                    cut = CutPoint(row.part, row.n, row.hi, row.tie_hi, row.next_value)
                    cut_points[names[row.series]].append(cut)
                else:
                    unresolved.append(row)
            if not unresolved:
                return {name: sorted(cuts) for name, cuts in cut_points.items()}

            unresolved_df = F.broadcast(
                create_small_df(df.sparkSession, unresolved, searches_df.schema)
            )
            if values_df is None:
                values_df = _bucketize_subset(
                    df, measures, {row.series for row in unresolved}, tie_break
                )
                if tie_break and max(row.size for row in unresolved) > NUM_SUB_BUCKETS:
                    # Ties in large buckets need more passes; cache to avoid rescanning the table.
                    values_df = values_df.join(
                        unresolved_df, ["series", "cell"], "semi"
                    ).persist()
                    cleanup.callback(values_df.unpersist)
            searches_df = _refine_searches(
                values_df.join(unresolved_df, ["series", "cell"]), ["series"]
            )


def find_group_cut_points(
    df: DataFrame, by: Sequence[str], column: str, parts: int
) -> DataFrame:
    """Find the cut points of one column within each group that has values.

    The search state stays in a DataFrame, so high-cardinality and skewed groups are supported.

    Returns:
        The ``by`` columns, plus ``part``, ``n``, ``value`` and ``next_value`` as in ``CutPoint``.
    """
    keys = [f"group_{index}" for index in range(len(by))]
    values_df = _bucketize(
        df, [column], keep=[F.col(name).alias(key) for name, key in zip(by, keys)]
    )
    passes = [
        checkpoint(
            _init_searches(_aggregate_buckets(values_df, [*keys, "cell"]), keys, parts)
        )
    ]
    while (unresolved := measure(passes[-1].filter("NOT settled"))).rows:
        candidates_df = lookup(values_df, unresolved, [*keys, "cell"], "inner")
        passes.append(checkpoint(_refine_searches(candidates_df, keys)))
    group_cols = (F.col(key).alias(name) for name, key in zip(by, keys))
    resolved_df = union_all(passes).filter("settled")
    return resolved_df.select(
        *group_cols, "part", "n", F.col("hi").alias("value"), "next_value"
    )


def _bucketize(
    df: DataFrame,
    measures: Measures,
    tie_break: str | None = None,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Unpivot to one row per value, with its ``series``, ``tie`` and first-pass ``cell``."""
    tie_col = (F.col(tie_break) if tie_break else F.lit(0)).cast("bigint").alias("tie")
    return to_long(df, measures, [*keep, tie_col]).selectExpr("*", _BUCKET_EXPR)


def _bucketize_subset(
    df: DataFrame, measures: Measures, series_ids: set[int], tie_break: str | None
) -> DataFrame:
    """Bucketize a subset of the measures, preserving their original series IDs."""
    selected: Measures = [
        name for index, name in enumerate(measures) if index in series_ids
    ]
    if isinstance(measures, Mapping):
        selected = {name: measures[name] for name in selected}
    original_id = F.expr(f"array({', '.join(map(str, sorted(series_ids)))})[series]")
    return _bucketize(df, selected, tie_break).withColumn("series", original_id)


def _aggregate_buckets(
    df: DataFrame, group_exprs: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(*map(F.expr, group_exprs)).agg(
        *map(F.expr, (*_BUCKET_AGGREGATES, *extra))
    )


def _init_searches(cells: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Initialize the search for each cut point with the first-pass bucket that contains it."""
    if parts < 2:
        raise ValueError("cutting needs at least two parts")
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY cell"
    cumulative_df = cells.selectExpr(
        "*",
        f"sum(size) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n",
        f"sum(size) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - size AS earlier",
        f"lead(lo) OVER ({window_spec}) AS above",
    ).selectExpr("*", f"explode(sequence(1, {parts - 1})) AS part")
    return _select_target_buckets(
        cumulative_df, keys, f"(n - 1) * part div {parts} - earlier", "above"
    )


def _refine_searches(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each search, already joined to its first-pass bucket's values, to a sub-bucket."""
    in_range_df = candidates_df.filter(
        "value BETWEEN lo AND hi AND tie BETWEEN tie_lo AND tie_hi"
    )
    buckets_df = _aggregate_buckets(
        in_range_df,
        [*keys, "part", "n", "cell", "position", "above", *_SUB_BUCKET_EXPR],
    )
    window_spec = f"PARTITION BY {', '.join(keys)}, part ORDER BY sub, tie_sub"
    cumulative_df = buckets_df.selectExpr(
        "*",
        f"sum(size) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - size AS earlier",
        f"lead(lo) OVER ({window_spec}) AS following",
    )
    return _select_target_buckets(
        cumulative_df, keys, "position - earlier", "coalesce(following, above)"
    )


def _select_target_buckets(
    cells: DataFrame, keys: Sequence[str], offset_sql: str, next_lo_sql: str
) -> DataFrame:
    """Filter to the bucket that contains each cut point.

    The cut point follows the value at ``offset_sql`` among the bucket's ``size`` values, and
    ``next_lo_sql`` is the first value after the bucket.
    """
    is_last = f"{offset_sql} = size - 1"
    return cells.filter(f"{offset_sql} >= 0 AND {offset_sql} < size").selectExpr(
        *keys,
        *("part", "n", "cell", "size", "lo", "hi", "tie_lo", "tie_hi"),
        f"{offset_sql} AS position",
        f"{next_lo_sql} AS above",
        f"{is_last} OR (lo = hi AND tie_lo = tie_hi) AS settled",
        f"if({is_last}, {next_lo_sql}, hi) AS next_value",
    )
