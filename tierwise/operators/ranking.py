"""Sorting, ranking and row numbering.

An unpartitioned window, or one over a heavily skewed group, runs in a single task. Operators for
unbounded input therefore range-partition on the full sort key, which also splits heavy ties and
large groups, compute within each partition and add an offset from the preceding partitions. Spark
samples the range boundaries, so the partitions are checkpointed before offsets are computed.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.operators.joins import null_safe_join
from tierwise.sources.storage import checkpoint

Order = Sequence[Column | str]


def nulls_last(column: str, ascending: bool = True) -> Column:
    """Return a sort key that puts nulls last in either direction."""
    return F.asc_nulls_last(column) if ascending else F.desc_nulls_last(column)


def with_report_rank(report_df: DataFrame, order: Order) -> DataFrame:
    """Add a ``place`` row number to a report of bounded size, such as one row per product."""
    return report_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task emits only its local top ``k``."""
    return with_report_rank(df.orderBy(*order).limit(k), order)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``place``.

    Each partition is first limited to ``k`` rows per group, so a large group never lands in a
    single task. For small ``k``, Spark applies this limit automatically before the shuffle.
    """

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("place", row_number).filter(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), "_task", *by
        ).drop("_task")
    return limit_per_group(df, *by)


def get_partition_offset(
    partition_sizes: Mapping[int, int], partition_col: str
) -> Column:
    """Return the row count of all preceding partitions, given each non-empty partition's size."""
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return F.expr(
        f"{sqltext.array(f'{offset}L' for offset in offsets)}[{sqltext.name(partition_col)}]"
    )


def with_global_row_number(
    df: DataFrame, order: Order, output_col: str, total: str | None = None
) -> DataFrame:
    """Add a 1-based global row number in ``order`` to a table of any size, using one shuffle.

    The result is sorted by ``order`` both across and within partitions. ``total`` optionally names
    a column for the total row count.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = row_count + 1 - first_id
        row_count += size
    new_cols = {
        output_col: F.expr(
            f"_id + {sqltext.array(f'{offset}L' for offset in offsets)}[_slice]"
        )
    }
    if total:
        new_cols[total] = F.lit(row_count).cast("bigint")
    return sorted_df.withColumns(new_cols).drop("_slice", "_id")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums per group, including the current row. ``order`` must have no ties.

    ``totals`` maps each output column to its source column, which must not contain nulls.
    """
    partitioned_df = df.repartitionByRange(*by, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    offset_cols = {name: f"_carried_{index}" for index, name in enumerate(totals)}

    # Only a partition's first group can start in an earlier one, so each has at most one offset row.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", *by)
        .agg(
            *(
                F.sum(totals[name]).alias(offset_col)
                for name, offset_col in offset_cols.items()
            )
        )
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(preceding_window)
                for offset_col in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {
        name: F.sum(totals[name]).over(running_window)
        + F.coalesce(offset_col, F.lit(0))
        for name, offset_col in offset_cols.items()
    }
    joined_df = null_safe_join(
        partitioned_df, F.broadcast(offsets_df), ["_slice", *by], "left"
    )
    return joined_df.withColumns(new_cols).drop("_slice", *offset_cols.values())


def with_average_ranks(
    counts_df: DataFrame, by: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Add the average rank of each value's tied rows to a table of distinct value counts.

    ``ranks`` maps each output column to the column holding the row count per value.
    """
    average_ranks = {
        rank_col: F.col(rank_col) - (F.col(count_col) - 1) / 2
        for rank_col, count_col in ranks.items()
    }
    return with_running_totals(counts_df, by, [value_col], ranks).withColumns(
        average_ranks
    )


def with_previous_value(
    df: DataFrame, by: Sequence[str], order: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the ``lag`` of ``column`` within each group, without moving a group to a single task."""
    numbered_df = with_global_row_number(df, [*by, *order], "_position")
    lagged_df = numbered_df.select(
        *by, F.expr("_position + 1 AS _position"), F.col(column).alias(output_col)
    ).hint("merge")
    return null_safe_join(numbered_df, lagged_df, ["_position", *by], "left").drop(
        "_position"
    )
