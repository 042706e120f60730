"""Means, variances and correlations computed by merging partial aggregates.

Each partial holds a sum of squared deviations from its own mean, and the between-partial term is
added on merge. This avoids the catastrophic cancellation of a naive sum of squares. Constant series
are detected from their min and max, because rounding error can leave a tiny nonzero variance.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.sources.storage import checkpoint
from tierwise.tasks import register_pickle_by_value

# Partial aggregates of ``value`` that ``merge_moments`` needs besides ``size``, ``lo`` and ``hi``.
PARTIAL_MOMENTS = ("avg(value) AS mean", "var_pop(value) * count(*) AS squares")


def merge_moments(partials_df: DataFrame) -> DataFrame:
    """Merge materialized partial aggregates, e.g. per bucket or class, into a row per ``series``.

    Returns:
        ``n_values``, ``n_pieces``, ``mean``, ``min_value``, ``max_value``, ``squares`` (the total
        sum of squares about the mean) and ``squares_between`` (the between-group sum of squares).
    """
    grand_means_df = partials_df.groupBy("series").agg(
        F.expr("sum(size * mean) / sum(size) AS overall")
    )
    has_variance = "min(lo) < max(hi)"
    ss_between = "sum(size * pow(mean - overall, 2))"
    return (
        partials_df.join(F.broadcast(grand_means_df), "series")
        .groupBy("series")
        .agg(
            F.expr("sum(size) AS n_values"),
            F.expr("count(*) AS n_pieces"),
            F.expr(f"if({has_variance}, max(overall), min(lo)) AS mean"),
            F.expr("min(lo) AS min_value"),
            F.expr("max(hi) AS max_value"),
            F.expr(f"if({has_variance}, sum(squares) + {ss_between}, 0) AS squares"),
            F.expr(f"if({has_variance}, {ss_between}, 0) AS squares_between"),
        )
    )


def pairwise_pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column pair over pairwise-complete rows.

    A few matrix products per Arrow batch cover all pairs at once. SQL aggregates would update each
    pair separately for every row, which is many times slower.

    Returns:
        ``series`` (the pair's index in ``itertools.combinations``), ``n_pairs`` and
        ``correlation``, for pairs with at least one complete row.
    """
    doubles_df = df.selectExpr(
        *(f"double({sqltext.name(column)})" for column in columns)
    )
    stat_names = ("mean", "squares", "lo", "hi")
    stat_fields = ", ".join(
        f"{stat}_{side} double" for side in "xy" for stat in stat_names
    )
    schema = f"series int, size bigint, products double, {stat_fields}"
    partials_df = checkpoint(
        doubles_df.mapInArrow(_compute_pair_moments, schema).filter("size > 0")
    )
    grand_means_df = partials_df.groupBy("series").agg(
        *(
            F.expr(f"sum(size * mean_{side}) / sum(size) AS overall_{side}")
            for side in "xy"
        )
    )
    correlation_sql = """CASE WHEN min(lo_x) < max(hi_x) AND min(lo_y) < max(hi_y) THEN try_divide(
        sum(products + size * dx * dy),
        sqrt(sum(squares_x + size * dx * dx)) * sqrt(sum(squares_y + size * dy * dy))) END"""
    return (
        partials_df.join(F.broadcast(grand_means_df), "series")
        .selectExpr("*", "mean_x - overall_x AS dx", "mean_y - overall_y AS dy")
        .groupBy("series")
        .agg(
            F.sum("size").alias("n_pairs"), F.expr(correlation_sql).alias("correlation")
        )
    )


def _compute_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one row of partial moments per column pair.

    Matrix entry [a, b] describes column a over the rows where column b is not missing.
    """
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        weights = is_valid.astype(float)
        column_means = (np.nansum(values, axis=1) / is_valid.sum(axis=1).clip(1))[
            :, None
        ]
        deviations = np.where(is_valid, values - column_means, 0.0)

        pair_counts = weights @ weights.T
        sums = deviations @ weights.T
        mean_shift = sums / pair_counts.clip(1)
        inf_mask = np.where(is_valid, 0.0, np.inf)
        stats = {
            "mean": column_means + mean_shift,
            "squares": (deviations * deviations) @ weights.T - sums * mean_shift,
            "lo": np.array(
                [
                    np.fmin.reduce(row + inf_mask, axis=1, initial=np.inf)
                    for row in values
                ]
            ),
            "hi": np.array(
                [
                    np.fmax.reduce(row - inf_mask, axis=1, initial=-np.inf)
                    for row in values
                ]
            ),
        }
        x, y = np.triu_indices(len(values), 1)
        yield pa.record_batch(
            {
                "series": np.arange(len(x), dtype=np.int32),
                "size": pair_counts[x, y].astype(np.int64),
                "products": (deviations @ deviations.T - sums * mean_shift.T)[x, y],
                **{f"{name}_x": matrix[x, y] for name, matrix in stats.items()},
                **{f"{name}_y": matrix[y, x] for name, matrix in stats.items()},
            }
        )


register_pickle_by_value(__name__)
