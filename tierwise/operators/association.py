"""Correlation and class separation statistics. Missing input values must be null, not NaN."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.operators.columns import to_long
from tierwise.operators.frames import label_series
from tierwise.operators.joins import lookup, measure
from tierwise.operators.moments import PARTIAL_MOMENTS, pairwise_pearson, merge_moments
from tierwise.operators.ranking import with_average_ranks
from tierwise.sources.storage import checkpoint


def compute_pearson_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null."""
    columns = sorted(columns)
    pairs = combinations(columns, 2)
    schema = "column_a string, column_b string"
    return label_series(pairwise_pearson(df, columns), pairs, schema, zero=["n_pairs"])


def compute_spearman_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute each column's Spearman correlation with ``target``, using average ranks for ties.

    Only distinct values are ranked. Each column's ranks are joined to the rows and then aggregated
    by target value, so the target's own ranks never have to be joined back.
    """
    value_columns = [f"value_{series}" for series in range(len(columns))]
    values_df = df.selectExpr(
        *(f"double({sqltext.name(column)})" for column in (target, *columns))
    )
    values_df = values_df.toDF("target", *value_columns).filter("target IS NOT NULL")
    non_null_counts = values_df.agg(*map(F.count, value_columns)).first()

    # x is a column's rank and y is the target's. Both are centred on the mean rank, (n + 1) / 2.
    centred_rank = f"rank - {sqltext.array(sqltext.double((n + 1) / 2) for n in non_null_counts)}[series]"
    counts_df = to_long(values_df, value_columns).groupBy("series", "value").count()
    x_ranks_df = with_average_ranks(counts_df, ["series"], "value", {"rank": "count"})
    x_ranks_df = checkpoint(x_ranks_df.withColumn("x", F.expr(centred_rank)))
    y_ranks_df = _compute_target_ranks(values_df, x_ranks_df, len(columns)).withColumn(
        "y", F.expr(centred_rank)
    )
    report_df = (
        y_ranks_df.selectExpr(
            "series", "count", "x_sum * y AS xy", "count * y * y AS yy"
        )
        .unionByName(
            x_ranks_df.selectExpr("series", "count * x * x AS xx"),
            allowMissingColumns=True,
        )
        .groupBy("series")
        .agg(
            F.expr("sum(count) AS n_pairs"),
            F.expr("try_divide(sum(xy), sqrt(sum(xx)) * sqrt(sum(yy))) AS correlation"),
        )
    )
    return label_series(report_df, zip(columns), "measure string", zero=["n_pairs"])


def compute_class_separation(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute eta squared: the share of each column's variance explained by the ``label`` classes.

    Rows with a null label are excluded. The result is null for a constant column.
    """
    agg_exprs = (
        "count(*) AS size",
        "min(value) AS lo",
        "max(value) AS hi",
        *PARTIAL_MOMENTS,
    )
    long_df = to_long(
        df.filter(F.col(label).isNotNull()), columns, [F.col(label).alias("label")]
    )
    class_stats_df = checkpoint(
        long_df.groupBy("series", "label").agg(*map(F.expr, agg_exprs))
    )
    report_df = merge_moments(class_stats_df).selectExpr(
        "series",
        "n_values",
        "n_pieces AS n_classes",
        "try_divide(squares_between, squares) AS separation",
    )
    return label_series(
        report_df, zip(columns), "column_name string", zero=["n_values", "n_classes"]
    )


def _compute_target_ranks(
    values_df: DataFrame, x_ranks_df: DataFrame, n_series: int
) -> DataFrame:
    """Return the target ``rank``, row ``count`` and ``x_sum`` per ``series`` and target value.

    The data stays in wide format until the end, so the target is shuffled and sorted only once.
    """
    series_ids, joined_df = range(n_series), values_df
    for i in series_ids:
        ranks_df = x_ranks_df.filter(f"series = {i}").selectExpr(
            f"value AS value_{i}", f"x AS x_{i}"
        )
        joined_df = lookup(
            joined_df, measure(ranks_df), [f"value_{i}"], same_keys=values_df
        )
    per_target_df = joined_df.groupBy("target").agg(
        *(F.count(f"x_{i}").alias(f"count_{i}") for i in series_ids),
        *(F.sum(f"x_{i}").alias(f"x_sum_{i}") for i in series_ids),
    )
    ranked_df = with_average_ranks(
        per_target_df, [], "target", {f"rank_{i}": f"count_{i}" for i in series_ids}
    )
    stack_args = ", ".join(f"{i}, rank_{i}, count_{i}, x_sum_{i}" for i in series_ids)
    return ranked_df.selectExpr(
        f"stack({n_series}, {stack_args}) AS (series, rank, count, x_sum)"
    )
