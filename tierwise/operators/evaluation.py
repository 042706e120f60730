"""Evaluation metrics for binary classification with 0/1 labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.numeric import ratio
from tierwise.operators.columns import to_long
from tierwise.operators.frames import label_series
from tierwise.operators.profiling import aggregate_columns
from tierwise.operators.ranking import with_average_ranks

# Decision threshold: probabilities above this are predicted as label 1.
THRESHOLD = 0.5


def roc_auc(df: DataFrame, score_cols: Sequence[str], label_col: str) -> DataFrame:
    """Compute the exact ROC AUC of each score column, counting ties as half.

    Uses rank sums to avoid a pairwise join. Missing scores are excluded per column, and ``auc`` is
    null unless both classes occur in the remaining rows.

    Returns:
        ``score`` (the column name), ``positives``, ``negatives`` and ``auc``.
    """
    counts_df = (
        to_long(df, score_cols, [F.col(label_col).alias("label")])
        .groupBy("series", "value")
        .agg(F.count("*").alias("size"), F.sum("label").alias("positives"))
    )
    metrics_df = (
        with_average_ranks(counts_df, ["series"], "value", {"mean_rank": "size"})
        .groupBy("series")
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(size - positives) AS negatives"),
            F.expr(
                "try_divide(sum(positives * mean_rank), sum(positives)) AS positive_rank"
            ),
        )
        .withColumn(
            "auc", F.expr("try_divide(positive_rank - (positives + 1) / 2, negatives)")
        )
        .drop("positive_rank")
    )
    return label_series(
        metrics_df, zip(score_cols), "score string", zero=["positives", "negatives"]
    )


def classification_report(
    df: DataFrame, probability_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and ROC AUC per model column and label."""
    confusion_df = aggregate_columns(
        df.withColumn("_positive", F.col(label_col) == 1),
        probability_cols,
        label="model",
        hits=f"count_if(_positive AND {{0}} > {THRESHOLD})",
        misses=f"count_if(_positive AND {{0}} <= {THRESHOLD})",
        false_alarms=f"count_if(NOT _positive AND {{0}} > {THRESHOLD})",
        rejections=f"count_if(NOT _positive AND {{0}} <= {THRESHOLD})",
    )
    per_label_sql = """stack(2, 0, rejections, misses, false_alarms, 1, hits, false_alarms, misses)
                   AS (label, true_pos, false_pos, false_neg)"""
    auc_df = roc_auc(df, probability_cols, label_col).selectExpr(
        "score AS model", "auc AS roc_auc"
    )
    support = F.expr("true_pos + false_neg")
    predicted = F.expr("true_pos + false_pos")
    return (
        confusion_df.selectExpr("model", per_label_sql)
        .join(F.broadcast(auc_df), "model")
        .select(
            "model",
            "label",
            support.alias("support"),
            "true_pos",
            "false_pos",
            "false_neg",
            ratio("true_pos", predicted).alias("precision"),
            ratio("true_pos", support).alias("recall"),
            ratio(2 * F.col("true_pos"), support + predicted).alias("f1"),
            "roc_auc",
        )
    )
