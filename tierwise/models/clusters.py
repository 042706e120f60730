"""K-means clustering for behavioural segments and wealth tiers."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.models.features import with_deterministic_layout
from tierwise.operators.quantiles import quantiles
from tierwise.plans.cleaning import customers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import SCORES
from tierwise.sources.storage import checkpoint


def cluster_by_scores(
    sheet_df: DataFrame, rules: Rules = DEFAULT_RULES, k: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Cluster customers with k-means on their eleven scores.

    Returns:
        The customers with a 1-based ``segment`` and the ``distance`` to its centroid (both null if
        a score is missing), and a profile with each segment's size and mean scores.
    """
    scores_df = customers(sheet_df, rules).select("sheet_row", "customer_id", *SCORES)
    has_all_scores = " AND ".join(f"{score} IS NOT NULL" for score in SCORES)
    points_df = with_deterministic_layout(scores_df.filter(has_all_scores))
    mean_exprs = [F.avg(score).alias(f"mean_{score}") for score in SCORES]
    # With many duplicates, initialisation can find fewer than k centroids. Retry with more steps.
    for init_steps in (2, 3 * k):
        kmeans = KMeans(
            k=k, seed=rules.seed, initSteps=init_steps, maxIter=25, tol=1e-3
        )
        assigned_df = _with_segment(points_df, kmeans)
        count_expr = F.count("*").alias("row_count")
        profile_df = checkpoint(
            assigned_df.groupBy("segment").agg(count_expr, *mean_exprs)
        )
        if profile_df.count() == k:
            break

    squared_distance = " + ".join(f"pow({score} - mean_{score}, 2)" for score in SCORES)
    clustered_df = assigned_df.join(F.broadcast(profile_df), "segment").selectExpr(
        "sheet_row", "customer_id", "segment", f"sqrt({squared_distance}) AS distance"
    )
    incomplete_df = scores_df.filter(f"NOT ({has_all_scores})").select(
        "sheet_row", "customer_id"
    )
    return clustered_df.unionByName(incomplete_df, allowMissingColumns=True), profile_df


def compute_kmeans_tiers(
    sheet_df: DataFrame, rules: Rules = DEFAULT_RULES, max_iter: int = 20
) -> DataFrame:
    """Compute tiers with k-means on the log of positive wealth, instead of equal-size tiers.

    Centroids are initialised at the medians of the equal-size tiers, so the result is deterministic.
    Rows are pre-aggregated by distinct wealth value, and each iteration aggregates those counts.
    """
    positive_wealth_df = customers(sheet_df, rules).filter("wealth > 0")
    initial_centroids = quantiles(
        positive_wealth_df, {"x": F.log10("wealth")}, 2 * rules.n_tiers
    )["x"][::2]
    points_df = checkpoint(
        positive_wealth_df.groupBy("wealth").count().withColumn("x", F.log10("wealth"))
    )
    centroids = dict(enumerate(initial_centroids, 1))
    sizes = None
    for _ in range(max_iter - 1):
        clusters = _summarise_clusters(points_df, centroids).collect()
        sizes, previous_sizes = {row.tier: row.row_count for row in clusters}, sizes
        if sizes == previous_sizes:
            break
        centroids |= {row.tier: row.centre for row in clusters}
    return _summarise_clusters(points_df, centroids)


def _with_segment(points_df: DataFrame, kmeans: KMeans) -> DataFrame:
    if points_df.isEmpty():
        return points_df.withColumn("segment", F.lit(None).cast("int"))
    features_df = points_df.withColumn(
        "features", array_to_vector(F.expr(sqltext.array(SCORES)))
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .withColumn("segment", F.col("prediction") + 1)
    )


def _summarise_clusters(
    points_df: DataFrame, centroids: Mapping[int, float | None]
) -> DataFrame:
    """Assign points to the nearest centroid (lowest tier on ties) and aggregate each cluster."""
    distances = {
        tier: f"abs(x - {sqltext.double(centroid)})"
        for tier, centroid in centroids.items()
    }
    when_clauses = " ".join(
        f"WHEN {distance} THEN {tier}" for tier, distance in distances.items()
    )
    nearest_tier = (
        f"CASE least({', '.join(distances.values())}) {when_clauses} END AS tier"
    )
    return points_df.groupBy(F.expr(nearest_tier)).agg(
        F.expr("if(min(x) = max(x), min(x), sum(x * count) / sum(count)) AS centre"),
        F.expr("sum(count) AS row_count"),
        F.expr("min(wealth) AS threshold"),
        F.expr("max(wealth) AS max_wealth"),
    )
