"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs import campaigns, extracts
from tierwise.models import clusters, income, investors
from tierwise.plans.young import build_young_cohort
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.inputs import read_sheet, read_updates
from tierwise.sources.storage import fresh_folder


def young_investor_logistic(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the young cohort's propensity to invest with logistic regression."""
    return _train_and_score_cohort(spark, data_dir, "logistic", rules)


def young_investor_forest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the young cohort's propensity to invest with a random forest."""
    return _train_and_score_cohort(spark, data_dir, "forest", rules)


def young_investor_boosted(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the young cohort's propensity to invest with gradient-boosted trees."""
    return _train_and_score_cohort(spark, data_dir, "boosted", rules)


def young_investor_model_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the three investor models on the same holdout set."""
    cohort = investors.split_cohort(read_sheet(spark, data_dir), rules)
    return investors.compare_models(
        cohort, campaigns.train_models(cohort, investors.MODEL_TYPES, rules)
    )


def young_investor_gains(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each model's cumulative gains by score decile on the young cohort's holdout set."""
    cohort = investors.split_cohort(read_sheet(spark, data_dir), rules)
    return investors.compute_cumulative_gains(
        cohort, campaigns.train_models(cohort, investors.MODEL_TYPES, rules)
    )


def young_investor_feature_importance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank features by importance in the random forest and gradient-boosted tree models."""
    cohort = investors.split_cohort(read_sheet(spark, data_dir), rules)
    return investors.get_feature_importance(
        spark, campaigns.train_models(cohort, investors.TREE_MODEL_TYPES, rules)
    )


def young_investor_odds_ratios(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each feature's adjusted odds ratio for investing in the young cohort."""
    return investors.compute_odds_ratios(
        build_young_cohort(read_sheet(spark, data_dir), rules)
    )


def young_investor_leads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank recently updated young non-investors with the saved logistic model."""
    output_dir = fresh_folder(spark, "leads")
    cohort = investors.split_cohort(read_sheet(spark, data_dir), rules)
    campaigns.train_and_save(cohort, "logistic", output_dir, rules)
    return campaigns.publish_leads(
        read_updates(spark, data_dir), "logistic", output_dir, rules
    )


def income_model_imputation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing incomes with predictions from each customer's other features."""
    return income.impute_income(read_sheet(spark, data_dir), rules)


def score_segments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each customer a behavioural segment, and write the segment sizes and mean scores."""
    return extracts.write_segments(
        read_sheet(spark, data_dir), fresh_folder(spark, "segments"), rules
    )


def natural_wealth_tiers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive five wealth tiers with k-means clustering."""
    return clusters.compute_kmeans_tiers(read_sheet(spark, data_dir), rules)


def _train_and_score_cohort(
    spark: SparkSession, data_dir: str, kind: str, rules: Rules
) -> DataFrame:
    cohort = investors.split_cohort(read_sheet(spark, data_dir), rules)
    model = campaigns.train_and_save(cohort, kind, fresh_folder(spark, "models"), rules)
    return investors.score_cohort(cohort, model)
