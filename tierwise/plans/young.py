"""Investment reports on young customers. ``cohort`` is the output of ``build_young_cohort``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.flags import bitmask_to_names, bitmask_where, join_sorted_names
from tierwise.functions.numeric import ratio, rounded_ratio
from tierwise.operators.charts import compute_grouped_histogram
from tierwise.operators.evaluation import roc_auc
from tierwise.operators.profiling import aggregate_columns
from tierwise.operators.quantiles import compute_group_quantiles
from tierwise.operators.ranking import with_report_rank
from tierwise.plans.cleaning import with_filled_age
from tierwise.plans.enrichment import with_investments
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import EVERYDAY_PRODUCTS, INVESTMENTS, SCORES

MIX_PRODUCTS = (*INVESTMENTS, "sav_basic")
CANDIDATE_FEATURES = ("age", "tenure", "wealth", "income", "payroll_amount", *SCORES)


def filter_young(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to the first age band. On an enriched table, this returns the young cohort."""
    return df.filter(F.col("age").between(*rules.age_edges[:2]))


def build_young_cohort(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the customers in the first age band after imputation, with their investment counts."""
    return with_investments(filter_young(with_filled_age(sheet, rules), rules))


def compute_investment_share(cohort: DataFrame) -> DataFrame:
    """Compute the cohort size and the shares of investors and non-investors."""
    return (
        cohort.groupBy("has_investment")
        .agg(F.count("*").alias("row_count"))
        .withColumn("young_rows", F.sum("row_count").over(Window.partitionBy()))
        .withColumn("share", rounded_ratio("row_count", "young_rows", digits=3))
    )


def compute_investment_histogram(cohort: DataFrame) -> DataFrame:
    """Compute the histogram of ``n_investments``, grouped by ``has_investment``."""
    return compute_grouped_histogram(cohort, "n_investments", ["has_investment"]).drop(
        "bin"
    )


def rank_gateway_products(cohort: DataFrame) -> DataFrame:
    """Rank investment products by holder count, and count the holders with no other investment."""
    investors = cohort.filter("has_investment = 1").withColumn(
        "has_one", F.bit_count(bitmask_where(INVESTMENTS, "!= 0")) == 1
    )
    report = aggregate_columns(
        investors,
        INVESTMENTS,
        label="product",
        investors="count(*)",
        holders="count_if({0} = 1)",
        sole_holders="count_if({0} = 1 AND has_one)",
    ).withColumn("share", ratio("holders", "investors"))
    return with_report_rank(report, [F.desc("holders"), "product"])


def summarize_investment_mixes(cohort: DataFrame) -> DataFrame:
    """Compute the row count, share and median wealth of investors per exact product combination."""
    investors = cohort.filter("has_investment = 1").select(
        bitmask_where(MIX_PRODUCTS, "> 0").alias("mask"), "wealth"
    )
    median_wealth = compute_group_quantiles(
        investors, ["mask"], "wealth", ["median_wealth"]
    )
    mix_counts = investors.groupBy("mask").agg(F.count("*").alias("row_count"))
    return mix_counts.join(median_wealth, "mask", "left").select(
        join_sorted_names(bitmask_to_names(F.col("mask"), MIX_PRODUCTS)).alias("mix"),
        F.bit_count("mask").alias("n_products"),
        "row_count",
        ratio("row_count", mix_counts.agg(F.sum("row_count")).scalar()).alias("share"),
        "median_wealth",
    )


def build_campaign_extract(cohort: DataFrame) -> DataFrame:
    """Return the cohort with its account, card and savings flags."""
    return cohort.select(
        "sheet_row",
        "customer_id",
        "age",
        "n_investments",
        "has_investment",
        *EVERYDAY_PRODUCTS
    )


def compute_feature_auc(cohort: DataFrame) -> DataFrame:
    """Compute each candidate feature's univariate ROC AUC for predicting ``has_investment``."""
    feature_auc = roc_auc(cohort, CANDIDATE_FEATURES, "has_investment")
    return feature_auc.toDF("feature", "investors", "non_investors", "auc")
