"""Distributions of age, wealth and income, and correlations between customer attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.operators import association, charts
from tierwise.operators.quantiles import compute_group_quantiles
from tierwise.operators.ranking import nulls_last, with_report_rank
from tierwise.plans.cleaning import customers, with_filled_age
from tierwise.plans.enrichment import UNBANDED, age_band
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import SCORES

PROFILE_COLUMNS = ("tenure", "age", "wealth", "income", "margin", *SCORES)
WEALTH_FEATURES = ("age", "tenure", "income", "score_engagement")


def compute_age_wealth_density(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customers per five-year age bin and log10 wealth bin."""
    return compute_density_from_cleaned(with_filled_age(sheet, rules))


def compute_density_from_cleaned(cleaned_df: DataFrame) -> DataFrame:
    """Compute the age-wealth density grid for rows whose age is already imputed."""
    return charts.compute_density_grid(cleaned_df, "age", "wealth", x_width=5)


def sample_age_wealth(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES, sample_size: int = 1000
) -> DataFrame:
    """Sample ``sample_size`` customers with positive wealth per age band, for a scatter plot."""
    eligible_df = (
        with_filled_age(sheet, rules)
        .select(age_band(rules).alias("age_band"), "sheet_row", "age", "wealth")
        .filter("age_band IS NOT NULL AND wealth > 0")
    )
    sample_df = charts.stratified_sample(
        eligible_df, ["age_band"], sample_size, "sheet_row", rules.seed
    )
    row_number = F.row_number().over(
        Window.partitionBy("age_band").orderBy("sheet_row")
    )
    return sample_df.select(
        "age_band", row_number.alias("draw"), "sheet_row", "age", "wealth", "weight"
    )


def compute_income_histogram(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a histogram of non-null income for each age band, using shared bins."""
    banded_df = with_filled_age(sheet, rules).withColumn(
        "age_band", age_band(rules, UNBANDED)
    )
    return charts.compute_grouped_histogram(banded_df, "income", ["age_band"])


def summarize_wealth_by_age(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize wealth by ten-year age bin, excluding out-of-range ages."""
    binned_df = (
        with_filled_age(sheet, rules)
        .filter(F.col("age").between(rules.age_edges[0], rules.age_edges[-1]))
        .selectExpr("int(10 * floor(age / 10)) AS age_from", "wealth")
    )
    quartiles = ("p25", "p50", "p75")
    quartiles_df = compute_group_quantiles(binned_df, ["age_from"], "wealth", quartiles)
    return (
        binned_df.groupBy("age_from")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("max(wealth) AS max_wealth"),
            F.expr("coalesce(sum(wealth), 0) AS total_wealth"),
        )
        .join(F.broadcast(quartiles_df), "age_from", "left")
        .select("age_from", "row_count", *quartiles, "max_wealth", "total_wealth")
    )


def compute_correlation_matrix(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute Pearson correlations between unimputed profile columns, to find redundant ones."""
    customers_df = customers(sheet, rules)
    return association.compute_pearson_correlations(
        customers_df, (*PROFILE_COLUMNS, "income_level")
    )


def compute_wealth_rank_correlation(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each feature's Spearman correlation with wealth, which is robust to its long tail."""
    return association.compute_spearman_correlations(
        customers(sheet, rules), WEALTH_FEATURES, "wealth"
    )


def compute_desk_separation(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank columns by how well they separate the portfolio codes, to justify tiering on wealth."""
    customers_df = customers(sheet, rules)
    report_df = association.compute_class_separation(
        customers_df, PROFILE_COLUMNS, "portfolio_code"
    )
    return with_report_rank(
        report_df, [nulls_last("separation", ascending=False), "column_name"]
    )
