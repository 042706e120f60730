"""Cleaning and imputation of the customer sheet, with reports on their impact."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.flags import bitmask_where
from tierwise.functions.missing import unknown_category, value_to_null
from tierwise.functions.parsing import currency_status, parse_currency
from tierwise.operators.columns import nan_to_null
from tierwise.operators.frames import create_small_df
from tierwise.operators.imputation import fill_nulls, impute_by_group
from tierwise.operators.profiling import aggregate_columns
from tierwise.operators.quantiles import compute_medians
from tierwise.operators.rows import drop_sentinel, sentinel_rows
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import HOUSEHOLD, SCORES

log = logging.getLogger(__name__)

FILLED_COLUMNS = ("age", "income", *SCORES, "phase")

FillValues = Mapping[str, float | None]


def customers(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter out non-customers and convert NaN to null. Rows with null tenure are kept."""
    return nan_to_null(drop_sentinel(sheet, "tenure", rules.non_customer_tenure))


def non_customers(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that ``customers`` filters out, unmodified."""
    return sentinel_rows(sheet, "tenure", rules.non_customer_tenure)


def is_customer(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a null-safe predicate that is true for the rows ``customers`` keeps."""
    return ~F.col("tenure").eqNullSafe(rules.non_customer_tenure)


def age_or_null(rules: Rules = DEFAULT_RULES) -> Column:
    """Return ``age``, with 0 converted to null if the rules treat it as missing."""
    return value_to_null(F.col("age"), 0) if rules.zero_age_is_missing else F.col("age")


def compute_fill_values(
    sheet: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = FILLED_COLUMNS,
    exact: bool = True,
) -> FillValues:
    """Compute the median used to impute each column.

    Scores and phase are imputed before non-customers are removed, and income and age afterwards, so
    their medians cover different rows. Masking those rows lets all columns share the same passes.
    """
    customer_mask = is_customer(rules)
    masked_exprs = {
        "age": F.when(customer_mask, age_or_null(rules)),
        "income": F.when(customer_mask, F.col("income")),
    }
    column_exprs = {
        column: masked_exprs.get(column, F.expr(sqltext.name(column)))
        for column in columns
    }
    return compute_medians(sheet, column_exprs, exact)


def with_filled_age(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return customers with only ``age`` imputed, for reports that need no other median."""
    fill_values = compute_fill_values(sheet, rules, ["age"])
    return fill_nulls(
        customers(sheet, rules).withColumn("age", age_or_null(rules)), fill_values
    )


def clean_with(
    df: DataFrame, fill_values: FillValues, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean rows using precomputed fill values. Stateless, so it also works on a stream.

    Replaces ``spend_text`` with the numeric column ``spend``.
    """
    cleaning_exprs = {
        "age": age_or_null(rules),
        "spend_text": parse_currency(F.col("spend_text"), rules.currency_words),
    }
    customers_df = (
        customers(df, rules)
        .withColumns(cleaning_exprs)
        .withColumnRenamed("spend_text", "spend")
    )
    return fill_nulls(customers_df, fill_values)


def clean(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remove non-customers, parse spending, and impute scores, phase, income and age."""
    columns = [
        c for c in FILLED_COLUMNS if not (c == "income" and rules.income_by_level)
    ]
    cleaned_df = clean_with(sheet, compute_fill_values(sheet, rules, columns), rules)
    if rules.income_by_level:
        cleaned_df = impute_by_group(cleaned_df, "income", ["income_level"]).drop(
            "fill_source"
        )
    if rules.label_unknown_households:
        cleaned_df = cleaned_df.withColumns(
            {c: unknown_category(F.col(c)) for c in HOUSEHOLD}
        )
    return cleaned_df


def audit_spend_parsing(sheet: DataFrame) -> DataFrame:
    """Report each row's parse status and parsed spend, with and without stripping "euro"."""
    spend_text = F.col("spend_text")
    return sheet.select(
        "sheet_row",
        currency_status(spend_text).alias("status"),
        parse_currency(spend_text).alias("spend"),
        parse_currency(spend_text, ["euro"]).alias("spend_lenient"),
    )


def compute_imputation_impact(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each column's median, and its mean and standard deviation before and after imputation.

    Imputation adds copies of a constant, so the new statistics are derived from the original ones.
    """
    fill_values_df = create_small_df(
        sheet.sparkSession,
        compute_fill_values(sheet, rules).items(),
        "column_name string, fill double",
    )
    stats_before_df = aggregate_columns(
        customers(sheet, rules).withColumn("age", age_or_null(rules)),
        FILLED_COLUMNS,
        known="count({0})",
        missing="count(*) - count({0})",
        mean="avg({0})",
        variance="var_samp({0})",
    )
    return (
        stats_before_df.join(F.broadcast(fill_values_df), "column_name")
        .selectExpr(
            "*",
            "if(fill IS NULL, 0, missing) AS added",
            "known + added AS total",
            "coalesce(fill - mean, 0) AS shift",
            "coalesce(variance * (known - 1), 0) AS squares",
        )
        .selectExpr(
            "column_name",
            "fill AS fill_value",
            "missing AS missing_rows",
            "mean AS mean_before",
            "sqrt(variance) AS std_before",
            "coalesce(mean, fill) + try_divide(shift * added, total) AS mean_after",
            """CASE WHEN total > 1
                    THEN sqrt((squares + shift * shift * known * added / total) / (total - 1))
               END AS std_after""",
        )
    )


def impute_approx_medians(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impute ``FILLED_COLUMNS`` with single-pass approximate medians and count nulls per row."""
    fill_values = compute_fill_values(sheet, rules, exact=False)
    for column, fill_value in fill_values.items():
        log.info("%s is filled with %s", column, fill_value)
    customers_df = customers(sheet, rules).withColumn("age", age_or_null(rules))
    n_missing = F.bit_count(bitmask_where(FILLED_COLUMNS, "IS NULL")).alias("n_missing")
    return fill_nulls(
        customers_df.select("sheet_row", n_missing, *FILLED_COLUMNS), fill_values
    )


def income_by_level(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impute income with the median of the customer's income level, and flag the imputed rows."""
    income_df = customers(sheet, rules).select("sheet_row", "income_level", "income")
    return impute_by_group(income_df, "income", ["income_level"])


def categorize_household_columns(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label missing household values as "unknown". Half the customers lack household data."""
    return customers(sheet, rules).select(
        "sheet_row",
        *(unknown_category(F.col(column)).alias(column) for column in HOUSEHOLD),
        (bitmask_where(HOUSEHOLD, "IS NOT NULL") == 0).alias("household_missing"),
    )
