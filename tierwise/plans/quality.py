"""Data quality checks: control totals, duplicate keys, invalid rows and dormant customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.flags import bitmask_where
from tierwise.operators.columns import nan_to_null
from tierwise.operators.frames import label_series, with_materialized_column
from tierwise.operators.joins import lookup
from tierwise.plans.cleaning import customers, is_customer
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import FLAGS, SHEET_COLUMNS

STAGES = ("loaded", "removed", "kept")


def control_totals(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize row counts, ID counts, tenure and wealth for the loaded, removed and kept rows."""
    loaded, removed, kept = map(F.lit, range(len(STAGES)))
    final_stage = F.when(is_customer(rules), kept).otherwise(removed)
    totals_df = (
        nan_to_null(sheet)
        .withColumn("series", F.explode(F.array(loaded, final_stage)))
        .groupBy("series")
        .agg(
            F.count("*").alias("row_count"),
            F.count("customer_id").alias("ids_present"),
            F.avg("tenure").alias("mean_tenure"),
            F.min("tenure").alias("min_tenure"),
            F.sum("wealth").alias("total_wealth"),
        )
    )
    # Count distinct IDs separately, so each is shuffled once and without the other aggregates.
    distinct_counts_df = (
        sheet.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.array_distinct(
                F.array(loaded, F.min(final_stage), F.max(final_stage))
            ).alias("stages")
        )
        .select(F.explode("stages").alias("series"))
        .groupBy("series")
        .agg(F.count("*").alias("ids_distinct"))
    )
    count_cols = ("row_count", "ids_present", "ids_distinct")
    metrics_df = totals_df.join(F.broadcast(distinct_counts_df), "series", "left")
    report_df = label_series(
        metrics_df, zip(STAGES), "stage string", zero=[*count_cols, "total_wealth"]
    )
    return report_df.select(
        "stage", *count_cols, "mean_tenure", "min_tenure", "total_wealth"
    )


def find_duplicate_customer_ids(sheet: DataFrame) -> DataFrame:
    """Summarize each duplicated customer ID. ``versions`` is 1 if its rows are exact duplicates.

    Duplicate IDs are found from the key column first, so only their rows are compared in full.
    """
    duplicate_ids_df = _find_duplicate_ids(sheet).select("customer_id")
    return (
        lookup(nan_to_null(sheet), duplicate_ids_df, ["customer_id"], "semi")
        .groupBy(*SHEET_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("sheet_row").alias("first_row"),
            F.max("sheet_row").alias("last_row"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first_row").alias("first_row"),
            F.max("last_row").alias("last_row"),
            F.min("wealth").alias("min_wealth"),
            F.max("wealth").alias("max_wealth"),
        )
    )


def with_validation_errors(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``faults``, an array of the validation checks each row fails. Input data is unchanged."""
    age = F.col("age")
    wealth = F.col("wealth")
    flags_sql = ", ".join(FLAGS)
    checks = {
        "no_id": F.col("customer_id").isNull(),
        "repeated_id": F.col("sheet_row") > F.col("_first_row"),
        "not_customer": ~is_customer(rules),
        "bad_age": ~F.isnan(age)
        & ~age.between(rules.age_edges[0], rules.age_edges[-1]),
        "no_wealth": wealth.isNull() | F.isnan(wealth),
        "bad_flag": F.expr(f"least({flags_sql}) < 0 OR greatest({flags_sql}) > 1"),
    }
    error_codes = F.array(
        *(F.when(condition, code).otherwise("") for code, condition in checks.items())
    )
    joined_df = lookup(sheet, _find_duplicate_ids(sheet), ["customer_id"])
    return with_materialized_column(
        joined_df, "faults", F.array_remove(error_codes, "")
    ).drop("_first_row")


def find_dormant_customers(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List customers with no products, no funds or no outflows, for business review."""
    return (
        with_materialized_column(
            customers(sheet, rules), "no_products", bitmask_where(FLAGS, "!= 0") == 0
        )
        .selectExpr(
            "sheet_row",
            "customer_id",
            "no_products",
            "wealth <=> 0 AS no_funds",
            "outflows <=> 0 AS no_outflows",
            "int(no_products) + int(no_funds) + int(no_outflows) AS n_signs",
            "age <=> 0 AS child_account",
        )
        .filter("n_signs > 0")
    )


def _find_duplicate_ids(sheet: DataFrame) -> DataFrame:
    """Return the customer IDs that occur more than once, each with its ``_first_row``."""
    return (
        sheet.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min("sheet_row").alias("_first_row"), F.count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
