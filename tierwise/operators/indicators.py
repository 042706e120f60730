"""Product flag aggregates. Missing columns are skipped with a warning; booleans count as 1 and 0.

The two counts differ when flags are not strictly 0 or 1: ``holders`` counts rows whose flag equals
1, while ``total`` sums the flags, so a 2 counts twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tierwise.functions import sqltext
from tierwise.functions.numeric import format_percent, ratio
from tierwise.operators.columns import get_existing_columns, get_series_name
from tierwise.operators.ranking import with_report_rank


def compute_indicator_totals(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compute ``total`` and ``holders`` per ``product``, along with counts of invalid flag values.

    ``null_rows`` counts nulls, NaNs and non-numeric strings, and ``other_rows`` counts numbers
    other than 0 and 1. Totals are doubles if any flag has a fractional type, and bigints otherwise.
    """
    flags = get_existing_columns(df, flags)
    has_fractional = any(
        isinstance(df.schema[flag].dataType, FractionalType) for flag in flags
    )
    sql_type = "double" if has_fractional else "bigint"
    cast_exprs = (f"try_cast({sqltext.name(flag)} AS {sql_type})" for flag in flags)
    values_sql = sqltext.array(
        f"nanvl({expr}, NULL)" if has_fractional else expr for expr in cast_exprs
    )
    # Most flags are zero and affect no metric. Keep one zero per product so each has an output row.
    zeros_df = df.sparkSession.range(0, len(flags), 1, 1).selectExpr("int(id)", "0L")
    return (
        df.selectExpr(
            f"posexplode(cast({values_sql} AS array<{sql_type}>)) AS (series, flag)"
        )
        .filter("flag IS DISTINCT FROM 0")
        .union(zeros_df)
        .groupBy("series")
        .agg(
            get_series_name(flags).alias("product"),
            F.expr("sum(flag) AS total"),
            F.expr("count_if(flag = 1) AS holders"),
            F.expr("count_if(flag IS NULL) AS null_rows"),
            F.expr("count_if(flag NOT IN (0, 1)) AS other_rows"),
        )
        .drop("series")
    )


def compute_penetration(df: DataFrame, key: str, flags: Sequence[str]) -> DataFrame:
    """Compute each product's holders as a percentage of customers, ranked by holders descending.

    Holders are counted by row and customers by distinct key, so duplicate keys can exceed 100%.
    """
    report_df = (
        compute_indicator_totals(df, flags)
        .select(
            "product",
            "holders",
            df.agg(F.count_distinct(key)).scalar().alias("customers"),
        )
        .withColumn("percent_text", format_percent(ratio("holders", "customers")))
    )
    return with_report_rank(report_df, [F.desc("holders"), "product"])
