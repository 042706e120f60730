"""Row selection: sentinel value filters and deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import sqltext


def sentinel_rows(df: DataFrame, column: str, sentinel: object) -> DataFrame:
    """Return the rows where ``column`` equals the sentinel value."""
    return df.filter(F.col(column).eqNullSafe(sentinel))


def drop_sentinel(df: DataFrame, column: str, sentinel: object) -> DataFrame:
    """Drop rows that match the sentinel value. Keeps nulls, which a plain ``!=`` would drop."""
    return df.filter(~F.col(column).eqNullSafe(sentinel))


def get_latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the full row that is greatest in ``order`` (nulls sort lowest).

    ``aggregates`` are computed over all rows of a key and replace columns of the same name.
    Rows are reduced map-side, so a hot key sends only one row per task to the shuffle.
    Batch input without ``aggregates`` uses a window rather than an aggregation, which copies less
    data and lets Spark prune unused columns.
    """
    keys = [key] if isinstance(key, str) else key
    value_cols = [
        sqltext.name(column)
        for column in df.columns
        if column not in (*keys, *aggregates)
    ]
    if not aggregates and not df.isStreaming:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*map(F.desc, order))
        )
        return (
            df.withColumn("_place", row_number)
            .filter("_place = 1")
            .select(*keys, *value_cols)
        )
    latest = F.max_by(
        F.expr(f"struct({', '.join(value_cols)})"), F.struct(*order)
    ).alias("_latest")
    agg_exprs = (expr.alias(column) for column, expr in aggregates.items())
    return (
        df.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )
