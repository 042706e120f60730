"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def label_series(
    metrics_df: DataFrame, labels: Iterable[Sequence], schema: str, zero: Sequence[str]
) -> DataFrame:
    """Replace a report's ``series`` IDs with the label columns defined by ``schema``.

    A series without metrics still gets a row, with 0 in the ``zero`` columns and null in the rest.
    """
    label_rows = [(series_id, *label) for series_id, label in enumerate(labels)]
    labels_df = create_small_df(
        metrics_df.sparkSession, label_rows, f"series int, {schema}"
    )
    return (
        labels_df.join(F.broadcast(metrics_df), "series", "left")
        .fillna(0, zero)
        .drop("series")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    With a plain ``withColumn``, Spark inlines the expression into every filter and aggregate that
    references it. An expression over dozens of columns then makes the generated code too large for
    the JVM to compile. Generator output is never inlined.
    """
    return df.withColumn(name, F.explode(F.array(value)))
