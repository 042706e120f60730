"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.sources.storage import checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(sqltext.name(name))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``extra_columns``, replacing same-named columns."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark delete its upstream shuffle files.

    The files are never read again, but would otherwise fill the executors' disks until the
    application's next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads the setting when a DataFrame is created, so create a new one.
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
