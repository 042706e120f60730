"""Stateful streaming operators backed by Spark's state store.

Each micro-batch looks up only its own keys, so its cost does not grow with the history. There is no
watermark, because duplicate or late updates can arrive at any time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierwise.tasks import register_pickle_by_value

# Customers with adjacent IDs share a state key, which reduces the number of calls into Python.
CUSTOMERS_PER_STATE_KEY = 1024

_STATE_COLUMNS = ["customer_id", "micros", "update_id", "value"]


def deduplicate_updates(stream: DataFrame) -> DataFrame:
    """Emit each ``update_id`` once, in the first batch containing it. State holds only the ID."""
    return _deduplicate_within_batches(stream, ["update_id"]).dropDuplicates(
        ["update_id"]
    )


def with_previous_updates(stream: DataFrame, value_column: str) -> DataFrame:
    """Union each batch with the latest update from earlier batches for each of its customers.

    The added rows are flagged as ``remembered`` and populate ``customer_id``, ``effective_at``,
    ``update_id`` and the integer column ``value_column``, none of which may be null.
    """
    encoded_df = stream.select(
        "customer_id",
        F.unix_micros("effective_at"),
        "update_id",
        F.col(value_column).cast("bigint"),
    ).toDF(*_STATE_COLUMNS)
    previous_df = (
        _deduplicate_within_batches(encoded_df, _STATE_COLUMNS[:3])
        .withColumn("entry", F.expr(f"customer_id div {CUSTOMERS_PER_STATE_KEY}"))
        .groupBy("entry")
        .applyInPandasWithState(
            _update_latest_state,
            encoded_df.schema,
            "latest binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "customer_id",
            F.timestamp_micros("micros").alias("effective_at"),
            "update_id",
            F.col("value")
            .cast(stream.schema[value_column].dataType)
            .alias(value_column),
            F.lit(True).alias("remembered"),
        )
    )
    incoming_df = stream.withColumn("remembered", F.lit(False))
    return incoming_df.unionByName(previous_df, allowMissingColumns=True)


def _update_latest_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each customer's latest update and yield the previous state of incoming customers."""
    previous = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_STATE_COLUMNS)
    )
    incoming = np.concatenate(
        [batch[_STATE_COLUMNS].to_numpy("<i8") for batch in batches]
    )
    combined = np.concatenate([previous, incoming])
    combined = combined[np.lexsort(combined.T[::-1])]
    state.update((combined[_is_last_per_key(combined[:, 0])].tobytes(),))
    yield pd.DataFrame(
        previous[np.isin(previous[:, 0], incoming[:, 0])], columns=_STATE_COLUMNS
    )


def _deduplicate_within_batches(
    stream: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Sort each Arrow batch by ``order_by`` and keep the last row per value of its first column.

    Stateful operators shuffle every row, so a hot key would otherwise overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pc.sort_indices(
                batch, [(column, "ascending") for column in order_by]
            ).to_numpy()
            yield batch.take(
                indices[
                    _is_last_per_key(
                        batch[order_by[0]].to_numpy(zero_copy_only=False)[indices]
                    )
                ]
            )

    return stream.mapInArrow(deduplicate, stream.schema)


def _is_last_per_key(keys: np.ndarray) -> np.ndarray:
    return np.append(keys[:-1] != keys[1:], True)


register_pickle_by_value(__name__)
