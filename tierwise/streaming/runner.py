"""Run streaming queries with exactly-once semantics.

After a restart, Spark replays the uncommitted micro-batch with the same batch ID. Batch handlers
tag their writes with that ID and tables skip tags they already have, making writes idempotent.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierwise.session import apply_default_settings, get_local_settings
from tierwise.sources import storage

# Deduplication state holds every update ID, so keep it on disk in RocksDB rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, str], None]
"""Takes a batch and the tag for its writes."""

_query_start_lock = threading.Lock()


def run_available_now(
    stream: DataFrame, checkpoint_location: str, handler: BatchHandler
) -> None:
    """Process all available data in micro-batches, then stop.

    The next call with the same ``checkpoint_location`` resumes where this one ended.
    """
    storage.get_shared_folder(stream.sparkSession)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the whole batch once, whether the handler reads it twice or skips it:
        # streaming state only advances for partitions that were computed.
        try:
            batch_df.persist().count()
            handler(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    with _temporary_stream_config(stream.sparkSession):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_location
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_stream_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    with _query_start_lock:
        applied_keys = apply_default_settings(
            spark, STATE_STORE_CONFIG | get_local_settings(spark)
        )
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
