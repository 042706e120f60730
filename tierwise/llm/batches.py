"""Helpers for passing Arrow data to Python tasks in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tierwise.llm.arrays import balanced_slices, find_runs
from tierwise.session import apply_default_settings

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit.

    The JVM and the Python worker hold several copies of a batch, which is costly at the default size.
    """
    apply_default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, treating null as 0."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls count as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``column`` plus one row."""
    for batch in batches:
        for row_slice in balanced_slices(byte_lengths(batch[column]) + 1, max_bytes):
            yield batch[row_slice]


def map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str,
    max_bytes: int,
) -> DataFrame:
    """Repartition and sort by the integer column ``group``, then apply ``func`` to complete groups.

    Unlike ``applyInArrow``, this passes many small groups per call: up to ``max_bytes`` of
    ``column`` plus at most one group. The caller must ensure each group fits in a task's memory.
    """

    def apply_in_chunks(rows: pa.RecordBatch) -> Batches:
        starts, lengths = find_runs(rows["group"].to_numpy())
        for group_slice in balanced_slices(
            np.add.reduceat(byte_lengths(rows[column]), starts), max_bytes
        ):
            yield func(
                rows.slice(starts[group_slice.start], lengths[group_slice].sum())
            )

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch]) if pending else batch
            group_ids = rows["group"].to_numpy()
            last_group_start = np.searchsorted(group_ids, group_ids[-1])
            yield from apply_in_chunks(rows[:last_group_start])
            pending = [rows[last_group_start:]]
        for rows in pending:
            yield from apply_in_chunks(rows)

    return (
        df.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )
