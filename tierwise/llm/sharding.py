"""Partition documents into shards of equal byte size using histogram sort.

Shards are ranges of a 64-bit key. Splitters are computed on a narrow table of keys and sizes: each
iteration counts the exact bytes between candidate keys (probes) and adds new probes only where a
splitter still misses its target. The documents themselves are shuffled once, at the end.

The same histogram also splits the key range into one range per shuffle partition and provides each
partition's row offset, so all tasks assign slots in parallel, however few shards there are.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.arrays import is_run_start, start_offsets
from tierwise.llm.frames import quoted_col, unpack_row, pack_row
from tierwise.sources.storage import checkpoint

# Number of narrower bins to split a bin into when its splitter is outside the tolerance.
_FANOUT = 64
_ID_BITS = 24


class Histogram(NamedTuple):
    """Non-empty bins between probes, in key order, with min/max key, row count and byte size."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    size: np.ndarray

    def nearest_borders(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the containing bin, nearest bin edge and absolute error for each byte target."""
        byte_offsets = np.append(start_offsets(self.size), self.size.sum())
        bins = np.searchsorted(byte_offsets, targets, side="right") - 1
        edges = bins + (byte_offsets[bins + 1] - targets < targets - byte_offsets[bins])
        return bins, edges, np.abs(byte_offsets[edges] - targets)


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte. Null text has size 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    tolerance: float = 0.001,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position within the shard.

    The sort key is a seeded hash of the text followed by a hash of the id, so duplicate texts are
    adjacent but a large group of them can still be split. Each splitter is off target by at most
    ``tolerance`` of a shard's ``stored_size``, or half the size of one key's rows if that is larger.
    The result is sorted by shard and slot, both across and within partitions.

    Null ids and texts are hashed like any other value. Rows with the same id and text get adjacent
    slots in one shard. Some shards stay empty if there are too few rows. Existing ``shard`` and
    ``slot`` columns are replaced, and all other columns are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    doc_id = quoted_col(id_column)
    text = quoted_col(text_column)
    key = F.xxhash64(F.lit(seed), text).bitwiseAND(-(2**_ID_BITS))
    key = (key + F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(2**_ID_BITS))).alias(
        "key"
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    sizes_df = checkpoint(docs.select(key, stored_size(text).alias("size")))
    bins, splitters = find_splitters(sizes_df, shards, num_partitions, tolerance)
    row_offsets = start_offsets(bins.rows)
    shard_bins = np.append(0, splitters)
    shard_bins = shard_bins[shard_bins < len(bins.low)]
    partition_bins = np.flatnonzero(
        is_run_start(
            start_offsets(bins.size) // (bins.size.sum() // num_partitions + 1)
        )
    )

    partition_window = Window.partitionBy("part").orderBy("key", "id", "tie")
    shuffled_df = (
        docs.select(pack_row(), key, doc_id.alias("id"), F.hash(text).alias("tie"))
        .withColumn("part", _find_range_index(F.col("key"), bins.low[partition_bins]))
        .withColumn("shard", _find_range_index(F.col("key"), bins.low[shard_bins]))
        .repartitionById(max(len(partition_bins), 1), "part")
    )
    rank = (
        _long_array_literal(row_offsets[partition_bins])[F.col("part")]
        + F.row_number().over(partition_window)
        - 1
    )
    slot = rank - _long_array_literal(row_offsets[shard_bins])[F.col("shard")]
    return unpack_row(shuffled_df, {"shard": F.col("shard"), "slot": slot})


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading the files under ``shard=N`` in name order yields rows in slot order. No additional
    shuffle is needed.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    sizes_df: DataFrame, shards: int, num_partitions: int, tolerance: float
) -> tuple[Histogram, np.ndarray]:
    """Return a refined histogram of ``key`` and ``size``, and the first bin of shards 1, 2, etc.

    Bins larger than one of ``num_partitions`` equal partitions are also refined. The histogram has
    a few bins per partition and a few hundred per shard, regardless of the row count.
    """
    bins = _compute_histogram(sizes_df, [-(2**63)])
    if not len(bins.low):
        return bins, np.zeros(0, np.int64)
    total_bytes = bins.size.sum()
    targets = np.arange(1, shards) * (total_bytes / shards)
    while True:
        target_bins, edges, errors = bins.nearest_borders(targets)
        split_counts = np.where(
            bins.size > total_bytes / num_partitions,
            np.ceil(bins.size / total_bytes * 2 * num_partitions),
            1,
        )
        bins_to_refine = target_bins[errors > tolerance * total_bytes / shards]
        split_counts[bins_to_refine] = np.maximum(split_counts[bins_to_refine], _FANOUT)
        if not np.any((split_counts > 1) & (bins.low < bins.high)):
            return bins, edges
        probes = {
            low + (high - low + 1) * i // count
            for low, high, count in zip(
                bins.low.tolist(), bins.high.tolist(), map(int, split_counts)
            )
            for i in range(count)
        }
        bins = _compute_histogram(sizes_df, sorted(probes))


def _compute_histogram(sizes_df: DataFrame, probes: list[int]) -> Histogram:
    """Compute exact statistics between consecutive probes, shuffling only partial aggregates."""
    stats_df = sizes_df.groupBy(
        _find_range_index(F.col("key"), np.array(probes)).alias("cell")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
    )
    table = stats_df.toArrow().sort_by("cell")
    return Histogram(*(table[name].to_numpy() for name in Histogram._fields))


def _find_range_index(key: Column, starts: np.ndarray) -> Column:
    """Binary search the sorted ``starts`` for the index of the last value that is <= ``key``."""
    lower_bounds = _long_array_literal(starts)
    steps = [2**power for power in range(len(starts).bit_length(), -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(lower_bounds, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _long_array_literal(values: np.ndarray) -> Column:
    """Build an array literal with a single JVM call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<bigint>")
