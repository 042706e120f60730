"""Join strategies for lookup tables of unknown size and potentially skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tierwise.functions import sqltext
from tierwise.sources.storage import checkpoint

BROADCAST_BYTES = 32 * 2**20

# Keys with more than HOT_ROWS rows can cause shuffle stragglers. Up to HOT_KEYS of them are salted.
HOT_ROWS = 50_000
HOT_KEYS = 1000

# Bloom filter size: blocks of 64-bit words, at most 8 MB regardless of the number of keys.
FILTER_BLOCKS = 2**16
_BLOCK_WORDS = 16

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


class SizedTable(NamedTuple):
    """A materialized DataFrame with its row count and estimated broadcast size in bytes."""

    df: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES


def measure(df: DataFrame) -> SizedTable:
    """Count rows and estimate size. ``df`` must be stable and cheap to reread, like a checkpoint."""
    row_count, size_bytes = df.agg(F.count("*"), F.sum(_estimate_row_bytes(df))).first()
    return SizedTable(df, row_count, size_bytes or 0)


def null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns of ``rows``."""
    aliases = {column: f"_key_{index}" for index, column in enumerate(on)}
    condition = " AND ".join(
        f"{sqltext.name(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "left",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    The lookup table is materialized once and broadcast if it is small. Otherwise both sides are
    shuffled once and the most skewed keys are salted: ``rows`` is salted by source partition ID,
    and matching lookup rows are replicated for each salt. To detect skew from a cheaper DataFrame
    with the same keys as ``rows``, pass it as ``same_keys``.

    ``how`` is "left", "inner", "semi" or "anti".
    """
    sized_table = table if isinstance(table, SizedTable) else measure(checkpoint(table))
    if sized_table.is_small:
        return null_safe_join(rows, F.broadcast(sized_table.df), on, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = rows if same_keys is None else same_keys
    key_counts_df = keys_df.groupBy(*on).agg(F.count("*").alias("_n"))
    hot_keys_df = (
        key_counts_df.filter(F.col("_n") > HOT_ROWS)
        .orderBy(F.desc("_n"))
        .limit(HOT_KEYS)
    )
    num_salts = F.least(F.ceil(F.col("_n") / HOT_ROWS), F.lit(num_partitions))
    salt_counts_df = F.broadcast(
        checkpoint(hot_keys_df.withColumn("_salts", num_salts).drop("_n"))
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = null_safe_join(df, salt_counts_df, on, "left").fillna(1, ["_salts"])
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_salts")

    replicated_df = add_salt(sized_table.df, "explode(sequence(0, _salts - 1))").hint(
        "merge"
    )
    salted_df = add_salt(rows, "spark_partition_id() % _salts")
    return null_safe_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, to those whose integer ``key`` may be in ``keys_df``.

    Uses a broadcast, single-hash Bloom filter of bounded size. More keys raise the false positive
    rate, but matching rows are never dropped.
    """
    key_hash = f"xxhash64(bigint({sqltext.name(key)}))"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BLOCK_WORDS})"
    block_index = F.expr(f"pmod(shiftright({key_hash}, 32), {FILTER_BLOCKS})").alias(
        "_block"
    )
    words_sql = sqltext.array(
        f"bit_or(if({word_index} = {n}, {bit_mask}, 0L))" for n in range(_BLOCK_WORDS)
    )
    bloom_filter_df = checkpoint(
        keys_df.groupBy(block_index).agg(F.expr(words_sql).alias("_words"))
    )
    joined_df = rows.select("*", block_index).join(
        F.broadcast(bloom_filter_df), "_block"
    )
    return joined_df.filter(f"(_words[int({word_index})] & {bit_mask}) != 0").drop(
        "_block", "_words"
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on an integer ``key``, expecting few rows to match.

    If the keys are too large to broadcast, a Bloom filter drops most non-matching rows before the
    shuffle.
    """
    distinct_keys = measure(checkpoint(keys_df.select(key).distinct()))
    if not distinct_keys.is_small:
        rows = prefilter_by_keys(rows, distinct_keys.df, key)
    return lookup(rows, distinct_keys, [key], "semi")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of one row in a broadcast hash table, in bytes."""
    terms = [f"{24 + 8 * len(df.columns)}L"]
    terms += [
        f"coalesce(octet_length(string({sqltext.name(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    return F.expr(" + ".join(terms))
