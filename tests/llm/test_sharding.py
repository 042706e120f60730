"""Tests for size-balanced sharding."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_table_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import sharding


def assert_contiguous_slots(sharded_df):
    for shard in (
        sharded_df.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()
    ):
        assert sorted(shard.slots) == list(range(len(shard.slots)))


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus in which a third of the documents have identical text."""
    rng = random.Random(13)
    texts = (
        generate_text(rng, rng.randrange(12)) if n % 3 else "a copy " * 6
        for n in range(9000)
    )
    return documents(spark, enumerate(texts))


def test_shard_sizes_are_within_tolerance_with_single_shuffle(docs):
    sharded_df = sharding.assign_shards(docs, 5, tolerance=0.002)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    sizes = (
        sharded_df.groupBy("shard")
        .agg(F.sum(sharding.stored_size(F.col("text"))))
        .collect()
    )
    target_size = sum(size for _, size in sizes) / 5
    assert dict(sizes) == pytest.approx(dict.fromkeys(range(5), target_size), rel=0.004)
    assert_contiguous_slots(sharded_df)
    assert_table_equal(
        sharding.assign_shards(docs.repartition(3), 5, tolerance=0.002), sharded_df
    )


def test_single_shard_is_written_by_multiple_tasks_in_slot_order(docs, tmp_path):
    sharding.write_shards(sharding.assign_shards(docs, 1), str(tmp_path / "shards"))
    files = [
        pq.read_table(file)
        for file in sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    ]
    assert max(map(len, files)) < 2500
    assert [slot for file in files for slot in file["slot"].to_pylist()] == list(
        range(9000)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "only")],
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(None, None), (7, "same")] * 9,
            (8, "x" * 10**6),
        ],
    ],
    ids=["no rows", "one row", "odd rows"],
)
def test_assigns_each_row_to_exactly_one_shard(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = sharding.assign_shards(docs, 16)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert_rows_equal(
        sharded_df.filter("shard BETWEEN 0 AND 15").select("doc_id", "text"), rows
    )
    assert_contiguous_slots(sharded_df)
