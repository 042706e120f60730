"""Tests that customer history is the same under every size-dependent execution strategy."""

import pytest

from tests.compare import assert_rows_equal, assert_table_equal, run_sql
from tierwise.operators import joins
from tierwise.plans import history
from tierwise.queries import updates, updates_sql


def test_history_matches_sql_with_hot_keys_and_large_batches(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(history, "STATES_PER_TASK", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(updates, "BATCHES", 2)
    expected = run_sql(updates_sql.CUSTOMER_HISTORY, data_dir)
    assert_table_equal(updates.customer_history(spark, data_dir), expected)


@pytest.mark.parametrize(
    "blocks, most_shuffled", [(1, 400), (joins.FILTER_BLOCKS, 110)]
)
def test_filter_by_keys_prunes_rows_before_shuffle(
    spark, monkeypatch, blocks, most_shuffled
):
    def lookup_spy(df, *args, lookup=joins.lookup):
        shuffled_counts.append(df.count())
        return lookup(df, *args)

    shuffled_counts = []
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    monkeypatch.setattr(joins, "lookup", lookup_spy)
    df = spark.range(-1000, 1000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(-1000, 1000, 20).selectExpr("int(nullif(id, 0)) AS id")
    filtered_df = joins.filter_by_keys(df, keys_df.union(keys_df), "id")
    assert_rows_equal(filtered_df, [(key or None,) for key in range(-1000, 1000, 20)])
    assert 100 <= shuffled_counts[0] <= most_shuffled
