"""Tests for operators when groups span partitions or a table is too large to broadcast."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_table_equal
from tierwise.operators import association, joins, ranking
from tierwise.operators.frames import create_small_df
from tierwise.operators.rows import drop_sentinel, get_latest_per_key, sentinel_rows


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a DataFrame where one hot key and the null key each hold about a third of the rows."""
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", None, f"g{rng.randrange(30)}"]), key, rng.randrange(4))
        for key in rng.sample(range(10**6), 900)
    ]
    return create_small_df(spark, rows, "desk string, id bigint, x bigint")


def test_global_row_number_is_ordered_across_balanced_partitions(skewed):
    order_by = [F.desc("x"), "id"]
    numbered_df = ranking.with_global_row_number(skewed, order_by, "place", total="n")
    rows = numbered_df.collect()
    assert [(row.place, row.n) for row in rows] == [
        (row_number, 900) for row_number in range(1, 901)
    ]
    assert [row.id for row in rows] == [
        row.id for row in skewed.orderBy(*order_by).collect()
    ]
    max_partition_rows = (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 200


def test_running_total_matches_window_sum(skewed):
    window = Window.partitionBy("desk").orderBy("id")
    assert_table_equal(
        ranking.with_running_totals(skewed, ["desk"], ["id"], {"so_far": "x"}),
        skewed.withColumn("so_far", F.sum("x").over(window)),
    )


def test_previous_value_matches_lag(skewed):
    window = Window.partitionBy("desk").orderBy("id")
    assert_table_equal(
        ranking.with_previous_value(skewed, ["desk"], ["id"], "x", "before"),
        skewed.withColumn("before", F.lag("x").over(window)),
    )


@pytest.mark.parametrize(
    ("ascending", "ids"), [(True, [2, 3, 4, 1]), (False, [4, 2, 3, 1])]
)
def test_nulls_sort_last(spark, ascending, ids):
    df = create_small_df(
        spark, [(1, None), (3, 2.0), (2, 2.0), (4, 5.0)], "id int, gap double"
    )
    top_df = ranking.top_k(df, [ranking.nulls_last("gap", ascending), "id"], 4)
    assert [row.id for row in top_df.orderBy("place").collect()] == ids


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limits",
    [{}, {"BROADCAST_BYTES": 0}, {"BROADCAST_BYTES": 0, "HOT_ROWS": 10, "HOT_KEYS": 3}],
    ids=["small table", "large table", "large table and hot keys"],
)
def test_lookup_matches_null_safe_join(spark, skewed, monkeypatch, how, limits):
    for name, value in limits.items():
        monkeypatch.setattr(joins, name, value)
    labels = {
        None: "none",
        "hot": "busy",
        **{f"g{n}": f"desk {n}" for n in range(0, 60, 2)},
    }
    lookup_df = create_small_df(spark, labels.items(), "desk string, label string")
    rows = skewed.collect()
    expected = {
        "left": [(*row, labels.get(row.desk)) for row in rows],
        "inner": [(*row, labels[row.desk]) for row in rows if row.desk in labels],
        "semi": [row for row in rows if row.desk in labels],
        "anti": [row for row in rows if row.desk not in labels],
    }
    assert_rows_equal(joins.lookup(skewed, lookup_df, ["desk"], how), expected[how])


def test_lookup_accounts_for_string_size_and_salts_hot_keys(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    lookup_df = (
        skewed.select("desk")
        .distinct()
        .withColumn("remark", F.repeat(F.lit("x"), 1000))
    )
    joined_df = joins.lookup(skewed.repartition(8), lookup_df, ["desk"])
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    partition_counts_df = joined_df.groupBy(F.spark_partition_id(), "desk").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 150


def test_sentinel_filters_are_complementary_and_keep_nulls(spark):
    df = create_small_df(spark, [(5,), (9999,), (None,)], "tenure bigint")
    assert_rows_equal(drop_sentinel(df, "tenure", 9999), [(5,), (None,)])
    assert_rows_equal(sentinel_rows(df, "tenure", 9999), [(9999,)])


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, None, "first"), (1, 2, None), (1, 1, "middle"), (2, None, "only")]
    df = create_small_df(spark, rows, "id int, version int, note string")
    latest_df = get_latest_per_key(df, "id", ["version"], versions=F.count("*"))
    assert_rows_equal(latest_df, [(1, 2, None, 3), (2, None, "only", 1)])


def test_chained_large_lookups_with_hot_keys_scan_input_once(
    spark, tmp_path, monkeypatch
):
    keys = ["a", "b", "c", "d"]
    key_exprs = (
        f"double(if(id % {n} = 0, NULL, id % {n * 3})) AS {key}"
        for n, key in enumerate(keys, 2)
    )
    spark.range(0, 600, 1, 4).selectExpr("id", *key_exprs).write.parquet(
        str(tmp_path / "rows")
    )
    joined_df = df = spark.read.parquet(str(tmp_path / "rows"))
    broadcast_result = association.compute_spearman_correlations(
        df, keys, "id"
    ).toArrow()

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    for key in keys:
        joined_df = joins.lookup(
            joined_df, df.select(key).distinct(), [key], same_keys=df
        )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert_table_equal(
        association.compute_spearman_correlations(df, keys, "id"), broadcast_result
    )


def test_top_k_per_group_matches_window_when_k_exceeds_threshold(skewed, setting):
    expected = ranking.top_k_per_group(skewed, ["desk"], ["id"], 20).toArrow()
    setting("spark.sql.optimizer.windowGroupLimitThreshold", "5")
    assert_table_equal(ranking.top_k_per_group(skewed, ["desk"], ["id"], 20), expected)
