"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_rows_equal
from tests.samples import hours_after_start, make_sheet, make_updates
from tierwise.jobs.history import HistoryStore, write_month_end_snapshots
from tierwise.operators import joins
from tierwise.operators.rows import get_latest_per_key
from tierwise.queries import cleaning, products, profiles, tiers, workbooks


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("query", [cleaning.enrich_portfolio, cleaning.clean_portfolio])
def test_enrichment_has_no_shuffle_or_python_udf(spark, data_dir, written, query):
    query(spark, data_dir)
    assert written and not re.search(
        "Exchange|Join|Python|Arrow|Window", "".join(written)
    )


def test_workbook_export_shuffles_only_file_names(
    spark, data_dir, written, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    workbooks.workbooks_to_enriched_export(spark, data_dir)
    assert "Join" not in "".join(written)
    assert re.findall(r"Exchange (\w+\(\w+)", "".join(written)) == [
        "rangepartitioning(file_name"
    ]


def test_month_end_snapshots_share_one_shuffle(spark, tmp_path, written):
    sheet_df = make_sheet(spark, [{"customer_id": key} for key in (1, 2, 2, 4, None)])
    update_days = ((1, 3), (1, 2), (3, 40), (1, 70), (3, 71))
    updates = [
        {"customer_id": key, "changed_at": hours_after_start(24 * day)}
        for key, day in update_days
    ]
    write_month_end_snapshots(sheet_df, make_updates(spark, updates), str(tmp_path))
    assert sum(bool(re.search(r"\bExchange", plan)) for plan in written) == 1

    snapshots_df = spark.read.parquet(str(tmp_path / "month_ends"))
    expected = [
        *((1, 1, "updated", 1), (1, 2, "sheet", None)),
        *((2, 1, "updated", 1), (2, 2, "sheet", None), (2, 3, "inserted", 3)),
        *((3, 1, "updated", 4), (3, 2, "sheet", None), (3, 3, "inserted", 5)),
        *((month, 4, "sheet", None) for month in (1, 2, 3)),
    ]
    actual = snapshots_df.selectExpr(
        "month(month_end)", "customer_id", "origin", "update_id"
    )
    assert_rows_equal(actual, expected)


def test_latest_per_key_limits_rows_and_prunes_columns_before_shuffle(
    spark, tmp_path, plan_of
):
    path = str(tmp_path / "rows")
    spark.range(9).selectExpr("id % 2 AS key", "id", "-id AS unread").write.parquet(
        path
    )
    plan = plan_of(
        get_latest_per_key(spark.read.parquet(path), "key", ["id"]).select("id")
    )
    assert (
        re.search(r"Exchange.*\n.*WindowGroupLimit.*1, Partial", plan)
        and "unread" not in plan
    )


def test_history_batch_uses_one_shuffle(spark, tmp_path, written):
    store = HistoryStore(spark, str(tmp_path))
    store.start_from(make_sheet(spark, [{"customer_id": 1}]))
    store.add(
        make_updates(spark, [{"customer_id": key, "wealth": 1.0} for key in (1, 2)])
    )
    assert re.findall(r"\bExchange (\w+\(\w+)", written[-1]) == [
        "hashpartitioning(customer_id"
    ]


def test_archived_workbooks_are_extracted_in_the_scan_stage(spark, data_dir, plan_of):
    plan = plan_of(workbooks.infer_workbook_schema(spark, data_dir))
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan.partition("MapInArrow")[2]
    )


def test_upgrade_candidates_use_column_pruning_pushdown_and_top_k(
    spark, data_dir, plan_of
):
    plan = plan_of(tiers.upgrade_candidates(spark, data_dir))
    assert (
        "struct<sheet_row:bigint,customer_id:bigint,tenure:bigint,wealth:double>"
        in plan
    )
    assert "PushedFilters: [Not(EqualNullSafe(tenure,9999))]" in plan
    assert "TakeOrderedAndProject(limit=10" in plan and "Exchange" not in plan


def test_candidates_per_portfolio_code_are_limited_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(tiers.upgrade_candidates_per_portfolio_code(spark, data_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*10, Partial", plan)


@pytest.mark.parametrize(
    "query", [tiers.deciles_by_measure, products.next_product_offer]
)
def test_per_customer_queries_have_no_shuffle(spark, data_dir, plan_of, query):
    assert not re.search(r"\bExchange", plan_of(query(spark, data_dir)))


@pytest.mark.parametrize(
    "query", [tiers.wealth_rank, tiers.tiers_within_portfolio_code]
)
def test_ranking_avoids_single_partition_and_window(spark, data_dir, plan_of, query):
    assert not re.search("SinglePartition|Window", plan_of(query(spark, data_dir)))


@pytest.mark.parametrize(
    "query", [profiles.null_profile, profiles.zero_profile, products.indicator_totals]
)
def test_multi_column_report_uses_one_scan(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir)).count("FileScan") == 1
