"""Tests for batch job output, logging, validation and recovery after a failure."""

import logging

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.books import header_row, row_xml, sheet, value_cell, build_workbook
from tests.compare import assert_rows_equal, assert_table_equal, run_sql
from tests.samples import hours_after_start, make_sheet, make_updates
from tierwise.jobs import extracts, portfolio, reports
from tierwise.jobs.controls import ReconciliationError
from tierwise.jobs.history import HistoryStore, write_month_end_snapshots
from tierwise.jobs.refresh import PortfolioStore, refresh_portfolio
from tierwise.jobs.workbooks import enrich_workbooks, run_workbook_reports
from tierwise.operators.columns import SchemaError
from tierwise.plans import cleaning, products
from tierwise.queries import (
    cleaning_sql,
    products_sql,
    profiles_sql,
    segments_sql,
    tiers_sql,
    young_sql,
)
from tierwise.rules import Rules
from tierwise.sources.inputs import read_catalog, read_sheet
from tierwise.sources.published import Published

ROWS = [
    {"customer_id": 1, "tenure": 5, "age": 20.0, "wealth": 10.0},
    {"customer_id": 1, "tenure": 9999, "age": 130.0},
    {"customer_id": 2, "wealth": 30.0},
]


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Published(spark, f"{tmp_path}/{name}")


@pytest.mark.parametrize(
    "job", [portfolio.validate_sheet, portfolio.clean_sheet, portfolio.enrich_sheet]
)
def test_missing_column_fails_job_before_writing(spark, tmp_path, job):
    with pytest.raises(SchemaError, match="inv_bond is absent"):
        job(make_sheet(spark, ROWS).drop("inv_bond"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_validation_quarantines_each_invalid_row_once(spark, tmp_path, table):
    portfolio.validate_sheet(make_sheet(spark, ROWS), str(tmp_path))
    invalid_df = table("faulty_rows").read()
    assert len(invalid_df.columns) == 76
    failed_checks = ["repeated_id", "not_customer", "bad_age", "no_wealth"]
    assert_rows_equal(invalid_df.select("sheet_row", "faults"), [(2, failed_checks)])
    assert_table_equal(
        table("sound_rows").read(), make_sheet(spark, ROWS).filter("sheet_row != 2")
    )


def test_cleaning_writes_non_customers_separately(spark, tmp_path, table):
    portfolio.clean_sheet(make_sheet(spark, ROWS), str(tmp_path))
    assert len(table("cleaned").read().columns) == 75
    assert_rows_equal(table("cleaned").read().select("sheet_row"), [(1,), (3,)])
    assert_table_equal(
        table("non_customers").read(), make_sheet(spark, ROWS).filter("sheet_row = 2")
    )


def test_row_count_mismatch_fails_reconciliation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cleaning, "clean_with", lambda df, *_: df.filter("sheet_row = 1")
    )
    with pytest.raises(ReconciliationError, match="do not add up to the 3"):
        portfolio.clean_sheet(make_sheet(spark, ROWS), str(tmp_path))


def test_enrichment_logs_summary_and_overwrites_output(spark, tmp_path, table, caplog):
    caplog.set_level(logging.INFO, "tierwise")
    table("enriched").replace(spark.range(9))
    portfolio.enrich_sheet(make_sheet(spark, ROWS), str(tmp_path))
    enriched_df = table("enriched").read()
    assert (enriched_df.count(), len(enriched_df.columns)) == (2, 82)
    for message in (
        "3 as loaded, 2 after",
        "Black starts at 30.0",
        "gap (1)",
        "wrote 2 rows",
    ):
        assert message in caplog.text


def test_first_only_enriches_only_the_first_workbook(spark, tmp_path, table, caplog):
    caplog.set_level(logging.INFO, "tierwise")
    header = header_row("customer_id", "tenure")
    for name, key in (("a.xlsx", 1), ("Z.xlsx", 2)):
        rows = row_xml(2, value_cell(key)), row_xml(
            3, value_cell(key), value_cell(9999)
        )
        (tmp_path / name).write_bytes(build_workbook(sheet(header, *rows)))
    export_df = enrich_workbooks(
        spark, str(tmp_path), str(tmp_path), first_only=True
    ).read()
    assert len(export_df.columns) == 83
    assert_rows_equal(
        export_df.select("file_name", "source_row", "customer_id"), [("Z.xlsx", 2, 2)]
    )
    assert_rows_equal(
        table("non_customers").read().select("file_name", "source_row"), [("Z.xlsx", 3)]
    )
    for message in (
        "set aside 1 rows",
        "still hold nulls: tenure (1)",
        "exported 1 rows",
    ):
        assert message in caplog.text


def test_ordered_export_writes_one_workbook_in_input_order(spark, tmp_path, caplog):
    file_names = [f"{letter}.xlsx" for letter in "ABab"]
    for name in file_names:
        rows = (row_xml(number, value_cell(-number)) for number in range(2, 12))
        (tmp_path / name).write_bytes(
            build_workbook(sheet(header_row("Assets"), *rows))
        )
    folder = str(tmp_path)
    export = enrich_workbooks(
        spark, folder, folder, in_order=True, headers={"wealth": "Assets"}
    )
    assert export.manifest.count() == 1
    actual = export.read().select("file_name", "wealth").collect()
    assert actual == [(name, -number) for name in file_names for number in range(2, 12)]
    assert "tenure is absent from 4 workbooks" in caplog.text
    assert "wealth is absent" not in caplog.text


def test_reports_resume_after_failure_and_rerun_on_new_input(
    spark, tmp_path, table, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    input_dir = samples.write_inputs(
        tmp_path / "in", samples.make_edge_case_inputs()[0]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(products, "top_products", interrupt)
        reports.run_reports(spark, input_dir, str(tmp_path))
    assert table("enrich_portfolio").exists() and not table("top_products").exists()

    shapes = reports.run_reports(spark, input_dir, str(tmp_path)).collect()
    assert len(shapes) == 13
    modules = (
        cleaning_sql,
        products_sql,
        profiles_sql,
        segments_sql,
        tiers_sql,
        young_sql,
    )
    sql_by_name = {
        name.lower(): sql for module in modules for name, sql in vars(module).items()
    }
    for name, row_count, column_count in shapes:
        expected = run_sql(sql_by_name[name], input_dir)
        assert_table_equal(table(name).read(), expected)
        assert (row_count, column_count) == expected.shape
        assert not table(name).superseded()

    samples.write_inputs(tmp_path / "in", ROWS)
    reports.run_reports(spark, input_dir, str(tmp_path))
    assert table("enrich_portfolio").read().count() == 2
    assert all(table(shape.report).superseded() for shape in shapes)


def test_call_list_is_sorted_across_part_files(
    spark, awkward_dir, tmp_path, many_partitions
):
    call_list = extracts.write_call_list(read_sheet(spark, awkward_dir), str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, call_list.count() + 1))


def test_merge_is_order_independent_idempotent_and_atomic(spark, tmp_path):
    store = PortfolioStore(spark, str(tmp_path))
    store.start_from(
        make_sheet(spark, [{"customer_id": key, "wealth": 1.0} for key in (1, 2, 3)])
    )
    newer_batch = [
        {
            "update_id": 5,
            "customer_id": 1,
            "changed_at": hours_after_start(9),
            "tenure": 9999,
        },
        {"update_id": 6, "customer_id": 2, "sent_at": hours_after_start(9)},
        {"update_id": 7, "customer_id": None},
    ]
    older_batch = [
        {
            "update_id": 8,
            "customer_id": 1,
            "changed_at": hours_after_start(1),
            "wealth": 2.0,
        },
        {
            "update_id": 4,
            "customer_id": 2,
            "changed_at": hours_after_start(9),
            "wealth": 2.0,
        },
        {"update_id": 9, "customer_id": 4, "wealth": 2.0},
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        store.merge(make_updates(spark, batch))
    failing_df = make_updates(spark, [{"customer_id": 3}]).repartition(2)
    with pytest.raises(Exception, match="stop"):
        store.merge(
            failing_df.filter("assert_true(customer_id IS NULL, 'stop') IS NULL")
        )

    assert_rows_equal(
        store.customers().select("customer_id", "wealth", "origin", "update_id"),
        [(2, None, "updated", 6), (3, 1.0, "sheet", None), (4, 2.0, "inserted", 9)],
    )
    assert_rows_equal(store.quarantine.rows().select("update_id"), [(7,)])


def test_workbook_reports_end_to_end(spark, tmp_path, table, awkward_dir):
    for name, wealth in (("a.xlsx", 3), ("B.xlsx", 1)):
        rows = (
            row_xml(2, value_cell(wealth)),
            row_xml(7, value_cell(wealth + 1)),
            row_xml(8, value_cell(9), value_cell(9999)),
        )
        (tmp_path / name).write_bytes(
            build_workbook(sheet(header_row("Assets", "tenure"), *rows))
        )
    folder = str(tmp_path)
    rules = Rules(tier_labels=("Low", "High"))
    catalog_df = read_catalog(spark, awkward_dir)
    for headers in ({}, {"wealth": "Assets"}):
        totals = run_workbook_reports(
            folder, catalog_df, folder, rules, headers
        ).collect()

    totals = {report: metrics for report, *metrics in totals}
    assert len(totals) == 13
    assert totals["tier_ladder"] == [2, 1.0 + 3.0]
    assert totals["enrich_portfolio"] == [4, 2.0 + 1.0]
    assert totals["upgrade_candidates"] == [4, 1 + 2 + 4 + 5]
    assert pq.read_table(tmp_path / "enrich_portfolio").num_rows == 4
    loaded_df = read_sheet(spark, folder)
    assert loaded_df.dtypes == read_sheet(spark, awkward_dir).dtypes
    assert_rows_equal(
        loaded_df.select("sheet_row", "wealth"),
        enumerate([1.0, 2.0, 9.0, 3.0, 4.0, 9.0], 1),
    )


def test_external_readers_see_only_the_latest_version(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tierwise")
    sheet_df = make_sheet(
        spark, [{"customer_id": key, "wealth": 1.0} for key in (1, 2, 3)]
    )
    updates_df = make_updates(
        spark, [{"customer_id": 2, "tenure": 9999}, {"customer_id": 3}]
    )
    for _ in range(2):
        refresh_portfolio(sheet_df, updates_df, str(tmp_path))
        for actual in (pq.read_table(tmp_path), spark.read.parquet(str(tmp_path))):
            assert_rows_equal(
                actual.select(["customer_id", "origin"]), [(1, "sheet"), (3, "updated")]
            )
    assert (
        sum(pq.read_table(file).num_rows for file in tmp_path.rglob("*.parquet")) == 2
    )
    assert (
        "first edition has 3 rows" in caplog.text
        and "refreshed edition has 2" in caplog.text
    )


def test_late_arriving_update_turns_noop_update_into_version(spark, tmp_path):
    def apply_update(hour, wealth):
        update = {
            "update_id": hour,
            "customer_id": 1,
            "changed_at": hours_after_start(hour),
            "wealth": wealth,
        }
        store.add(make_updates(spark, [update]))
        return store.versions().select(
            "version", "update_id", "valid_to", "changed_columns"
        )

    store = HistoryStore(spark, str(tmp_path))
    store.start_from(make_sheet(spark, [{"customer_id": 1, "wealth": 1.0}]))
    assert_rows_equal(apply_update(9, 1.0), [(1, None, None, None)])
    expected = [
        (1, None, hours_after_start(5), None),
        (2, 5, hours_after_start(9), "wealth"),
        (3, 9, None, "wealth"),
    ]
    assert_rows_equal(apply_update(5, 2.0), expected)
    assert_rows_equal(apply_update(5, 2.0), expected)


def test_snapshots_are_partitioned_by_month_and_overwritten_on_rerun(spark, tmp_path):
    updates = [
        {"customer_id": 2},
        {"customer_id": 3, "changed_at": hours_after_start(24 * 70)},
    ]
    for _ in range(2):
        write_month_end_snapshots(
            make_sheet(spark, ROWS), make_updates(spark, updates), str(tmp_path)
        )
    partition_dirs = sorted((tmp_path / "month_ends").iterdir())
    customer_ids = [
        sorted(pq.read_table(path)["customer_id"].to_pylist())
        for path in partition_dirs
    ]
    assert customer_ids == [[2], [2, 3]]
