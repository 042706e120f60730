"""Tests that streaming jobs produce the same output regardless of batching, failures and restarts."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.books import header_row, row_xml, sheet, value_cell, build_workbook
from tests.compare import assert_rows_equal, assert_table_equal, run_sql
from tests.samples import hours_after_start, make_sheet
from tierwise.queries import updates_sql
from tierwise.sources import storage
from tierwise.sources.inputs import read_sheet
from tierwise.sources.tables import VersionedTable
from tierwise.streaming import (
    crossings,
    customers,
    enrichment,
    penetration,
    quality,
    workbooks,
)
from tierwise.streaming.feed import FileSource, replay_table, read_update_stream

# Stream name -> (function that runs the stream and reads its output, reference SQL).
STREAMS = {
    "enrichment": (
        lambda updates, sheet, output: enrichment.run(updates, sheet, output).read(),
        updates_sql.STREAM_ENRICH_UPDATES,
    ),
    "customers": (
        lambda updates, _, output: customers.run(updates, output).rows(),
        updates_sql.STREAM_LATEST_CUSTOMER_STATE,
    ),
    "penetration": (
        lambda updates, _, output: penetration.run(updates, output).read(),
        updates_sql.STREAM_PRODUCT_PENETRATION,
    ),
    "quality": (
        lambda updates, _, output: quality.run(updates, output).rows(),
        updates_sql.STREAM_DAILY_QUALITY,
    ),
    "crossings": (
        lambda updates, sheet, output: crossings.read_active_crossings(
            crossings.run(updates, sheet, output)
        ),
        updates_sql.STREAM_TIER_CROSSINGS,
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileSource(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def send(inbox):
    """Return a function that writes an update file with an mtime about a year before the previous one."""
    file_counter = count()

    def write_updates(updates):
        file_index = next(file_counter)
        path = f"{inbox.folder}/{file_index}.parquet"
        pq.write_table(samples.make_updates_table(updates), path)
        os.utime(path, (0, hours_after_start(-9000 * file_index).timestamp()))

    return write_updates


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes a job fail once, right after the first write with a given tag commits."""

    def inject_failure(tag):
        original_touch = storage.touch

        def touch_and_fail(spark, file):
            original_touch(spark, file)
            if tag in file:
                monkeypatch.setattr(storage, "touch", original_touch)
                raise InterruptedError("stopped on purpose")

        monkeypatch.setattr(storage, "touch", touch_and_fail)

    return inject_failure


@pytest.mark.parametrize("name", STREAMS)
def test_restart_processes_updates_exactly_once(
    spark, tmp_path, awkward_dir, inbox, send, stop_once, setting, name
):
    def run():
        return run_stream(
            read_update_stream(spark, inbox),
            read_sheet(spark, awkward_dir),
            str(tmp_path),
        )

    setting("spark.sql.session.timeZone", "America/Lima")
    run_stream, reference_sql = STREAMS[name]
    updates = samples.make_edge_case_inputs()[1]
    send(updates[:100])
    send(updates[50:200])
    stop_once("batch-1")
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    send(updates[150:])
    assert_table_equal(run(), run_sql(reference_sql, awkward_dir))


def test_late_updates_revise_and_retract_crossings(spark, tmp_path, inbox, send):
    def process_updates(*updates):
        send(
            [
                {
                    "customer_id": 1,
                    "update_id": hour,
                    "changed_at": hours_after_start(hour),
                    "wealth": wealth,
                }
                for hour, wealth in updates
            ]
        )
        table = crossings.run(read_update_stream(spark, inbox), sheet_df, str(tmp_path))
        return crossings.read_active_crossings(table).select(
            "update_id", "from_tier", "to_tier"
        )

    sheet_df = make_sheet(spark, [{"wealth": 10.0 * tier} for tier in range(1, 6)])
    assert_rows_equal(process_updates((10, 5.0), (20, 30.0), (30, 39.0)), [(20, 1, 3)])
    assert_rows_equal(
        process_updates((15, 35.0), (25, 50.0)), [(15, 1, 3), (25, 3, 5), (30, 5, 3)]
    )
    assert_rows_equal(
        process_updates((5, 20.0), (27, 30.0)),
        [(10, 2, 1), (15, 1, 3), (25, 3, 5), (27, 5, 3)],
    )


def test_in_order_updates_do_not_read_tier_history(
    spark, tmp_path, inbox, send, monkeypatch
):
    def guarded_read(table, original_read=VersionedTable.read):
        assert not table.folder.endswith("tier_history")
        return original_read(table)

    monkeypatch.setattr(VersionedTable, "read", guarded_read)
    sheet_df = make_sheet(spark, [{"wealth": 10.0 * tier} for tier in range(1, 6)])
    for hour in (1, 2, 3):
        send(
            [
                {
                    "customer_id": 1,
                    "update_id": hour,
                    "changed_at": hours_after_start(hour),
                    "wealth": 10.0 * hour,
                }
            ]
        )
        table = crossings.run(read_update_stream(spark, inbox), sheet_df, str(tmp_path))
    assert_rows_equal(
        crossings.read_active_crossings(table).select("from_tier", "to_tier"),
        [(1, 2), (2, 3)],
    )


def test_partitioned_table_is_replayed_in_place(spark, tmp_path, monkeypatch):
    for i in range(3):
        (folder := tmp_path / "table" / f"tenure={9999 - i}").mkdir(parents=True)
        update = samples.make_updates_table([{"update_id": i}]).drop_columns("tenure")
        pq.write_table(update, folder / "part.parquet")
    monkeypatch.delattr(storage, "fresh_folder")
    daily_table = quality.run(
        replay_table(spark, str(tmp_path / "table"), batches=3), str(tmp_path)
    )
    assert len(daily_table.current_writes()) == 3
    assert_rows_equal(daily_table.rows().select("n_updates", "n_sentinel"), [(3, 1)])


def test_enrichment_reuses_frozen_statistics_and_quarantines_non_customers(
    spark, tmp_path, inbox, send
):
    for update_id, age in ((1, 40.0), (2, 70.0)):
        send(
            [{"update_id": update_id, "wealth": 1.0}, {"update_id": 9, "tenure": 9999}]
        )
        sheet_df = make_sheet(spark, [{"age": age, "wealth": 0.0}, {"wealth": age}])
        enriched_table = enrichment.run(
            read_update_stream(spark, inbox), sheet_df, str(tmp_path)
        )
    enriched_df = enriched_table.read().select("update_id", "age", "gap")
    assert_rows_equal(enriched_df, [(1, 40.0, 39.0), (2, 40.0, 39.0)])
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/non_customer_updates")
        .read()
        .select("update_id"),
        [(9,)],
    )
    state_df = spark.read.format("statestore").load(f"{enriched_table.folder}/progress")
    assert state_df.select("key.*").columns == ["update_id"]


@pytest.mark.parametrize("stopped_at", ["batch-1", "add-overlooked"])
def test_each_workbook_is_ingested_exactly_once(
    spark, tmp_path, inbox, stop_once, stopped_at
):
    workbook = build_workbook(
        sheet(
            header_row("tenure", "wealth"),
            row_xml(2, value_cell(9999), value_cell(2.5)),
        )
    )
    # The corrupt files are synthetic test data.
    files = dict.fromkeys(["a.xlsx", "_b.xlsx", "c.txt"], workbook)
    files |= {"cut.xlsx": workbook[:99], "none.xlsx": b""}
    for name, content in files.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    stop_once(stopped_at)
    with pytest.raises(Exception, match="stopped on purpose"):
        workbooks.run(spark, inbox, str(tmp_path))

    copy_path = tmp_path / "inbox" / "a [copy].xlsx"
    copy_path.write_bytes(workbook)
    os.utime(copy_path, (0, 86_400))
    valid_names = ("a.xlsx", "_b.xlsx", "a [copy].xlsx")
    assert_rows_equal(
        workbooks.run(spark, inbox, str(tmp_path)).read(),
        [(name, "loaded", 1, 1, 2.5) for name in valid_names]
        + [(name, "unreadable", 0, 0, 0.0) for name in ("cut.xlsx", "none.xlsx")],
    )
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/arrived_rows").read().select("file_name"),
        zip(valid_names),
    )


def test_glob_characters_in_file_names_do_not_cause_duplicates(spark, tmp_path):
    names = ["plain", "square [1]", "curly {2}", "star*"]
    for subfolder in ("books", "updates"):
        (tmp_path / subfolder).mkdir()
    for i, name in enumerate(names):
        workbook = build_workbook(
            sheet(header_row("tenure"), row_xml(2, value_cell(i)))
        )
        (tmp_path / "books" / f"{name}.xlsx").write_bytes(workbook)
        update = samples.make_updates_table([{"update_id": i}])
        pq.write_table(update, tmp_path / "updates" / f"{name}.parquet")

    workbooks.run(spark, FileSource(f"{tmp_path}/books"), str(tmp_path))
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/arrived_rows").read().select("tenure"),
        zip(range(4)),
    )
    daily_table = quality.run(
        read_update_stream(spark, FileSource(f"{tmp_path}/updates")), str(tmp_path)
    )
    assert_rows_equal(daily_table.rows().select("n_updates"), [(4,)])
