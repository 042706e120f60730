"""Tests for exporting DataFrames as Excel workbooks."""

import logging
import math
import re
import time
import zipfile
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from xml.dom import minidom

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_tuples
from tierwise.operators.columns import nan_to_null
from tierwise.operators.frames import create_small_df
from tierwise.plans.layout import pack_columns
from tierwise.queries import workbooks as queries
from tierwise.sources import storage
from tierwise.sources.export import export_workbooks
from tierwise.sources.inputs import read_sheet
from tierwise.sources.published import Published


@pytest.mark.parametrize(
    "inputs", ["data_dir", "awkward_dir", "blank_dir", "empty_dir"]
)
def test_sheet_round_trips(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    expected_df = pack_columns(
        nan_to_null(read_sheet(spark, input_dir)).replace("", None)
    )
    exported_df = queries.export_workbooks(spark, input_dir)
    assert exported_df.dtypes == expected_df.dtypes
    assert sorted(to_tuples(exported_df)) == sorted(to_tuples(expected_df))


def test_edge_case_strings_round_trip(spark, tmp_path):
    # Synthetic values covering every escaping rule.
    texts = [
        "  padded\t",
        "a\r\nb\rc\n",
        "<b>&amp;\"'</b>]]><!-- </row>",
        "\x00\x01\x0b\x1f\ufffe\uffff",
        "_x000D_ _x005F_ __x0041__",
        "_x0041\r",
        "\r",
        "é 単 😀\r😀 \x85\u2028",
        "=1+1",
        "007",
    ]
    long_text = "😀&" * 20_000
    rows = [*enumerate(texts), (-1, ""), (-2, long_text)]
    export = export_workbooks(
        create_small_df(spark, rows, "id int, `<a & b>` string"), str(tmp_path)
    )
    assert_rows_equal(
        export.read(), [*enumerate(texts), (-1, None), (-2, long_text[:32_767])]
    )


def test_edge_case_numbers_round_trip(spark, tmp_path):
    rows = [
        (2**63 - 1, 5e-324, True),
        (-(2**63), -1.7976931348623157e308, False),
        (1, 0.1 + 0.2, None),
    ]
    df = create_small_df(
        spark, [*rows, (2, math.nan, True)], "id bigint, x double, held boolean"
    )
    actual = to_tuples(export_workbooks(df, str(tmp_path)).read())
    assert sorted(actual) == sorted([*rows, (2, None, True)])


def test_workbooks_are_row_limited_well_formed_and_logged(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tierwise")
    df = spark.range(0, 25, 1, 1).withColumn("label", F.col("id").cast("string"))
    export = export_workbooks(df, str(tmp_path / "new [folder]"), rows_per_workbook=10)
    files = sorted(export.manifest.collect())
    assert [file.row_count for file in files] == [10, 10, 5]
    for file in files:
        path = Path(export.folder, file.file_name)
        assert path.stat().st_size == file.size_bytes
        with zipfile.ZipFile(path) as package:
            parts = {
                name: minidom.parseString(package.read(name))
                for name in package.namelist()
            }
        declared_parts = parts["[Content_Types].xml"].getElementsByTagName("Override")
        assert all(
            part.getAttribute("PartName")[1:] in parts for part in declared_parts
        )
        header, *rows = parts["xl/worksheets/sheet1.xml"].getElementsByTagName("row")
        assert [t.firstChild.data for t in header.getElementsByTagName("t")] == [
            "id",
            "label",
        ]
        assert len(rows) == file.row_count
        assert [cell.getAttribute("t") for cell in rows[0].childNodes] == [
            "",
            "inlineStr",
        ]
        assert f"{file.file_name}: {file.row_count} rows" in caplog.text
    assert "exported 25 rows" in caplog.text


def read_exported_ids(export_dir):
    sheets = (
        zipfile.Path(file, "xl/worksheets/sheet1.xml")
        for file in export_dir.rglob("*.xlsx")
    )
    return sorted(
        int(n) for sheet in sheets for n in re.findall(r"<v>(\d+)", sheet.read_text())
    )


def test_failed_export_keeps_previous_output_and_next_export_overwrites_it(
    spark, tmp_path
):
    export_workbooks(spark.range(0, 3, 1, 3), str(tmp_path))
    failing_df = spark.range(0, 40_000, 1, 1).filter(
        F.expr("assert_true(id < 39999, 'stop') IS NULL")
    )
    with pytest.raises(Exception, match="stop"):
        export_workbooks(failing_df, str(tmp_path), rows_per_workbook=3000)
    assert read_exported_ids(tmp_path) == [0, 1, 2]
    assert not list(tmp_path.rglob("*.pending"))

    assert_rows_equal(
        export_workbooks(spark.range(7, 9), str(tmp_path)).read(), [(7,), (8,)]
    )
    assert read_exported_ids(tmp_path) == [7, 8]


@pytest.mark.parametrize(
    "moves", [0, 3, 7, 9], ids=lambda moves: f"after {moves} moves"
)
def test_rerun_after_crash_exports_each_row_exactly_once(
    spark, tmp_path, monkeypatch, moves
):
    @contextmanager
    def scratch_folder_without_cleanup(spark, parent):
        storage.make_folder(spark, f"{parent}/killed")
        yield f"{parent}/killed"

    def simulate_crash(*_):
        raise InterruptedError

    def move_until_crash(spark, files, *target, move_all=storage.move_all):
        for file in files:
            action = move_all if next(move_counter) < moves else simulate_crash
            action(spark, [file], *target)

    df = spark.range(0, 9, 1, 3)
    move_counter = count()
    export_workbooks(df, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "scratch_folder", scratch_folder_without_cleanup)
        patch.setattr(storage, "move_all", move_until_crash)
        patch.setattr(storage, "touch", simulate_crash)
        export_workbooks(df, str(tmp_path))
    assert Published(spark, str(tmp_path)).exists() == (moves == 0)
    export_workbooks(df, str(tmp_path))
    assert read_exported_ids(tmp_path) == list(range(9))


def test_task_retry_does_not_duplicate_workbooks(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            deadline = time.monotonic() + 20
            while not list(tmp_path.rglob("*.pending")) and time.monotonic() < deadline:
                time.sleep(0.05)
            if list(tmp_path.rglob("*.pending")):
                (tmp_path / "first attempt wrote").touch()
            raise OSError("lost on purpose")

    flaky_df = spark.range(0, 100_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    export = export_workbooks(flaky_df, str(tmp_path), rows_per_workbook=10_000)
    assert (tmp_path / "first attempt wrote").exists()
    assert not list(tmp_path.rglob("*.pending"))
    assert len(list(tmp_path.rglob("*.xlsx"))) == 10
    assert sorted(to_tuples(export.read())) == list(zip(range(100_000)))


def test_rejects_unsupported_column_type_and_excessive_row_limit(spark, tmp_path):
    with pytest.raises(TypeError, match="flags"):
        export_workbooks(
            spark.range(1).select(F.array("id").alias("flags")), str(tmp_path)
        )
    with pytest.raises(ValueError, match="1048575"):
        export_workbooks(spark.range(1), str(tmp_path), rows_per_workbook=2**20)
