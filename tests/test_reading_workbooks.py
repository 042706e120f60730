"""Tests for workbook discovery, validation and loading, using synthetic and deliberately corrupt files."""

import random
import re
import tracemalloc
from collections import Counter
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from tests import books
from tests.books import header_row, row_xml, sheet, value_cell, text, build_workbook
from tests.compare import assert_rows_equal, to_tuples, run_sql
from tests.samples import write_inputs
from tierwise.jobs import workbooks as jobs
from tierwise.operators.frames import create_small_df
from tierwise.plans.layout import ARRAY_ELEMENT_TYPES, unpack_columns
from tierwise.queries import workbooks as queries
from tierwise.queries.cleaning_sql import ENRICH_PORTFOLIO
from tierwise.schema import SHEET_COLUMNS, SHEET_TYPES
from tierwise.sources import listing, workbooks, xlsx
from tierwise.sources.files import restore_archive
from tierwise.sources.listing import find_workbooks
from tierwise.sources.published import Published

TYPES = {"id": "bigint", "flag": "int", "amount": "double", "note": "string"}


def stage_workbooks(spark, folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return find_workbooks(spark, str(folder))


def make_large_sheet(num_rows):
    return sheet(
        header_row("id"),
        *(row_xml(n, value_cell(n * 7919 % 100_003)) for n in range(2, num_rows + 2)),
    )


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def inputs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def delivered(inputs):
    """Return the bytes of each input workbook, keyed by file name."""
    archive = pq.read_table(f"{inputs}/workbook_files.parquet").to_pylist()
    files = {file["file_name"]: file["content"] for file in archive}
    return {name: files[name] for name in sorted(files) if name.endswith(".xlsx")}


@pytest.fixture(scope="module")
def opened(delivered):
    return {
        name: books.read_workbook_reference(content)
        for name, content in delivered.items()
    }


@pytest.fixture(scope="module")
def loaded(opened):
    return [
        {
            "file_name": name,
            "source_row": row_number,
            **books.cast_row(cells, SHEET_TYPES),
        }
        for name, workbook in opened.items()
        if workbook
        for row_number, cells in workbook[1].items()
    ]


def test_parses_all_cell_types(spark, tmp_path):
    shared_strings = [
        "<t>note</t>",
        "<r><t> rich</t></r><r><t> é </t></r><rPh><t>x</t></rPh>",
        "<t/>",
    ]
    content = sheet(
        row_xml(
            1,
            text("amount"),
            value_cell(0, "s"),
            text("id"),
            text("flag"),
            text("id"),
            text("ID"),
        ),
        row_xml(
            2,
            value_cell("1.5"),
            value_cell(1, "s"),
            value_cell(2**53 + 1),
            value_cell(1, "b"),
            value_cell(8),
        ),
        row_xml(
            3,
            "<c><f>2+2</f><v>4</v></c>",
            value_cell("1.50E+3"),
            text("12.0"),
            value_cell(2**31),
        ),
        row_xml(
            5,
            text(" 7"),
            value_cell("a_x000A_&amp;_x005F_x000A_", "str"),
            value_cell("1.5"),
        ),
        row_xml(6, value_cell("#N/A", "e"), value_cell(2, "s"), "<c/>", text("")),
        row_xml(7, value_cell(1, at="D7")),
        f"<row>{text('only under no header', at='AA8')}</row>",
    )
    file_listing = stage_workbooks(
        spark, tmp_path, {"a.xlsx": build_workbook(content, shared_strings)}
    )
    result = workbooks.load(file_listing, {**TYPES, "absent": "double"})
    assert_rows_equal(
        result.rows.drop("file_name"),
        [
            (2, 2**53 + 1, 1, 1.5, " rich é ", None),
            (3, 12, None, 4.0, "1.50E+3", None),
            (5, None, None, None, "a\n&_x000A_", None),
            (7, None, 1, None, None, None),
            (8, None, None, None, None, None),
        ],
    )


def test_discovers_all_files_with_xlsx_extension(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FILES_PER_PAGE", 3)
    workbook = build_workbook(make_large_sheet(1))
    valid_names = [
        "B.xlsx",
        "a [1] {2} %41 +#?.xlsx",
        "_a.xlsx",
        "_k=v.xlsx",
        ".a.xlsx",
        "é.xlsx",
    ]
    files = dict.fromkeys([*valid_names, "c.XLSX", "d.xlsx.bak"], workbook) | {
        "empty.xlsx": b""
    }
    folder = tmp_path / "in [box] %20"
    (folder / "nested.xlsx").mkdir(parents=True)
    (folder / "nested.xlsx" / "inner.xlsx").write_bytes(workbook)
    file_listing = stage_workbooks(spark, folder, files)

    names = sorted([*valid_names, "empty.xlsx"])
    expected = [
        (name, len(files[name]), position, position == 1)
        for position, name in enumerate(names, 1)
    ]
    assert_rows_equal(file_listing.numbered(), expected)
    assert_rows_equal(file_listing.first().files, [expected[0][:2]])
    result = workbooks.load(file_listing, TYPES)
    assert_rows_equal(result.rows.select("file_name"), zip(valid_names))


@pytest.mark.parametrize("name", ["", "absent"])
def test_folder_without_workbooks_raises_error_with_path(spark, tmp_path, name):
    (tmp_path / "note.txt").write_text("x")
    with pytest.raises(FileNotFoundError, match=re.escape(str(tmp_path / name))):
        find_workbooks(spark, str(tmp_path / name))


def test_corrupt_files_are_skipped_and_quarantined(spark, tmp_path, caplog):
    valid_xml = make_large_sheet(5000)
    corrupt_files = {
        "cut.xlsx": build_workbook(valid_xml)[:900],
        "late_fault.xlsx": build_workbook(
            valid_xml.replace('<row r="4000">', '<row r="4000"><c>')
        ),
        "no_string.xlsx": build_workbook(
            sheet(
                header_row("id"),
                row_xml(2, value_cell(1)),
                row_xml(3, value_cell(5, "s")),
            )
        ),
        "same_row.xlsx": build_workbook(
            sheet(
                header_row("id"), row_xml(2, value_cell(1)), row_xml(2, value_cell(1))
            )
        ),
        "~$lock.xlsx": b"desk",
    }
    file_listing = stage_workbooks(
        spark,
        tmp_path / "in",
        {"sound.xlsx": build_workbook(valid_xml), **corrupt_files},
    )
    for _ in range(2):
        jobs.ingest(file_listing, str(tmp_path), headers={"customer_id": "id"})

    loaded_df = Published(spark, f"{tmp_path}/loaded_rows").read()
    assert len(loaded_df.columns) == 76
    expected = [("sound.xlsx", n, n * 7919 % 100_003) for n in range(2, 5002)]
    assert_rows_equal(
        loaded_df.select("file_name", "source_row", "customer_id"), expected
    )
    quarantine_df = Published(spark, f"{tmp_path}/unreadable_files").read()
    assert_rows_equal(quarantine_df.select("file_name"), zip(corrupt_files))
    assert "skipped 5 unreadable files" in caplog.text
    with pytest.raises(Exception, match=r"\.xlsx: "):
        workbooks.read_strict(file_listing, TYPES).count()


@pytest.mark.parametrize(
    "rewrite",
    [
        lambda xml: xml,
        lambda xml: re.sub(r' r="\d*[1-8]"', "", xml),
        lambda xml: re.sub(r"<(/?)", r"<\1x:", xml).replace("xmlns", "xmlns:x"),
        lambda xml: xml.replace("</row>", "</row>\n  "),
        lambda xml: xml.replace('0"><c', '0"><!-- </row><row r="1"> --><c'),
    ],
    ids=["plain", "unnumbered rows", "prefixed", "indented", "comments"],
)
def test_streams_xml_variants_with_bounded_memory(rewrite):
    content = build_workbook(rewrite(make_large_sheet(12_000)))
    expected = (
        (n, "id" if n == 1 else str(n * 7919 % 100_003)) for n in range(1, 12_002)
    )
    tracemalloc.start()
    try:
        for (row_number, cells), expected_row in zip(
            xlsx.read_rows(content), expected, strict=True
        ):
            assert (row_number, cells[1][1]) == expected_row
        assert tracemalloc.get_traced_memory()[1] < 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("neighbours", [0, 3, 16])
def test_corrupt_file_detection_is_independent_of_other_files(
    spark, tmp_path, neighbours
):
    xml = make_large_sheet(30_000)
    files = {f"sound {i}.xlsx": build_workbook(xml) for i in range(neighbours)}
    files["repeated.xlsx"] = build_workbook(
        xml.replace('<row r="20001">', '<row r="20000">')
    )
    result = workbooks.load(stage_workbooks(spark, tmp_path, files), TYPES)
    assert_rows_equal(
        result.files.filter("problem IS NOT NULL").select("file_name"),
        [("repeated.xlsx",)],
    )
    assert result.rows.count() == 30_000 * neighbours


def test_sheet_row_is_contiguous_and_ordered_by_file_name(spark, tmp_path):
    row_counts = {f"{letter}{i}.xlsx": i % 4 for letter in "aBé" for i in range(12)}
    files = {
        name: build_workbook(make_large_sheet(num_rows))
        for name, num_rows in row_counts.items()
    }
    result = workbooks.load(
        stage_workbooks(spark, tmp_path, files | {"a5 cut.xlsx": b"PK"}), TYPES
    )
    source_keys = [
        (name, row + 2)
        for name in sorted(row_counts)
        for row in range(row_counts[name])
    ]
    expected = [
        (sheet_row, *source_key) for sheet_row, source_key in enumerate(source_keys, 1)
    ]
    assert_rows_equal(
        result.sheet.select("sheet_row", "file_name", "source_row"), expected
    )


def test_convert_preserves_column_order_and_writes_to_fixed_path(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "tierwise")
    files = {
        "a.xlsx": build_workbook(
            sheet(
                header_row("new one", "z"),
                row_xml(2, value_cell(1, "b"), value_cell("2.50")),
            )
        ),
        "B.xlsx": build_workbook(
            sheet(
                header_row("z", "m.x", "blank"), row_xml(2, text("hi"), value_cell(7))
            )
        ),
        "cut.xlsx": b"PK",
    }
    stage_workbooks(spark, tmp_path / "in", files)
    for _ in range(2):
        jobs.convert_workbooks(spark, str(tmp_path / "in"), str(tmp_path))
    converted = pq.read_table(tmp_path / "converted")
    assert converted.column_names == [
        "file_name",
        "source_row",
        "z",
        "m.x",
        "blank",
        "new one",
    ]
    assert_rows_equal(
        converted,
        [("B.xlsx", 2, "hi", 7, None, None), ("a.xlsx", 2, "2.50", None, None, True)],
    )
    assert "new one: boolean" in caplog.text and "skipped 1 unreadable" in caplog.text


def test_fuzzed_workbooks_raise_only_expected_errors():
    rng = random.Random(4)
    xml = sheet(
        header_row("id", "note"),
        row_xml(2, value_cell(1, at="A2"), value_cell(0, "s", at="B2")),
    )
    for _ in range(4000):
        zip_bytes = bytearray(build_workbook(xml, ["<t>x</t>"]))
        xml_chars = list(xml)
        for _ in range(3):
            zip_bytes[rng.randrange(len(zip_bytes))] = rng.choice(
                [12, 14, rng.randrange(256)]
            )
        xml_chars[rng.randrange(len(xml_chars))] = rng.choice('<>/"-9é& ')
        for content in (zip_bytes, build_workbook("".join(xml_chars))):
            with suppress(*xlsx.DAMAGE):
                list(xlsx.read_rows(content))


def test_types_are_inferred_across_files(spark, tmp_path):
    headers = ("whole", "mixed", "huge", "truth", "either", "digits", "blank")
    row_a = row_xml(
        2,
        value_cell("1.0"),
        value_cell(1),
        value_cell(1),
        value_cell(1, "b"),
        value_cell(1, "b"),
        value_cell(1),
    )
    row_b = row_xml(
        2,
        value_cell("2E3"),
        value_cell(0.5),
        value_cell(2**63),
        value_cell(0, "b"),
        value_cell(2),
        text("2"),
    )
    files = {
        "a.xlsx": sheet(header_row(*headers), row_a),
        "b.xlsx": sheet(header_row(*headers), row_b),
    }
    file_listing = stage_workbooks(
        spark, tmp_path, {name: build_workbook(xml) for name, xml in files.items()}
    )
    result = workbooks.load(file_listing)
    df = result.rows.select(*headers)
    expected_types = [
        "bigint",
        "double",
        "double",
        "boolean",
        "bigint",
        "string",
        "string",
    ]
    assert [sql_type for _, sql_type in df.dtypes] == expected_types
    expected = [
        (1, 1.0, 1.0, True, 1, "1", None),
        (2000, 0.5, 2.0**63, False, 2, "2", None),
    ]
    assert_rows_equal(df, expected)


def test_case_insensitive_header_collisions_get_suffix(spark, tmp_path):
    content = sheet(
        header_row("age", "Age", "file_name"),
        row_xml(2, value_cell(1), value_cell(2), value_cell(3)),
    )
    result = workbooks.load(
        stage_workbooks(spark, tmp_path, {"a.xlsx": build_workbook(content)})
    )
    assert result.rows.columns == [
        "file_name",
        "source_row",
        "age",
        "Age_",
        "file_name_",
    ]
    assert_rows_equal(result.rows, [("a.xlsx", 2, 1, 2, 3)])


def test_restore_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = create_small_df(
        spark, [("../out.xlsx", b"x")], "file_name string, content binary"
    )
    with pytest.raises(Exception, match="not a name within a folder"):
        restore_archive(archive_df, str(tmp_path / "in"))
    assert not (tmp_path / "out.xlsx").exists()


def test_discover_workbooks_lists_input_files(spark, inputs, delivered):
    expected = [
        (name, len(delivered[name]), n, n == 1) for n, name in enumerate(delivered, 1)
    ]
    assert_rows_equal(queries.discover_workbooks(spark, inputs), expected)


def test_ingested_rows_match_reference(spark, inputs, loaded):
    ingested_df = unpack_columns(queries.ingest_workbooks(spark, inputs)).select(
        *loaded[0]
    )
    assert_rows_equal(ingested_df, [tuple(record.values()) for record in loaded])


def test_header_check_reports_missing_and_extra_columns(spark, inputs, opened, caplog):
    expected = [
        (name, "unreadable", None, None, None)
        for name, workbook in opened.items()
        if not workbook
    ]
    for name, workbook in opened.items():
        if workbook:
            required, actual = set(SHEET_COLUMNS), set(workbook[0])
            diffs = (
                ",".join(sorted(names))
                for names in (required - actual, actual - required)
            )
            expected.append(
                (
                    name,
                    "ok" if required == actual else "differs",
                    *diffs,
                    len(workbook[1]),
                )
            )
    assert_rows_equal(queries.workbook_header_check(spark, inputs), expected)
    for column in {
        column for row in expected if row[2] for column in row[2].split(",")
    }:
        assert f"{column} is absent" in caplog.text


def test_inferred_schema_and_column_profile_match_reference(
    spark, inputs, opened, loaded
):
    readable = [workbook for workbook in opened.values() if workbook]
    schema, profile = [], []
    for name, file_count in Counter(
        name for headers, _ in readable for name in headers
    ).items():
        cells = [
            cells[name]
            for _, rows in readable
            for cells in rows.values()
            if name in cells
        ]
        type_counts = Counter(cell_type for cell_type, _ in cells)
        all_integers = all(
            float(value).is_integer()
            for cell_type, value in cells
            if cell_type == "number"
        )
        type_rules = {
            "empty": not cells,
            "string": type_counts["text"],
            "boolean": not type_counts["number"],
            "bigint": all_integers,
        }
        inferred_type = next(
            (sql_type for sql_type, applies in type_rules.items() if applies), "double"
        )
        schema.append(
            (
                name,
                file_count,
                type_counts["number"],
                type_counts["boolean"],
                type_counts["text"],
                inferred_type,
            )
        )
        loaded_type = "string" if inferred_type == "empty" else inferred_type
        collisions = sum(
            previous[0].lower() == name.lower() for previous in schema[:-1]
        )
        profile.append(
            (
                name + "_" * collisions,
                loaded_type,
                len(loaded) - len(cells),
                len(loaded),
            )
        )
    assert_rows_equal(queries.infer_workbook_schema(spark, inputs), schema)
    assert_rows_equal(queries.workbook_column_profile(spark, inputs), profile)


def test_stream_ingest_log_matches_reference(spark, inputs, opened, loaded):
    expected = []
    for name, workbook in opened.items():
        records = [record for record in loaded if record["file_name"] == name]
        sentinel_count = sum(record["tenure"] == 9999 for record in records)
        total_wealth = sum((record["wealth"] or 0 for record in records), 0.0)
        expected.append(
            (
                name,
                "loaded" if workbook else "unreadable",
                len(records),
                sentinel_count,
                total_wealth,
            )
        )
    assert_rows_equal(queries.stream_ingest_workbooks(spark, inputs), expected)


def test_end_to_end_job_matches_enriching_concatenated_files(
    spark, inputs, loaded, tmp_path
):
    enriched = to_tuples(run_sql(ENRICH_PORTFOLIO, write_inputs(tmp_path, loaded)))
    source_keys = {
        n: (record["file_name"], record["source_row"])
        for n, record in enumerate(loaded, 1)
    }
    expected = [(*source_keys[sheet_row], *values) for sheet_row, *values in enriched]
    assert_rows_equal(queries.workbooks_to_enriched_export(spark, inputs), expected)


def test_convert_preserves_cell_count_per_row(spark, inputs, opened):
    expected = [
        (name, row_number, len(cells))
        for name, workbook in opened.items()
        if workbook
        for row_number, cells in workbook[1].items()
    ]
    non_null_count_expr = " + ".join(
        f"size(array_compact({array}))" for array in ARRAY_ELEMENT_TYPES
    )
    converted_df = queries.convert_workbooks(spark, inputs)
    assert_rows_equal(
        converted_df.selectExpr("file_name", "source_row", non_null_count_expr),
        expected,
    )
