"""Tests that the block reader for exported workbooks returns the same rows as the XML parser."""

import io
import random

import pytest

from tests.compare import assert_rows_equal
from tierwise.sources import compact, xlsx
from tierwise.sources.export import export_workbooks

# Synthetic values covering every cell encoding and escaping rule.
TEXTS = (
    "",
    " a\n",
    "&amp;lt;",
    '"&gt;&lt;/row&gt;',
    "_x0000__x005F_x0041_",
    "é 😀",
    '"',
    "12",
)
CELLS = (
    *(
        "<c/>",
        "<c/>",
        "<c><v>-1.5E-7</v></c>",
        "<c><v>0</v></c>",
        '<c t="b"><v>1</v></c>',
    ),
    *(xlsx.TEXT_OPEN + text + xlsx.TEXT_CLOSE for text in TEXTS),
)


def build_compact_workbook(rows):
    buffer = io.BytesIO()
    xlsx.write_rows(buffer, rows)
    return buffer.getvalue()


def random_rows(rng, num_rows):
    return [
        "".join(rng.choices(CELLS, k=rng.randint(1, 4))).encode()
        for _ in range(num_rows)
    ]


def assert_readers_agree(content, columns):
    blocks = compact.read_rows(content, columns)
    actual = [
        row for block in blocks for row in zip(*(array.to_pylist() for array in block))
    ]
    assert actual == [
        (
            row_number,
            [cells[column][1] if column in cells else None for column in columns],
        )
        for row_number, cells in xlsx.read_rows(content)
        if row_number > 1 and cells
    ]


def test_reading_export_bypasses_xml_parser_for_data_rows(spark, tmp_path, monkeypatch):
    def read_header_only(content):
        yield 1, {1: ("text", "id")}
        raise AssertionError("data rows went through the XML parser")

    export = export_workbooks(spark.range(0, 30, 1, 2), str(tmp_path))
    monkeypatch.setattr(xlsx, "read_rows", read_header_only)
    assert_rows_equal(export.read(), zip(range(30)))


@pytest.mark.parametrize("block_bytes", [50, compact.BLOCK_BYTES])
@pytest.mark.parametrize("columns", [[], [1, 2, 3, 4], [3, 0, 1, 9, 1]])
def test_block_reader_matches_xml_parser(monkeypatch, block_bytes, columns):
    monkeypatch.setattr(compact, "BLOCK_BYTES", block_bytes)
    content = build_compact_workbook(random_rows(random.Random(1), 400))
    assert compact.is_compact(content)
    assert_readers_agree(content, columns)


@pytest.mark.parametrize(
    "cells",
    [
        b'<c r="B2"><v>1</v></c>',
        b"<c><f>1+1</f><v>2</v></c>",
        b'<c/></row><row r="2"><c/>',
        b"<c/><!-- </row> -->",
        *(
            (xlsx.TEXT_OPEN + text + xlsx.TEXT_CLOSE).encode()
            for text in ("\r", "&#65;", "&")
        ),
    ],
)
def test_is_compact_rejects_unsupported_markup(cells):
    assert not compact.is_compact(build_compact_workbook([b"<c/>", cells]))


def test_corrupted_workbook_is_rejected_or_matches_xml_parser():
    # Intentionally corrupt one byte in the row XML and one in the ZIP package.
    rng = random.Random(2)
    for _ in range(500):
        rows = [bytearray(row) for row in random_rows(rng, 3)]
        package = bytearray(build_compact_workbook(rows))
        for buffer in (package, rng.choice(rows)):
            buffer[rng.randrange(len(buffer))] = rng.randrange(256)
        for content in (package, build_compact_workbook(rows)):
            if compact.is_compact(content):
                assert_readers_agree(content, [1, 2, 3, 4])
