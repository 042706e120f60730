"""Vectorized reader for sheets in the compact XML format written by exports.

A compact sheet has numbered rows of unnumbered cells in four fixed forms, so Arrow can split a
block of rows into cells without creating a Python object per cell. The whole sheet is validated
against this format first. All other sheets, including corrupt ones, fall back to the XML parser in
``xlsx``.
"""

import io
from collections.abc import Iterator, Sequence
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.sources import xlsx

BLOCK_BYTES = 2**20
MAX_ROW_BYTES = 2**24

_ROW_OPEN, _ROW_CLOSE = b'<row r="', b"</row>"
_TEXT = r"(?:[^<>&\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]|&(?:amp|lt|gt);)*"
_CELL = (
    r'<c/>|<c><v>[-+.0-9E]+</v></c>|<c t="b"><v>[01]</v></c>'
    f"|{xlsx.TEXT_OPEN}{_TEXT}{xlsx.TEXT_CLOSE}"
)
_ROWS = rf'\A(?:<row r="[0-9]{{1,9}}">(?:{_CELL})+</row>)+\z'

# NUL is illegal in XML, so it is a safe cell delimiter once the tags are stripped.
_BREAK = b"\x00"
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}
_TAGS = {
    b"</v></c><c><v>": _BREAK,
    **dict.fromkeys(
        (b"<c/>", b"<c><v>", b'<c t="b"><v>', xlsx.TEXT_OPEN.encode()), _BREAK
    ),
    **dict.fromkeys((b"</v></c>", xlsx.TEXT_CLOSE.encode(), _ROW_OPEN, b'">'), b""),
}


def is_compact(content: bytes) -> bool:
    """Return whether the first sheet is valid compact XML with consecutive row numbers from 1."""
    row_count = 0
    try:
        for block in _iter_row_blocks(content):
            xml = pa.array([block]).cast(pa.string())
            if not pc.match_substring_regex(xml, _ROWS)[0].as_py():
                return False
            for row_count, row in enumerate(block.split(_ROW_OPEN)[1:], row_count + 1):
                if not row.startswith(b'%d"' % row_count):
                    return False
    except xlsx.DAMAGE:
        return False
    return row_count > 0


def read_rows(
    content: bytes, columns: Sequence[int]
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the row numbers and the selected columns' string values for each block of data rows.

    Column indices are 1-based, with 0 marking a missing column. Empty cells are null, and fully
    empty rows are skipped. The workbook must have passed ``is_compact``.
    """
    col_indices = np.array(columns, np.int32)
    for block in _iter_row_blocks(content):
        for tag, replacement in _TAGS.items():
            block = block.replace(tag, replacement)
        lines = pa.array(block.split(_ROW_CLOSE)[:-1]).cast(pa.string())
        rows = pc.split_pattern(lines, _BREAK)
        starts = rows.offsets.to_numpy()[:-1]
        widths = rows.value_lengths().to_numpy()
        row_labels = rows.values.take(starts)
        row_numbers = row_labels.cast(pa.int64())

        row_sizes = pc.subtract(
            pc.binary_length(lines), pc.binary_length(row_labels)
        ).to_numpy()
        is_data = (row_sizes >= widths) & (row_numbers.to_numpy() > 1)
        starts = starts[is_data, None]
        widths = widths[is_data, None]
        is_missing = (col_indices == 0) | (col_indices >= widths)
        cell_indices = np.where(is_missing, starts, starts + col_indices).ravel()
        is_null = is_missing.ravel() | (
            pc.binary_length(rows.values).to_numpy()[cell_indices] == 0
        )
        texts = rows.values.take(pa.array(cell_indices, mask=is_null))
        if b"&" in block or b"_x" in block:
            texts = _unescape_xml(texts)
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(col_indices)
        yield row_numbers.filter(is_data), pa.ListArray.from_arrays(offsets, texts)


def _iter_row_blocks(content: bytes) -> Iterator[bytes]:
    """Yield the XML between the first sheet's fixed prefix and suffix, split on row boundaries."""
    with ZipFile(io.BytesIO(content)) as package:
        if "xl/sharedStrings.xml" in package.namelist():
            raise ValueError("a compact workbook shares no strings")
        with package.open(xlsx.load_first_sheet_metadata(package)[0]) as sheet:
            if sheet.read(len(xlsx.SHEET_OPEN)) != xlsx.SHEET_OPEN:
                raise ValueError("the sheet does not begin as a compact one")
            remainder = b""
            while len(remainder) < MAX_ROW_BYTES and (chunk := sheet.read(BLOCK_BYTES)):
                rows, closing_tag, remainder = (remainder + chunk).rpartition(
                    _ROW_CLOSE
                )
                if closing_tag:
                    yield rows + closing_tag
            if remainder != xlsx.SHEET_CLOSE:
                raise ValueError("the sheet does not end as a compact one")


def _unescape_xml(texts: pa.Array) -> pa.Array:
    """Decode XML entities and ``_xHHHH_`` escapes in the few strings that contain them."""
    is_escaped = pc.or_(pc.match_substring(texts, "&"), pc.match_substring(texts, "_x"))
    is_escaped = is_escaped.fill_null(False)
    escaped = texts.filter(is_escaped)
    for entity, character in _ENTITIES.items():
        escaped = pc.replace_substring(escaped, entity, character)
    unescaped = pa.array(map(xlsx.unescape, escaped.to_pylist()), pa.string())
    return pc.replace_with_mask(texts, is_escaped, unescaped)
