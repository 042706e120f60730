"""Low-level XLSX reader and writer that runs inside Spark tasks.

This module handles only the container format: cells are read as raw text and rows are written as
serialized XML. Typing, validation and formatting are Spark expressions in ``workbooks`` and
``export``.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from lzma import LZMAError
from string import digits
from typing import IO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

MAX_DATA_ROWS = 1_048_575
MAX_TEXT_LENGTH = 32_767

# Exceptions a corrupt or invalid workbook can raise: from the archive and its decompressors
# (RuntimeError for encryption, OSError from bzip2), and from malformed XML or broken references.
DAMAGE = (
    *(
        BadZipFile,
        EOFError,
        OverflowError,
        RuntimeError,
        zlib.error,
        LZMAError,
        OSError,
    ),
    *(ParseError, LookupError, ValueError),
)

# A row's non-empty cells as (kind, raw text), keyed by 1-based column number.
Cells = dict[int, tuple[str, str]]

# Maps XLSX cell types to kinds. Error cells ("e") are omitted, so they read as empty.
_KINDS = {
    "n": "number",
    "b": "boolean",
    **dict.fromkeys(("s", "inlineStr", "str", "d"), "text"),
}

_BLOCK_BYTES = 2**13
_ZIP_BYTES = 2**16
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Static package parts for a single-sheet workbook.
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATIONS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats"
_LINK = (
    f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONS}/%s" Target="%s"/></Relationships>'
)
_PACKAGE = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_MEDIA}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml"'
        f' ContentType="{_MEDIA}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _LINK % ("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _LINK % ("worksheet", "worksheets/sheet1.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}
_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
SHEET_OPEN = f'{_DECLARATION}<worksheet xmlns="{_MAIN}"><sheetData>'.encode()
SHEET_CLOSE = b"</sheetData></worksheet>"
TEXT_OPEN = '<c t="inlineStr"><is><t xml:space="preserve">'
TEXT_CLOSE = "</t></is></c>"


def read_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield ``(row_number, cells)`` from the first worksheet, using cached values for formulas."""
    with ZipFile(io.BytesIO(content)) as package:
        sheet_path, shared_strings = load_first_sheet_metadata(package)
        columns: dict[str, int] = {}
        row_number = 0
        for row in _iter_children(package.open(sheet_path), "*/{*}sheetData", "{*}row"):
            previous, row_number = row_number, int(row.get("r", row_number + 1))
            if not previous < row_number < 2**31:
                raise ValueError(f"row {row_number} follows row {previous}")
            yield row_number, _cells(row, shared_strings, columns)


def write_rows(target: IO[bytes], rows: Iterable[bytes]) -> int:
    """Write a workbook from rows of serialized cell XML and return the row count."""
    row_number = 0
    with ZipFile(target, "w", ZIP_DEFLATED, compresslevel=1) as package:
        for part, xml in _PACKAGE.items():
            package.writestr(part, _DECLARATION + xml)
        with io.BufferedWriter(
            package.open("xl/worksheets/sheet1.xml", "w"), _ZIP_BYTES
        ) as sheet:
            sheet.write(SHEET_OPEN)
            for row_number, cells in enumerate(rows, 1):
                sheet.write(b'<row r="%d">%b</row>' % (row_number, cells))
            sheet.write(SHEET_CLOSE)
    return row_number


def load_first_sheet_metadata(package: ZipFile) -> tuple[str, list[str]]:
    """Return the path of the first worksheet and the shared strings table."""
    workbook_path = _read_relationships(package, "")["officeDocument"]
    relationships = _read_relationships(package, workbook_path)
    first_sheet = fromstring(package.read(workbook_path)).findall("{*}sheets/{*}sheet")[
        0
    ]
    relationship_id = [
        value for attribute, value in first_sheet.items() if attribute.endswith("}id")
    ][0]
    strings_path = relationships.get("sharedStrings")
    string_items = (
        _iter_children(package.open(strings_path), "*", "{*}si") if strings_path else ()
    )
    return relationships[relationship_id], [
        _extract_rich_text(item) for item in string_items
    ]


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            rel.attrib["Type"].rpartition("/")[2]
        ] = target
    return relationships


def _iter_children(xml: IO[bytes], parent_path: str, tag: str) -> Iterator[Element]:
    """Yield an element's children as they are parsed, then discard them to bound memory usage.

    Reading from the partially built tree is much faster than handling a parser event per cell.
    """
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    while block := xml.read(_BLOCK_BYTES):
        parser.feed(block)
        if (parent := document.find(parent_path)) is not None and len(parent):
            incomplete_child = parent[-1]
            yield from (
                child for child in parent.findall(tag) if child is not incomplete_child
            )
            del parent[:-1]
    parser.close()
    if (parent := document.find(parent_path)) is not None:
        yield from parent.findall(tag)


def _cells(row: Element, shared_strings: list[str], columns: dict[str, int]) -> Cells:
    """Parse a row's non-empty cells. ``columns`` caches column numbers by their letters."""
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    cells, column = {}, 0
    for cell in row:
        if letters := cell.get("r", "").rstrip(digits):
            column = columns.get(letters) or columns.setdefault(
                letters, _parse_column_number(letters)
            )
        else:
            column += 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(map(_extract_rich_text, cell.findall(inline_tag)))
        elif text and cell_type == "b":
            text = "1" if text in ("1", "true") else "0"
        elif text and cell_type != "n":
            text = shared_strings[int(text)] if cell_type == "s" else unescape(text)
        if text and cell_type in _KINDS:
            cells[column] = _KINDS[cell_type], text
    return cells


def _parse_column_number(letters: str) -> int:
    return sum(
        (int(letter, 36) - 9) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _extract_rich_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    elements = (item, *item.findall(f"{namespace}r"))
    return "".join(
        unescape(element.findtext(f"{namespace}t", "")) for element in elements
    )


def unescape(text: str) -> str:
    """Decode UTF-16 escapes such as _x000B_, which represent characters not allowed in XML."""
    if "_x" not in text:
        return text
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
