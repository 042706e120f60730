"""XLSX workbook builders, and a reference reader that shares no code with the library's reader."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Mapping, Sequence
from fractions import Fraction
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def text(value: str, at: str = "") -> str:
    return f'<c{_cell_ref_attribute(at)} t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def value_cell(value: object, cell_type: str = "n", at: str = "") -> str:
    return f'<c{_cell_ref_attribute(at)} t="{cell_type}"><v>{value}</v></c>'


def row_xml(row_number: int, *cells: str) -> str:
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def header_row(*names: str) -> str:
    return row_xml(1, *map(text, names))


def sheet(*rows: str) -> str:
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(rows)}</sheetData></worksheet>'


def build_workbook(first_sheet_xml: str, shared_strings: Sequence[str] = ()) -> bytes:
    """Build a workbook whose first sheet is stored after a second sheet that readers must ignore."""

    def relationships_xml(*relationships: tuple[str, str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(entries)}</Relationships>'

    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": relationships_xml(("rId1", "officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": relationships_xml(
            ("rId1", "worksheet", "worksheets/sheet1.xml"),
            ("rId2", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("rId3", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>
            <sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Old" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": sheet(
            header_row("customer_id"), row_xml(2, value_cell(-1))
        ),
        "xl/worksheets/sheet2.xml": first_sheet_xml,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def build_workbook_from_rows(headers: Sequence[str], rows: Sequence[Mapping]) -> bytes:
    """Build a workbook from rows keyed by header. Nulls are omitted and NaNs become error cells."""
    column_letters = [
        first + second for first in ("", "A", "B", "C") for second in ascii_uppercase
    ]

    def cell_xml(value: object, at: str) -> str:
        if isinstance(value, str):
            return text(escape(value, {"\r": "&#13;"}), at)
        return (
            value_cell("#N/A", "e", at)
            if math.isnan(value)
            else value_cell(value, at=at)
        )

    grid = [headers, *([values.get(name) for name in headers] for values in rows)]
    xml_rows = (
        row_xml(
            row_number,
            *(
                cell_xml(v, f"{col}{row_number}")
                for col, v in zip(column_letters, values)
                if v is not None
            ),
        )
        for row_number, values in enumerate(grid, 1)
    )
    return build_workbook(sheet(*xml_rows))


def read_workbook_reference(
    content: bytes,
) -> tuple[list[str], dict[int, dict[str, tuple[str, str]]]] | None:
    """Return the headers and each row's (type, text) cells by header, or None if not a ZIP file."""
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        part_exists = part in package.namelist()
        return (
            minidom.parseString(package.read(part)).getElementsByTagName(tag)
            if part_exists
            else []
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        _get_inner_text(item, "t")
        for item in find_elements("xl/sharedStrings.xml", "si")
    ]

    grid: dict[int, dict[str, tuple[str, str]]] = {}
    for cell in find_elements(posixpath.join("/xl", target)[1:], "c"):
        column, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        value = _get_inner_text(cell, "v") + _get_inner_text(cell, "t")
        if cell_type == "s":
            value = shared_strings[int(value)]
        if value and cell_type != "e":
            type_name = {"": "number", "n": "number", "b": "boolean"}.get(
                cell_type, "text"
            )
            grid.setdefault(int(row_number), {})[column] = type_name, value

    headers: dict[str, str] = {}
    for column, (type_name, value) in grid.pop(1, {}).items():
        if type_name == "text":
            headers.setdefault(value, column)
    return list(headers), {
        row_number: {
            name: cells[column] for name, column in headers.items() if column in cells
        }
        for row_number, cells in grid.items()
    }


def cast_row(
    cells: Mapping[str, tuple[str, str]], column_types: Mapping[str, str]
) -> dict:
    """Cast one row from ``read_workbook_reference`` using Python's exact arithmetic."""
    return {
        name: _cast_value(cells[name][1], sql_type) if name in cells else None
        for name, sql_type in column_types.items()
    }


def _cast_value(value: str, sql_type: str) -> object:
    if sql_type == "string":
        return value
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII):
        return None
    if not math.isfinite(float(value)):
        return None
    if sql_type == "double":
        return float(value)
    number = Fraction(value)
    limit = 2**31 if sql_type == "int" else 2**63
    return int(number) if number.denominator == 1 and -limit <= number < limit else None


def _get_inner_text(element: minidom.Element, tag: str) -> str:
    return "".join(
        n.data
        for descendant in element.getElementsByTagName(tag)
        for n in descendant.childNodes
    )


def _cell_ref_attribute(at: str) -> str:
    return f' r="{at}"' if at else ""
