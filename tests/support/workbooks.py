"""A minimal Excel workbook writer."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 0 to 4: general, date, datetime, duration, and currency with letters in its format code.
_STYLES_XML = f"""<styleSheet {_SPREADSHEET_XMLNS}><numFmts>
    <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
    <numFmt numFmtId="165" formatCode="[Red]&quot;SGD&quot; 0.00"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs>{"".join(f'<xf numFmtId="{code}"/>' for code in (0, 14, 164, 46, 165))}</cellXfs></styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def build_workbook(sheets: dict[str, dict[int, list]], properties: str = "") -> bytes:
    """Build an XLSX file from ``{sheet name: {row number: values}}``.

    Text goes in the shared strings table, and worksheet parts are numbered in reverse tab order.
    """
    shared_strings: list[str] = []

    def build_cell_xml(column_index: int, row_no: int, value) -> str:
        if isinstance(value, str):
            shared_strings.append(value)
            value = RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif isinstance(value, dt.date):
            value = RawCell('s="1"', f"<v>{(value - dt.date(1899, 12, 30)).days}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        column_letters = (
            chr(64 + column_index // 26) if column_index >= 26 else ""
        ) + chr(65 + column_index % 26)
        return f'<c r="{column_letters}{row_no + 1}" {value.attributes}>{value.content}</c>'

    def build_row_xml(row_no: int, values: list) -> str:
        cells = (
            build_cell_xml(column_index, row_no, value)
            for column_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no + 1}">{"".join(cells)}</row>'

    parts = {}
    sheets_xml = ""
    relationships = {"sharedStrings": "sharedStrings.xml", "styles": "/xl/styles.xml"}
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        relationships[f"tab{sheet_index}"] = part_path = (
            f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="tab{sheet_index}"/>'
        rows_xml = "".join(
            build_row_xml(*numbered_row) for numbered_row in rows.items()
        )
        parts[f"xl/{part_path}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    shared_strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    )
    parts |= {
        "_rels/.rels": _build_relationships_xml({"officeDocument": "xl/workbook.xml"}),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_DOCUMENT_RELS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": _STYLES_XML,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_relationships_xml(targets: dict[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_type}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{elements}</Relationships>'
