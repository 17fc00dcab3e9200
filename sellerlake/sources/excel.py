"""Decoding of individual Excel files into cell values for the workbook scan.

This module runs on the executors and does not depend on the rest of the package.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import re
import string
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROW_SCHEMA = pa.schema(
    [
        ("sheet_no", pa.int64()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("cell_types", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)
ROWS_PER_BATCH = 4096
XML_BLOCK_BYTES = 1024 * 1024
# Below this size, vectorized decoding is not worth the setup overhead.
SMALL_SHEET_BYTES = 16 * 1024

_LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"
# Excel's built-in date and time number formats.
_BUILT_IN_FORMATS = {
    "14": "mm-dd-yy",
    "15": "d-mmm-yy",
    "16": "d-mmm",
    "17": "mmm-yy",
    "18": "h:mm AM/PM",
    "19": "h:mm:ss AM/PM",
    "20": "h:mm",
    "21": "h:mm:ss",
    "22": "m/d/yy h:mm",
    "45": "mm:ss",
    "46": "[h]:mm:ss",
}
# Day 0 of Excel's two date systems.
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)

# Match plain rows (values only, no formulas or rich text) as written by spreadsheets and export tools.
_TEXT = r"[^<>\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}]*"
_PLAIN_CELL = (
    r'<c( r="[A-Z]{1,3}\d+")?( s="\d+")?'
    rf'(( t="(n|b|s|e|str)")?( ?/>|>(<v>{_TEXT}</v>)?</c>)'
    rf'| t="inlineStr"( ?/>|><is><t( xml:space="preserve")?>{_TEXT}</t></is></c>))'
)
_PLAIN_ROWS = rf'\A(<row( [\w:]+="[\w:. -]*")*( ?/>|>({_PLAIN_CELL})*</row>))*\z'

Cell = tuple[str, str]
SheetRow = tuple[int, str, int, dict[int, Cell]]


def decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``content`` into its non-empty rows, or a single ``error`` row on failure."""
    for batch in batches:
        lineage = batch.drop_columns("content")
        for index, content in enumerate(batch.column("content")):
            for rows in _decode_to_batches(content.as_py() or b""):
                metadata = lineage.take(pa.repeat(index, len(rows)))
                yield pa.record_batch(
                    metadata.columns + rows.columns,
                    metadata.column_names + rows.column_names,
                )


def _decode_to_batches(content: bytes) -> list[pa.RecordBatch]:
    """Decode a file, buffering its rows in compact Arrow batches so a failure emits no partial output."""
    try:
        return list(
            _to_record_batches(_read_xls_rows(content))
            if content.startswith(_LEGACY_SIGNATURE)
            else _XlsxReader(content).batches()
        )
    except Exception as error:
        # A corrupt file can raise any exception, and must not stop the other files from being read.
        return [
            pa.RecordBatch.from_pylist(
                [{"error": f"{type(error).__name__}: {error}"}], ROW_SCHEMA
            )
        ]


def _to_record(
    sheet_no: int, sheet_name: str, row_no: int, cells: dict[int, Cell]
) -> dict:
    texts, types = zip(
        *(cells.get(col_index, (None, None)) for col_index in range(max(cells) + 1))
    )
    return dict(zip(ROW_SCHEMA.names, (sheet_no, sheet_name, row_no, texts, types)))


def _to_record_batches(rows: Iterable[SheetRow]) -> Iterator[pa.RecordBatch]:
    records = (_to_record(*location, cells) for *location, cells in rows if cells)
    return (
        pa.RecordBatch.from_pylist(chunk, ROW_SCHEMA)
        for chunk in itertools.batched(records, ROWS_PER_BATCH)
    )


class _XlsxReader:
    """Office Open XML workbook reader. Parts are resolved by relationship, never by file name."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._related("")["officeDocument"]
        self.parts = self._related(workbook)
        self.tabs = [dict(sheet.attrib) for sheet in self._elements(workbook, "sheet")]
        date1904_flags = [
            element.get("date1904")
            for element in self._elements(workbook, "workbookPr")
        ]
        self.epoch = _EPOCH_1904 if date1904_flags in (["1"], ["true"]) else _EPOCH_1900
        self.strings = [
            _parse_string_item(item)
            for item in self._elements(self.parts.get("sharedStrings"), "si")
        ]
        self.string_column = pa.array(self.strings, pa.string())
        self.formats = self._style_formats(self.parts.get("styles"))

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield row batches for all sheets. Large plain sheets are decoded in blocks, others cell by cell."""
        for sheet_no, sheet in enumerate(self.tabs):
            [part] = [
                self.parts[value]
                for name, value in sheet.items()
                if name.endswith("}id")
            ]
            batches = _to_record_batches(self._rows(part, sheet_no, sheet["name"]))
            if self.archive.getinfo(part).file_size > SMALL_SHEET_BYTES:
                with suppress(ValueError, IndexError, ElementTree.ParseError):
                    batches = list(self._plain_batches(part, sheet_no, sheet["name"]))
            yield from batches

    def _rows(self, part: str, sheet_no: int, sheet_name: str) -> Iterator[SheetRow]:
        row_no = -1
        for row in self._elements(part, "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            yield sheet_no, sheet_name, row_no, dict(self._cells(row))

    def _plain_batches(
        self, part: str, sheet_no: int, sheet_name: str
    ) -> Iterator[pa.RecordBatch]:
        """Decode a sheet with vectorized operations. Raises if it is malformed or any row is not plain."""
        stream = self.archive.open(part)
        parser = ElementTree.XMLPullParser()
        row_no = -1
        preamble, open_tag, remainder = stream.read(XML_BLOCK_BYTES).partition(
            b"<sheetData>"
        )
        if not open_tag or re.search(
            rb"""(?i)<!|[<:]row\b|encoding\s*=(?!["']utf-8)""", preamble
        ):
            raise ValueError("not a plain sheet")
        parser.feed(preamble + open_tag)
        close_tag = b""
        while not close_tag:
            block, close_tag, remainder = remainder.partition(b"</sheetData>")
            if not close_tag:
                block, row_end, remainder = block.rpartition(b"</row>")
                if not row_end:
                    raise ValueError("no whole row in the block")
                block = block + row_end
                remainder = remainder + stream.read(XML_BLOCK_BYTES)
            row_tags, rows, col_indices, texts, types = self._plain_cells(block)
            parser.feed("".join(tag.rstrip("/>") + "/>" for tag in row_tags).encode())
            parser.flush()
            block_row_nos = []
            for _, row in parser.read_events():
                if row.tag.endswith("}row"):
                    block_row_nos.append(row_no := int(row.get("r", row_no + 2)) - 1)
                    row.clear()
            if len(rows):
                nonempty_rows, cells = _group_cells_by_row(
                    rows, col_indices, texts, types
                )
                sheet_cols = [
                    pa.repeat(sheet_no, len(nonempty_rows)),
                    pa.repeat(sheet_name, len(nonempty_rows)),
                ]
                row_nos = pa.array(block_row_nos, pa.int64()).take(nonempty_rows)
                errors = pa.nulls(len(nonempty_rows), pa.string())
                yield pa.record_batch(
                    [*sheet_cols, row_nos, *cells, errors], schema=ROW_SCHEMA
                )
        parser.feed(close_tag + remainder + stream.read())
        parser.close()
        if any(element.tag.endswith("}row") for _, element in parser.read_events()):
            raise ValueError("rows outside the sheet's data")

    def _plain_cells(
        self, block: bytes
    ) -> tuple[list[str], np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Return a block's opening row tags, and each non-empty cell's block-relative row, column, text and type."""
        if not pc.match_substring_regex(
            pa.array([block]).cast(pa.string()), _PLAIN_ROWS
        )[0].as_py():
            raise ValueError("not plain rows")
        xml_bytes = np.frombuffer(block, np.uint8)
        tag_starts = np.flatnonzero(xml_bytes == ord("<"))
        # Tokens alternate: tags at even indices, and the text following each tag at odd indices.
        offsets = np.full(2 * len(tag_starts) + 1, len(block), np.int32)
        offsets[:-1:2], offsets[1::2] = (
            tag_starts,
            np.flatnonzero(xml_bytes == ord(">")) + 1,
        )
        tokens = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(block)
        )
        tag_initials = xml_bytes[tag_starts + 1]
        row_tags = np.flatnonzero(tag_initials == ord("r"))
        value_tags = np.flatnonzero(offsets[2::2] > offsets[1::2])
        is_inline = tag_initials[value_tags] == ord("t")
        cell_tags = value_tags - 1 - is_inline
        rows = np.searchsorted(row_tags, cell_tags) - 1
        col_indices = _cell_column_indices(
            xml_bytes, tag_starts, tag_initials == ord("c"), cell_tags, row_tags[rows]
        )

        texts = tokens.take(2 * value_tags + 1)
        if b"&" in block:
            texts = _map_masked(
                texts, pc.match_substring(texts, "&"), _decode_xml_entities
            )
        if b"_x00" in texts.buffers()[2].to_pybytes():
            texts = _map_masked(
                texts,
                pc.and_(pc.match_substring(texts, "_x00"), is_inline),
                _unescape_ooxml,
            )
        if is_inline.all():
            types = pa.repeat("text", len(texts))
        else:
            attributes = pc.ascii_ltrim(
                tokens.take(2 * cell_tags),
                f'<c r="{string.ascii_uppercase}{string.digits}',
            )
            texts, types = self._typed(texts, attributes.dictionary_encode())
        if not (is_nonempty := pc.binary_length(texts).to_numpy() > 0).all():
            rows = rows[is_nonempty]
            col_indices = col_indices[is_nonempty]
            texts = texts.filter(is_nonempty)
            types = types.filter(is_nonempty)
        return tokens.take(2 * row_tags).to_pylist(), rows, col_indices, texts, types

    def _typed(
        self, texts: pa.Array, attributes: pa.DictionaryArray
    ) -> tuple[pa.Array, pa.Array]:
        """Convert raw values to cell texts and types, using each cell's type and style ``attributes``."""
        distinct_attrs = [
            dict(re.findall(r'(\w)="(\w+)"', attr_text))
            for attr_text in attributes.dictionary.to_pylist()
        ]
        type_codes = [attrs.get("t", "n") for attrs in distinct_attrs]
        attr_indices = attributes.indices.to_numpy()
        types = pa.array(
            ["number" if code in ("n", "b") else "text" for code in type_codes],
            pa.string(),
        ).take(attr_indices)
        if "s" in type_codes:
            is_shared = pa.array(np.equal(type_codes, "s")[attr_indices])
            shared_strings = self.string_column.take(
                texts.filter(is_shared).cast(pa.int64())
            )
            texts = pc.replace_with_mask(texts, is_shared, shared_strings)
        for index, (attrs, type_code) in enumerate(zip(distinct_attrs, type_codes)):
            if type_code in ("n", "b") and (
                date_tokens := self.formats.get(attrs.get("s", "0"))
            ):
                is_date = pa.array(attr_indices == index)
                parsed = zip(
                    *(
                        _parse_numeric_cell(value, date_tokens, self.epoch)
                        for value in texts.filter(is_date).to_pylist()
                    )
                )
                texts, types = (
                    pc.replace_with_mask(column, is_date, pa.array(next(parsed)))
                    for column in (texts, types)
                )
        return texts, types

    def _cells(self, row: ElementTree.Element) -> Iterator[tuple[int, Cell]]:
        value_tag = row.tag.removesuffix("row") + "v"
        col_index = -1
        for cell in row:
            col_index = (
                _parse_column_index(cell.get("r"))
                if "r" in cell.attrib
                else col_index + 1
            )
            type_code = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if type_code == "inlineStr":
                value = "".join(map(_parse_string_item, cell))
            elif type_code == "s" and value:
                value = self.strings[int(value)]
            if value and type_code in ("n", "b"):
                yield col_index, _parse_numeric_cell(
                    value, self.formats.get(cell.get("s", "0"), ""), self.epoch
                )
            elif value:
                yield col_index, (value, "text")

    def _elements(self, part: str | None, name: str) -> Iterator[ElementTree.Element]:
        """Stream the elements with the given tag name, without loading the whole XML part into memory."""
        suffix = "}" + name
        for _, element in (
            ElementTree.iterparse(self.archive.open(part)) if part else ()
        ):
            if element.tag.endswith(suffix):
                yield element
                element.clear()

    def _related(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._elements(
            posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _style_formats(self, part: str | None) -> dict[str, str]:
        custom_formats = {
            fmt.get("numFmtId"): fmt.get("formatCode", "")
            for fmt in self._elements(part, "numFmt")
        }
        format_codes = _BUILT_IN_FORMATS | custom_formats
        return {
            str(index): _extract_date_tokens(
                format_codes.get(style.get("numFmtId"), "")
            )
            for styles in self._elements(part, "cellXfs")
            for index, style in enumerate(styles)
        }


def _cell_column_indices(
    xml_bytes: np.ndarray,
    tag_starts: np.ndarray,
    is_cell: np.ndarray,
    cell_tags: np.ndarray,
    row_tags: np.ndarray,
) -> np.ndarray:
    """Return each cell tag's column index from its address, or from its position in the row if no cell has one."""
    has_address = xml_bytes[tag_starts[is_cell] + 3] == ord("r")
    if not has_address.any():
        cumulative_counts = np.cumsum(is_cell, dtype=np.int32)
        return cumulative_counts[cell_tags] - cumulative_counts[row_tags] - 1
    if not has_address.all():
        raise ValueError("only some cells have an address")
    col_numbers = 0
    is_letter = True
    address_starts = tag_starts[cell_tags] + len('<c r="')
    for offset in range(3):
        letters = xml_bytes[address_starts + offset].astype(np.int32) - ord("A") + 1
        is_letter = is_letter & (letters > 0)
        col_numbers = np.where(is_letter, col_numbers * 26 + letters, col_numbers)
    return col_numbers - 1


def _group_cells_by_row(
    rows: np.ndarray, col_indices: np.ndarray, *values: pa.Array
) -> tuple[np.ndarray, list[pa.ListArray]]:
    """Return the non-empty row indices, and each of ``values`` as one list per row with nulls for missing cells."""
    is_last = np.append(rows[1:] != rows[:-1], True)
    if not (is_last[:-1] | (col_indices[1:] > col_indices[:-1])).all():
        raise ValueError("cells are out of order")
    widths = np.zeros(rows[-1] + 1, np.int64)
    widths[rows[is_last]] = col_indices[is_last] + 1
    row_ends = np.cumsum(widths)
    nonempty_rows = np.flatnonzero(widths)
    indices = np.full(row_ends[-1], -1, np.int32)
    indices[(row_ends - widths)[rows] + col_indices] = np.arange(len(rows))
    offsets, indices = pa.array(
        np.append(0, row_ends[nonempty_rows]), pa.int32()
    ), pa.array(indices, mask=indices < 0)
    return nonempty_rows, [
        pa.ListArray.from_arrays(offsets, column.take(indices)) for column in values
    ]


def _map_masked(
    texts: pa.Array, mask: pa.Array, transform: Callable[[str], str]
) -> pa.Array:
    """Apply ``transform`` to the ``texts`` selected by ``mask``, calling it once per distinct value."""
    selected = texts.filter(mask).dictionary_encode()
    transformed = pa.array(map(transform, selected.dictionary.to_pylist()), pa.string())
    return pc.replace_with_mask(texts, mask, transformed.take(selected.indices))


def _decode_xml_entities(text: str) -> str:
    return ElementTree.fromstring(f"<t>{text}</t>").text


def _read_xls_rows(content: bytes) -> Iterator[SheetRow]:
    """Read the rows of a legacy binary workbook using the optional ``xlrd`` package."""
    try:
        import xlrd
    except ImportError as error:
        raise RuntimeError(
            "reading legacy .xls files needs xlrd on the executors"
        ) from error
    book = xlrd.open_workbook(file_contents=content, formatting_info=True)
    epoch = _EPOCH_1904 if book.datemode else _EPOCH_1900

    def parse_cell(cell) -> Cell:
        if cell.ctype == xlrd.XL_CELL_TEXT:
            return cell.value, "text"
        if cell.ctype == xlrd.XL_CELL_ERROR:
            return xlrd.error_text_from_code[cell.value], "text"
        format_code = book.format_map[book.xf_list[cell.xf_index].format_key].format_str
        return _parse_numeric_cell(
            str(cell.value).removesuffix(".0"),
            _extract_date_tokens(format_code or ""),
            epoch,
        )

    for sheet_no, sheet in enumerate(book.sheets()):
        for row_no, row in enumerate(sheet.get_rows()):
            cells = {
                col_index: parse_cell(cell)
                for col_index, cell in enumerate(row)
                if cell.value != ""
            }
            yield sheet_no, sheet.name, row_no, cells


def _parse_string_item(item: ElementTree.Element) -> str:
    """Parse a plain or rich-text string, skipping phonetic guides and decoding escapes such as ``_x000D_``."""
    runs = [item, *(child for child in item if child.tag.endswith("}r"))]
    return _unescape_ooxml(
        "".join(
            element.text or ""
            for run in runs
            for element in run
            if element.tag.endswith("}t")
        )
    )


def _unescape_ooxml(text: str) -> str:
    return (
        re.sub(r"_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not 1 <= len(letters) <= 3:
        raise ValueError(f"bad cell address {address!r}")
    col_number = 0
    for letter in letters:
        col_number = col_number * 26 + int(letter, 36) - 9
    return col_number - 1


def _extract_date_tokens(format_code: str) -> str:
    """Extract the day, year, hour and second tokens from a number format, ignoring literals."""
    return re.sub(
        r'"[^"]*"|\[(?!h+\])[^\]]*\]|[\\_*].|[^dyhs]', "", format_code.lower()
    )


def _parse_numeric_cell(value: str, date_tokens: str, epoch: dt.datetime) -> Cell:
    """Return a numeric cell's text and type, converting values with a date or time format to ISO strings."""
    if not date_tokens:
        return value, "number"
    try:
        seconds = round(float(value) * 86_400)
        if "d" not in date_tokens and "y" not in date_tokens:
            return (
                f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}",
                "text",
            )
        # The 1900 date system includes a nonexistent 29 February 1900, so earlier dates are off by one day.
        leap_day_offset = epoch == _EPOCH_1900 and float(value) < 60
        timestamp = epoch + dt.timedelta(days=leap_day_offset, seconds=seconds)
    except OverflowError:
        return value, "number"
    if "h" not in date_tokens:
        return timestamp.date().isoformat(), "date"
    return (
        timestamp.isoformat(" ", "seconds" if "s" in date_tokens else "minutes"),
        "date",
    )
