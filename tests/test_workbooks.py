"""Tests for Excel decoding using generated workbooks. The corrupt files are synthetic."""

import datetime as dt
import random
import sys
from collections import defaultdict
from types import SimpleNamespace as Stub

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sellerlake.plans import duckdb_sql, workbooks
from sellerlake.sources import excel
from sellerlake.sources.excel import decode_workbooks
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.workbooks import RawCell, build_workbook

SEP_5 = dt.date(2024, 9, 5)
RICH_TEXT = "<is><r><t>a </t></r><r><t>&amp; b</t></r><rPh><t>c</t></rPh></is>"


def decode(content):
    [batch] = decode_workbooks(
        [pa.record_batch({"file_name": ["a"], "content": [content]})]
    )
    return batch.to_pylist()


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (RawCell('t="inlineStr"', RICH_TEXT), ("a & b", "text")),
        (RawCell('t="str"', "<f>A2</f><v>N/A</v>"), ("N/A", "text")),
        ("line_x000D_", ("line\r", "text")),
        (
            RawCell('s="4"', "<v>6100000000000000028</v>"),
            ("6100000000000000028", "number"),
        ),
        (RawCell('s="1"', "<v>45540.75</v>"), ("2024-09-05", "date")),
        (RawCell('s="1"', "<v>59</v>"), ("1900-02-28", "date")),
        (RawCell('s="1"', "<v>1e30</v>"), ("1e30", "number")),
        (RawCell('s="2"', "<v>45540.585416666664</v>"), ("2024-09-05 14:03", "date")),
        (RawCell('s="3"', "<v>1.0625</v>"), ("25:30:00", "text")),
    ],
)
def test_decodes_cell_values_and_types(cell, expected):
    [row] = decode(build_workbook({"Sheet": {0: [cell, RawCell('s="1"', "")]}}))
    assert list(zip(row["cells"], row["cell_types"])) == [expected]


def test_supports_1904_date_system():
    [row] = decode(
        build_workbook(
            {"Sheet": {0: [RawCell('s="1"', "<v>1</v>")]}}, '<workbookPr date1904="1"/>'
        )
    )
    assert row["cells"] == ["1904-01-02"]


def test_xls_without_xlrd_reports_missing_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "xlrd", None)
    [row] = decode(b"\xd0\xcf\x11\xe0")
    assert "needs xlrd" in row["error"]


def test_xls_cells_are_formatted_like_xlsx_cells(monkeypatch):
    # Stub the optional xlrd package with one synthetic row.
    cell_specs = [(1, "a", 0), (0, "", 0), (2, 7.0, 0), (3, 45540.0, 1), (5, 42, 0)]
    row = [
        Stub(ctype=cell_type, value=value, xf_index=style)
        for cell_type, value, style in cell_specs
    ]
    book = Stub(
        datemode=0,
        xf_list=[Stub(format_key=0), Stub(format_key=14)],
        format_map={0: Stub(format_str="General"), 14: Stub(format_str="m/d/yy")},
        sheets=lambda: [Stub(name="Sheet", get_rows=lambda: [row])],
    )
    xlrd = Stub(
        open_workbook=lambda **_: book,
        XL_CELL_TEXT=1,
        XL_CELL_ERROR=5,
        error_text_from_code={42: "#N/A"},
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd)
    [decoded] = decode(b"\xd0\xcf\x11\xe0")
    assert decoded["cells"] == ["a", None, "7", "2024-09-05", "#N/A"]


def test_random_byte_corruption_does_not_raise():
    rng = random.Random(4)
    content = build_workbook({"Sheet": {0: ["a", 1, SEP_5]}})
    for _ in range(3000):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        [row] = decode(bytes(corrupted))
        assert row["error"] or row["cells"] == ["a", "1", "2024-09-05"]


def decode_all(content):
    batches = decode_workbooks(
        [pa.record_batch({"file_name": ["a"], "content": [content]})]
    )
    return [row for batch in batches for row in batch.to_pylist()]


def inline(text):
    return RawCell('t="inlineStr"', f'<is><t xml:space="preserve">{text}</t></is>')


def test_block_decoding_of_large_plain_sheet_matches_per_cell_decoding(monkeypatch):
    sample_cells = [
        None,
        "",
        "Trà xanh",
        "_x005F_x000D_",
        SEP_5,
        RawCell('s="1"', ""),
        RawCell('t="b"', "<v>1</v>"),
    ]
    sample_cells += [RawCell(f's="{style}"', "<v>45540.5</v>") for style in range(5)]
    sample_cells += [
        RawCell('t="str"', "<v>_x000D_ &lt;</v>"),
        RawCell('s="1" t="n"', "<v>1e30</v>"),
    ]
    sample_cells += map(
        inline, ["", " 007\t\n", "a &amp;amp; &#233;", "line_x000D_", '茶 r="A1"']
    )
    rng = random.Random(5)
    content = build_workbook(
        {
            "Sheet": {
                row: rng.choices(sample_cells, k=rng.randrange(30))
                for row in range(0, 900, 3)
            }
        }
    )
    monkeypatch.setattr(excel, "XML_BLOCK_BYTES", 5000)
    with monkeypatch.context() as patch:
        patch.setattr(excel, "SMALL_SHEET_BYTES", len(content))
        per_cell_rows = decode_all(content)
    monkeypatch.delattr(excel._XlsxReader, "_cells")
    assert len(per_cell_rows) > 250 and decode_all(content) == per_cell_rows


@pytest.mark.parametrize(
    ("cell", "cells"),
    [
        (RawCell('t="inlineStr"', RICH_TEXT), ["a & b"]),
        (RawCell('t="str"', "<f>A2</f><v>N/A</v>"), ["N/A"]),
        (inline("a\r\nb"), ["a\nb"]),
        (inline("&unknown;"), None),
        (RawCell('t="s"', "<v>99999</v>"), None),
        (RawCell('s="0"', "<v>"), None),
    ],
)
def test_large_sheet_with_irregular_last_cell_is_decoded_atomically(
    monkeypatch, cell, cells
):
    monkeypatch.setattr(excel, "XML_BLOCK_BYTES", 5000)
    rows = decode_all(
        build_workbook({"Sheet": dict.fromkeys(range(1000), ["a"]) | {1000: [cell]}})
    )
    assert [row["cells"] for row in rows] == (
        [["a"]] * 1000 + [cells] if cells else [None]
    )


def test_cell_scan_skips_and_records_corrupt_files(spark, landing, warehouse):
    valid_workbook = build_workbook(
        {"First ": {2: [" x ", None, 1.5]}, "Second": {0: [None] * 27 + [SEP_5]}}
    )
    landing.file("good.xlsx", valid_workbook)
    landing.file("cut.xlsx", valid_workbook[:-40])
    landing.file("page.xlsx", b"<html>Session expired</html>")
    landing.file(
        "torn.xlsx",
        build_workbook({"Fine": {0: ["a"]}, "Torn": {0: [RawCell("", "<v>")]}}),
    )

    assert collect_sorted_rows(
        workbooks.workbook_cell_scan(spark, landing.folder, warehouse.folder)
    ) == [
        ("good.xlsx", 0, 2, 0, "First ", "text", " x ", None, None),
        ("good.xlsx", 0, 2, 2, "First ", "number", None, 1.5, None),
        ("good.xlsx", 1, 0, 27, "Second", "date", None, None, SEP_5),
    ]
    problem_files_df = warehouse.read(workbooks.PROBLEM_FILES_TABLE)
    assert collect_sorted_rows(problem_files_df, "file_name") == [
        ("cut.xlsx",),
        ("page.xlsx",),
        ("torn.xlsx",),
    ]


def test_report_scan_disambiguates_duplicate_headers(spark, landing, warehouse):
    rows = {
        0: ["Summary"],
        3: ["Date", "City", None, "City", "City"],
        4: [SEP_5, "a", "lost", None, 2, "lost"],
    }
    landing.file(
        "Shopee_Traffic_Sep2024_a.xlsx", build_workbook({"PC": rows, "All": rows})
    )
    landing.file("Shopee_Traffic_Sep2024_b.xlsx", build_workbook({"PC": rows}))
    landing.file("Notes_Sep2024.xlsx", build_workbook({"All": rows}))

    cells_df = workbooks.workbook_report_scan(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(cells_df, "col_no", "header", "value", "banner") == [
        (0, "Date", "2024-09-05", "Summary"),
        (1, "City", "a", "Summary"),
        (4, "City.2", "2", "Summary"),
    ]
    assert collect_sorted_rows(
        warehouse.read(workbooks.PROBLEM_FILES_TABLE), "file_name"
    ) == [("Shopee_Traffic_Sep2024_b.xlsx",)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (
            workbooks.workbook_video_load,
            f"""SELECT * EXCLUDE (table_name) FROM ({duckdb_sql.TIKTOK_ACCOUNT_VIDEO_LOAD})
                WHERE table_name = 'TikTok_Linked_Account'""",
        ),
        (workbooks.workbook_key_metrics_load, duckdb_sql.TIKTOK_KEY_METRICS_LOAD),
        (workbooks.workbook_traffic_load, duckdb_sql.SHOPEE_TRAFFIC_LOAD),
    ],
    ids=["videos", "key metrics", "traffic"],
)
def test_workbook_loads_match_reference_sql(spark, landing, data_dir, job, sql):
    sheets_by_file = defaultdict(lambda: defaultdict(dict))
    sheet_rows = pq.read_table(data_dir / "sf0.001/sheet_rows.parquet")
    for row in sheet_rows.sort_by(
        [("sheet_no", "ascending"), ("row_no", "ascending")]
    ).to_pylist():
        cells = [
            RawCell("", f"<v>{cell}</v>") if is_number else cell
            for cell, is_number in zip(row["cells"], row["is_number"])
        ]
        sheets_by_file[row["file_name"]][row["sheet_name"]][row["row_no"]] = cells
    for file_name, sheets in sheets_by_file.items():
        landing.file(file_name, build_workbook(sheets))

    loaded_df = job(spark, landing.folder)

    assert not loaded_df.isEmpty()
    assert_matches_sql(loaded_df, data_dir / "sf0.001", sql)
