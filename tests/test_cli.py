"""End-to-end CLI tests, from raw export files to warehouse tables. All data is synthetic."""

import datetime as dt

import pytest

from sellerlake.cli import main
from sellerlake.plans.ingest import ingest_exports
from sellerlake.sources.landing import Landing
from sellerlake.streaming.orders import STATUSES
from tests.support.compare import collect_sorted_rows
from tests.support.workbooks import build_workbook

LAZADA_UNIT = {
    "orderNumber": 130000000030063,
    "sellerSku": "tea",
    "deliveryType": "standard",
    "createTime": "05 Sep 2024 10:00",
    "paidPrice": 9.5,
    "unitPrice": 10,
    "shippingFee": 0,
    "itemName": "Tea",
    "status": "delivered",
    "buyerFailedDeliveryReason": "away",
    "shippingAddress": "1 Example Walk",
}
SHOPEE_LINE = {
    "Order ID": "a",
    "Order Status": "Open",
    "Parent SKU Reference No.": "p",
    "SKU Reference No.": "tea",
}
CATALOG_YAML = """
- name: Scans
  format: NEWLINE_DELIMITED_JSON
  schema:
    - {name: Date, type: DATE, mode: REQUIRED}
    - {name: Box, type: RECORD, mode: NULLABLE, fields: [{name: Width, type: INTEGER, mode: REQUIRED}]}
"""


def sheet(row, copies=1):
    return {0: list(row)} | {
        row_no: list(row.values()) for row_no in range(1, copies + 1)
    }


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr("sellerlake.cli.build_session", lambda: spark)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    chat_sheets = {
        "Metric Trends": sheet({"Date": "01-09-2024"}),
        "Responded Chat Details": sheet({"Sender": "ana"}),
    }
    files = {
        "Laz_Mall_Order_Sep2024_a12 (1).xlsx": build_workbook(
            {"Orders": sheet(LAZADA_UNIT, 2)}
        ),
        "Shopee_Order_Sep2024.xlsx": build_workbook(
            {"Orders": sheet(SHOPEE_LINE | {"Voucher Code From Seller": "old"})}
        ),
        "Shopee_Order_Oct2024.xlsx": build_workbook(
            {"Orders": sheet(SHOPEE_LINE | {"Voucher Code": "new"})}
        ),
        "Shopee_Chat_Sep2024.xlsx": build_workbook(chat_sheets),
        "Outbound_Parcelco_Sep2024.xlsx": build_workbook(
            {"Lines": sheet({"PackageNo": "007"})}
        ),
        "Inventory_Sep2024.xlsx": build_workbook(
            {"Prices": sheet({"Sale Price": 4.5})}
        ),
        "Dim_Combo_Sep2024.xlsx": build_workbook(
            {"Draft": sheet({"SKU 1": "x"}), "Final": sheet({"SKU 1": "y"})}
        ),
        "TikTok_Order_Sep2024.csv": b"Seller SKU,Order ID,Phone #\ntea,0042\t,555 0100\n",
        "TikTok_Return_Refund_Sep2024.csv": b"Order ID\n1\n",
        "Scans_Sep2024.json": b'{"Date": "5-9-2024", "box": {"width": 3}}\n',
        "Shopee_Traffic_Sep2024.xlsx": b"<html>Session expired</html>",
        "Holiday_Plan.xlsx": build_workbook({"Plan": {0: ["beach"]}}),
    }
    for name, content in files.items():
        (exports_dir / name).write_bytes(content)
    return str(exports_dir)


@pytest.fixture(scope="module")
def landed(spark, exports, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("landed"))
    ingest_exports(spark, exports, landing_dir)
    return Landing(spark, landing_dir)


def test_ingest_routes_files_to_tables_and_is_idempotent(exports, landed, capsys):
    assert main(["ingest", "--exports", exports, "--landing", landed.folder]) == 1

    stdout = capsys.readouterr().out
    assert (
        "Holiday_Plan.xlsx" in stdout
        and "BadZipFile" in stdout
        and "landed" not in stdout
    )
    assert collect_sorted_rows(
        landed.table("shopee_order_lines"), "sku", "voucher_code"
    ) == [("tea", "new"), ("tea", "old")]
    assert collect_sorted_rows(
        landed.table("tiktok_order_lines"), "order_id", "seller_sku"
    ) == [("0042", "tea")]
    assert collect_sorted_rows(landed.table("chat_replies"), "sender") == [("ana",)]
    assert collect_sorted_rows(landed.table("sheet_rows"), "cells") == [
        (["01-09-2024"],),
        (["Date"],),
    ]
    assert collect_sorted_rows(landed.table("outbound_lines"), "package_no") == [
        ("007",)
    ]
    assert collect_sorted_rows(landed.table("price_list"), "sale_price") == [("4.5",)]
    assert collect_sorted_rows(landed.table("bundle_rows"), "sheet_name", "sku1") == [
        ("Draft", "x"),
        ("Final", "y"),
    ]
    assert collect_sorted_rows(landed.table("csv_exports"), "content") == [
        ("Order ID\n1\n",)
    ]


def test_ingest_reports_name_conflict_for_modified_export(spark, landed, tmp_path):
    (tmp_path / "TikTok_Return_Refund_Sep2024.csv").write_text("Order ID\n1\n2\n")
    assert collect_sorted_rows(
        ingest_exports(spark, str(tmp_path), landed.folder), "status"
    ) == [("name_taken",)]
    assert landed.table("csv_exports").count() == 1


def test_monthly_load(landed, warehouse):
    path_args = ["--landing", landed.folder, "--warehouse", warehouse.folder]
    assert (
        main(
            [
                "monthly",
                *path_args,
                "--tables",
                "Laz_Mall_Order",
                "--periods",
                "Sep2024",
            ]
        )
        == 0
    )
    order_lines_df = warehouse.read("Laz_Mall_Order")
    assert collect_sorted_rows(
        order_lines_df, "account_id", "order_id", "quantity", "bfd_reason"
    ) == [(12, "130000000030063", 2, "away")]


def test_staged_uploads_load_using_yaml_catalog(landed, warehouse, tmp_path):
    (tmp_path / "tables.yaml").write_text(CATALOG_YAML)
    assert (
        main(["catalog", str(tmp_path / "tables.yaml"), "--landing", landed.folder])
        == 0
    )
    assert (
        main(
            [
                "run",
                "staged_file_load",
                "--landing",
                landed.folder,
                "--warehouse",
                warehouse.folder,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(warehouse.read("Scans"), "Date", "Box.Width") == [
        (dt.date(2024, 9, 5), 3)
    ]


def test_stream_command_reads_landing_zone(landed, warehouse):
    assert (
        main(
            [
                "stream",
                "order_status",
                "--landing",
                landed.folder,
                "--warehouse",
                warehouse.folder,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(STATUSES.read(warehouse), "order_id", "rows_seen") == [
        ("a", 2)
    ]


def test_jobs_command_lists_each_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("monthly_load_run ") for line in lines)
    assert all(line.endswith(".") for line in lines)
