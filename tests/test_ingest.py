"""Tests that ingestion is incremental and never drops data silently. All orders and addresses are synthetic."""

import csv
import datetime as dt
import os
from pathlib import Path

import pytest

from sellerlake.cli import main
from sellerlake.plans.ingest import INGESTION_LOG_TABLE, _append, ingest_exports
from sellerlake.plans.order_files import FILE_NOTES_TABLE, load_order_files
from sellerlake.sources.export_folder import ExportFolder
from sellerlake.sources.landing import Landing
from tests.support.compare import query_landing, collect_sorted_rows
from tests.support.workbooks import build_workbook

PII_ADDRESS = "1 Example Walk"
SHOPEE_LINE = {
    "Order ID": "240905AB",
    "Order Status": "Completed",
    "Cancel reason": None,
    "Return / Refund Status": "N/A",
    "Tracking Number*": "T1",
    "Shipping Option": "Doorstep",
    "Shipment Method": "Pickup",
    "Estimated Ship Out Date": "2024-09-07",
    "Ship Time": "2024-09-06",
    "Order Creation Date": "2024-09-05 14:03",
    "Order Paid Time": "2024-09-05 14:04",
    "Parent SKU Reference No.": "TEA",
    "Product Name": "Trà xanh",
    "SKU Reference No.": "TEA-1",
    "Variation Name": "Large",
    "Original Price": "12.00",
    "Deal Price": "10.00",
    "Quantity": "2",
    "Returned quantity": None,
    "Product Subtotal": "20.00",
    "Seller Rebate": "0.01",
    "Seller Discount": "0.02",
    "Shopee Rebate": "0.03",
    "SKU Total Weight": "0.04",
    "No of product in order": 5,
    "Order Total Weight": "0.06",
    "Voucher Code From Seller": "SEP",
    "Seller Voucher": "0.07",
    "Seller Absorbed Coin Cashback": "0.08",
    "Shopee Voucher": "0.09",
    "Bundle Deal Indicator": "N",
    "Shopee Bundle Discount": "0.10",
    "Seller Bundle Discount": "0.11",
    "Shopee Coins Offset": "0.12",
    "Credit Card Discount Total": "0.13",
    "Total Amount": "19.14",
    "Buyer Paid Shipping Fee": "0.15",
    "Shipping Rebate Estimate": "0.16",
    "Reverse Shipping Fee": "0.17",
    "Transaction Fee(Incl. GST)": "0.18",
    "Commission Fee (Incl. GST)": "0.19",
    "Service Fee (incl. GST)": "0.20",
    "Grand Total": "18.21",
    "Estimated Shipping Fee": "0.22",
    "Username (Buyer)": "ana",
    "Receiver Name": PII_ADDRESS,
    "Phone Number": PII_ADDRESS,
    "Delivery Address": PII_ADDRESS,
    "Town": PII_ADDRESS,
    "District": PII_ADDRESS,
    "City": PII_ADDRESS,
    "Province": PII_ADDRESS,
    "Country": "SG",
    "Zip Code": PII_ADDRESS,
    "Remark from buyer": PII_ADDRESS,
    "Order Complete Time": "-",
    "Note": PII_ADDRESS,
}
TIKTOK_LINE = {
    "Order ID": "578000000000000042\t",
    "Order Status": "Completed",
    "Order Substatus": "Done",
    "Cancelation/Return Type": "",
    "Normal or Pre-order": "Normal",
    "SKU ID": "17\t",
    "Seller SKU": "TEA-1",
    "Product Name": 'Tea, "green"',
    "Variation": "Large",
    "Quantity": "2",
    "Sku Quantity of return": "1",
    "SKU Unit Original Price": "SGD 12",
    "SKU Subtotal Before Discount": "SGD 24",
    "SKU Platform Discount": "SGD 1",
    "SKU Seller Discount": "SGD 3",
    "SKU Subtotal After Discount": "SGD 20",
    "Shipping Fee After Discount": "SGD 0.1",
    "Original Shipping Fee": "SGD 0.6",
    "Shipping Fee Seller Discount": "SGD 0.2",
    "Shipping Fee Platform Discount": "SGD 0.3",
    "Payment platform discount": "SGD 0.4",
    "Taxes": "SGD 1.8",
    "Order Amount": "SGD 21.5",
    "Order Refund Amount": "",
    "Created Time": "05/09/2024 14:03:09\t",
    "Paid Time": "",
    "RTS Time": "",
    "Shipped Time": "",
    "Delivered Time": "",
    "Cancelled Time": "",
    "Cancel By": "",
    "Cancel Reason": "",
    "Fulfillment Type": "Seller",
    "Warehouse Name": "Main",
    "Tracking ID": "T2",
    "Delivery Option": "Standard",
    "Shipping Provider Name": "Parcelco",
    "Buyer Message": PII_ADDRESS,
    "Buyer Username": "bo",
    "Recipient": PII_ADDRESS,
    "Phone #": PII_ADDRESS,
    "Country": "SG",
    "Zipcode": PII_ADDRESS,
    "Detail Address": PII_ADDRESS,
    "Unit/floor": PII_ADDRESS,
    "Additional address information": PII_ADDRESS,
    "Payment Method": "Card",
    "Weight(kg)": "1",
    "Product Category": "Drinks",
    "Package ID": "9",
    "Seller Note": "",
    "Checked Status": "",
    "Checked Marked by": "",
}


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "my exports"
    export_dir.mkdir()
    return export_dir


@pytest.fixture
def zone(spark, tmp_path):
    return Landing(spark, str(tmp_path / "zone"))


@pytest.fixture
def ingest(exports, zone):
    return lambda **options: collect_sorted_rows(
        ingest_exports(zone.spark, str(exports), zone.folder, **options),
        "file_name",
        "status",
    )


def write_csv(path, *records):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(records)


def test_exports_with_all_columns_load_into_typed_tables(
    spark, exports, zone, warehouse, monkeypatch, caplog
):
    monkeypatch.setattr("sellerlake.cli.build_session", lambda: spark)
    shopee_line = SHOPEE_LINE | {"Gift Wrap": "yes", "Second Address": PII_ADDRESS}
    (exports / "Shopee_Order_Sep2024.XLSX").write_bytes(
        build_workbook(
            {"orders": {0: list(shopee_line), 1: list(shopee_line.values())}}
        )
    )
    write_csv(
        exports / "TikTok_Order_Sep2024.CSV",
        TIKTOK_LINE,
        TIKTOK_LINE.values(),
        ["stray", *TIKTOK_LINE.values()],
    )

    assert main(["ingest", "--exports", str(exports), "--landing", zone.folder]) == 0
    path_args = ["--landing", zone.folder, "--warehouse", warehouse.folder]
    assert (
        main(["monthly", *path_args, "--tables", "Shopee_Order", "TikTok_Order"]) == 0
    )

    order_date = dt.date(2024, 9, 5)
    lineage_columns = ("file_name", "row_no", "account_id", "upload_id", "period")
    assert collect_sorted_rows(
        warehouse.read("Shopee_Order").drop(*lineage_columns)
    ) == [
        (
            "240905AB",
            "Completed",
            None,
            None,
            "Doorstep",
            order_date,
            "Trà xanh",
            "TEA-1",
            "Large",
            12.0,
            10.0,
            2,
            0,
            20.0,
        )
        + (
            0.01,
            0.02,
            0.03,
            0.04,
            5,
            0.06,
            "SEP",
            0.07,
            0.08,
            0.09,
            "N",
            0.1,
            0.11,
            0.12,
            0.13,
            19.14,
            0.15,
            0.16,
        )
        + (0.17, 0.18, 0.19, 0.2, 18.21, 0.22, "ana")
    ]
    assert collect_sorted_rows(
        warehouse.read("TikTok_Order").drop(*lineage_columns)
    ) == [
        (
            "578000000000000042",
            "Completed",
            "TEA-1",
            'Tea, "green"',
            "Large",
            2,
            1,
            12.0,
            24.0,
            1.0,
            3.0,
            20.0,
            0.1,
        )
        + (
            0.6,
            0.2,
            0.3,
            1.8,
            21.5,
            None,
            None,
            None,
            "bo",
            "Card",
            order_date,
            "14:03:09",
        )
    ]
    assert collect_sorted_rows(
        warehouse.read("TikTok_Order_Quarantine"), "row_no", "detail"
    ) == [(2, "more fields than headers")]
    assert collect_sorted_rows(zone.table("undeclared_cells"), "header", "value") == [
        ("Gift Wrap", "yes"),
        ("Payment platform discount", "SGD 0.4"),
    ]
    assert "not loaded: ['Payment platform discount']" in caplog.text
    for table_path in Path(zone.folder).glob("*.parquet"):
        assert PII_ADDRESS not in str(
            query_landing(zone.folder, f"FROM {table_path.stem}").fetchall()
        )


def test_detects_changes_by_content_and_skips_ingested_files(exports, zone, ingest):
    def write_export(month, quantity, mtime):
        path = exports / f"TikTok_Order_{month}2024.csv"
        path.write_text(f"Quantity\n{quantity}\n")
        os.utime(path, (mtime, mtime))

    for month in ("Aug", "Sep", "Oct"):
        write_export(month, 1, 1000)
    assert {status for _, status in ingest()} == {"landed"}
    write_export("Sep", 7, 2000)
    write_export("Oct", 1, 2000)
    # Write an invalid checksum file so that any attempt to read the August export fails.
    (exports / ".TikTok_Order_Aug2024.csv.crc").write_bytes(
        b"crc\x00\x00\x00\x02\x00junk"
    )

    assert ingest() == [
        ("TikTok_Order_Oct2024.csv", "unchanged"),
        ("TikTok_Order_Sep2024.csv", "name_taken"),
    ]
    assert (
        collect_sorted_rows(zone.table("tiktok_order_lines"), "quantity")
        == [("1",)] * 3
    )


def test_a_run_that_broke_off_before_its_record_lands_nothing_twice(
    exports, zone, ingest, monkeypatch
):
    def fail_on_log_append(df, table, **options):
        if table == INGESTION_LOG_TABLE:
            raise OSError("made up for the test")
        _append(df, table, **options)

    (exports / "TikTok_Order_Sep2024 o'clock.csv").write_text("Quantity\n1\n")
    (exports / "Shopee_Ads_Fee_Sep2024.json").write_text("{}\n")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("sellerlake.plans.ingest._append", fail_on_log_append)
        ingest()
    (exports / "TikTok_Order_Oct2024.csv").write_text("Quantity\n2\n")

    assert [status for _, status in ingest()] == ["landed"] * 3
    assert ingest() == []
    assert collect_sorted_rows(zone.table("tiktok_order_lines"), "quantity") == [
        ("1",),
        ("2",),
    ]
    assert zone.table("staged_files").count() == 1


def test_invalid_files_are_reported_without_blocking_others(exports, zone, ingest):
    (exports / "again").mkdir()
    files = {
        "Inventory_Sep2024.xlsx": build_workbook(
            {"Prices": {10**30: ["a row beyond all numbers"]}}
        ),
        "Laz_Order_Sep2024.xlsx": b"Session expired",
        "again/Laz_Order_Sep2024.xlsx": b"Session expired",
        "TikTok_Order_Aug2024.csv": b"",
        "TikTok_Order_Oct2024.csv": b"Quantity\n" + b"1\n" * 5000,
        "TikTok_Order_Sep2024 [1] 100%.csv": b"Quantity\n3\n",
        "again/TikTok_Order_Sep2024 [1] 100%.csv": b"Quantity\n3\n",
        "notes.txt": b"remember the milk",
    }
    for name, content in files.items():
        (exports / name).write_bytes(content)
    expected_statuses = ["unreadable"] * 4 + [
        "too_large",
        "landed",
        "unchanged",
        "unknown_report",
    ]
    assert ingest(max_file_bytes=9000) == list(
        zip((Path(name).name for name in files), expected_statuses)
    )
    assert collect_sorted_rows(zone.table("tiktok_order_lines"), "quantity") == [("3",)]


def test_order_files_load_in_one_call(exports, zone, warehouse):
    write_csv(exports / "TikTok_Order_Sep2024.csv", TIKTOK_LINE, TIKTOK_LINE.values())
    (exports / "Laz_Order_Sep2024.xlsx").write_text("<html>Session expired</html>")
    orders_df = load_order_files(str(exports), zone, warehouse)
    assert collect_sorted_rows(orders_df, "table_name", "order_id", "amount") == [
        ("TikTok_Order", "578000000000000042\t", 20.0)
    ]
    assert collect_sorted_rows(
        warehouse.read(FILE_NOTES_TABLE), "status", "undeclared_columns"
    ) == [
        ("landed", ["Payment platform discount"]),
        ("unreadable", []),
    ]


def test_many_small_files_do_not_inflate_task_count_or_query_plan(spark, exports):
    for i in range(400):
        (exports / str(i)).mkdir()
        (exports / str(i) / "Counts_Sep2024.json").write_text("{}\n")
    # Write an invalid checksum file so that any attempt to read the excluded file fails.
    (exports / "7" / ".Counts_Sep2024.json.crc").write_bytes(
        b"crc\x00\x00\x00\x02\x00junk"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    export_folder = ExportFolder(spark, str(exports))
    sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= 2 * sc.defaultParallelism
    )

    contents_df = export_folder.contents(
        export_folder.listing().filter("path NOT LIKE '%/7/%'")
    )
    assert contents_df.count() == 399
    assert (
        contents_df._jdf.queryExecution().analyzed().toString().count("Counts_Sep2024")
        == 1
    )


def test_retry_is_idempotent_above_max_named_files(exports, zone, ingest, monkeypatch):
    monkeypatch.setattr("sellerlake.plans.ingest.MAX_NAMED_FILES", 1)
    test_a_run_that_broke_off_before_its_record_lands_nothing_twice(
        exports, zone, ingest, monkeypatch
    )
