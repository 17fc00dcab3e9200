"""Tests for report loads on hand-built files. All people, messages and invalid cells are synthetic."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from sellerlake.plans import dimensions, exports, lazada, shopee, tiktok
from tests.support.compare import collect_sorted_rows

SEPTEMBER = dt.date(2024, 9, 1)
OCTOBER = dt.date(2024, 10, 1)


def read_exported_lines(warehouse, name, period):
    folder = Path(
        warehouse.export_folder(name).removeprefix("file:"), f"period={period}"
    )
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_file_is_rejected_only_above_ten_bad_rows(spark, landing, warehouse):
    valid_row = {"returned_quantity": "N/A"}
    bad_row = {"quantity": "1.5", "sku": ""}
    for bad_count in (10, 11):
        name = f"Shopee_Order_Sep2024_{bad_count}.xlsx"
        landing.export(
            "shopee_order_lines",
            name,
            [valid_row] + [bad_row] * bad_count,
            phone_number="555 0100",
        )

    loaded_df = shopee.shopee_order_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(loaded_df, "file_name", "returned_quantity") == [
        ("Shopee_Order_Sep2024_10.xlsx", 0)
    ]
    assert "phone_number" not in warehouse.read("Shopee_Order").columns
    assert collect_sorted_rows(
        warehouse.read("Shopee_Order_Quarantine").groupBy("reason", "detail").count()
    ) == [
        ("bad_row", "sku is missing; quantity is unreadable: 1.5", 21),
        ("file_refused", "bad rows in the file: 11", 1),
    ]


def test_unit_aggregation_keeps_earliest_unit_values(spark, landing, warehouse, caplog):
    units = [
        {"create_time": "01 Oct 2024 00:01", "paid_price": "2"},
        {"create_time": "soon", "paid_price": "unknown"},
        {"create_time": "30 Sep 2024 23:59", "paid_price": "3"},
        {"create_time": "30 Sep 2024 23:59", "paid_price": "4"},
        *[{"seller_sku": None}] * 11,
    ]
    landing.export("lazada_order_units", "Laz_Mall_Order_Sep2024.xlsx", units)

    lines_df = lazada.lazada_order_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(lines_df, "table_name", "quantity", "paid_price") == [
        ("Laz_Mall_Order", 4, 3.0)
    ]
    assert "11 Lazada units have no order number or no SKU" in caplog.text


def test_strict_load_rejects_file_with_any_malformed_timestamp(
    spark, landing, warehouse
):
    landing.export(
        "lazada_order_units",
        "Laz_Order_Sep2024_a.xlsx",
        [{}, {"create_time": "2024-09-06 10:00"}],
    )
    landing.export(
        "lazada_order_units",
        "Laz_Order_Sep2024_b.xlsx",
        [{"status": None}, {"paid_price": "x"}],
    )

    lines_df = lazada.lazada_order_strict_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(lines_df, "file_name", "quantity", "status") == [
        ("Laz_Order_Sep2024_b.xlsx", 2, None)
    ]
    [(file_name, row_no, detail)] = collect_sorted_rows(
        warehouse.read(lazada.REFUSED_FILES_TABLE).drop("period")
    )
    assert (file_name, row_no) == ("Laz_Order_Sep2024_a.xlsx", 2)
    assert "creation_time is unreadable" in detail


def test_combined_chat_loads_with_only_one_storefront(spark, landing, warehouse):
    header = ["Enquiry rate", "RESPONSE RATE", "Date", "Average Response Time"]
    daily_rows = {
        7: [1, 1, "2024-08-31"],
        8: ["-", "-", "1-9-2024", "-"],
        9: ["5", 0.5, "2024-09-02"],
    }
    summary_rows = dict.fromkeys(range(10, 25), ["-", "-", "Total"])
    landing.sheet("Laz_Mall_Chat_Sep2024.xls", {5: header} | daily_rows | summary_rows)
    landing.sheet("Laz_Chat_Sep2024.xls", {0: ["Export failed"]})

    chats_df = lazada.lazada_chat_combined_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(
        chats_df, "enquiry_rate", "response_rate", "time_reply", "source"
    ) == [
        (0.0, 1.0, "Less than 1 hour", "Lazada Mall"),
        (0.05, 0.5, "More than 2 hours", "Lazada Mall"),
    ]
    gaps_df = warehouse.read(lazada.CHAT_GAPS_TABLE)
    assert collect_sorted_rows(gaps_df, "report", "gap") == [
        ("Laz_Chat", "absent"),
        ("Laz_Chat", "failed_export"),
    ]


def test_accounts_are_aggregated_before_computing_conversion_rate(
    spark, landing, warehouse
):
    header = ["Date", "Orders", "Visitors"]
    landing.sheet(
        "TikTok_Key_Metrics_Sep2024_a.xlsx",
        {4: header, 5: ["2024-09-01", 1, 10], 6: ["2024-09-01", "x", 9]},
    )
    landing.sheet(
        "TikTok_Key_Metrics_Sep2024_b.xlsx",
        {4: header, 5: ["01-09-2024", 3, 90], 6: ["2024-09-02", 0, 0]},
    )
    overflow_row = ["2024-09-03", 1, 2**62]
    landing.sheet(
        "TikTok_Key_Metrics_Sep2024_c.xlsx",
        {4: header, 5: overflow_row, 6: overflow_row},
    )

    daily_df = tiktok.tiktok_key_metrics_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(
        daily_df, "date", "orders", "refunds", "conversion_rate"
    ) == [(SEPTEMBER, 4, 0.0, 4.0)]
    assert collect_sorted_rows(
        warehouse.read("TikTok_Key_Metrics_Quarantine"), "reason", "detail"
    ) == [
        ("bad_row", "orders is unreadable: x"),
        ("no_visitors", "2024-09-02"),
        ("sum_too_large", "2024-09-03"),
    ]


def test_chat_joins_to_each_order_line_in_same_month(spark, landing, warehouse, caplog):
    chats = [
        {"sender": "ana", "response_time": "-"},
        {"sender": "bo"},
        {"sender": "null"},
    ]
    landing.export("chat_replies", "Shopee_Chat_Sep2024.xlsx", chats)
    lines = [
        {"username": "ana", "order_creation_date": "2024-09-04"},
        {"username": "ana"},
        {"username": None},
    ]
    landing.export("shopee_order_lines", "Shopee_Order_Sep2024.xlsx", lines)
    landing.export(
        "shopee_order_lines", "Shopee_Order_Oct2024.xlsx", [{"username": "bo"}]
    )

    details_df = shopee.shopee_chat_detail_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(details_df, "sender", "order_response_check") == [
        ("ana", "Order After Chat"),
        ("ana", "Order Before Chat"),
        ("bo", "Haven't ordered"),
    ]
    assert collect_sorted_rows(
        warehouse.read("Shopee_Details_Chat_Quarantine"), "row_no", "reason"
    ) == [(3, "missing_sender")]
    assert "2 rows without a readable response time" in caplog.text


def test_csv_load_uses_per_file_headers_and_sorts_export_by_id(
    spark, landing, warehouse
):
    columns = "Order ID,Order Amount,SKU ID,Seller SKU,SKU Name,Buyer Username,Return unit price,Return Quantity"
    values = "007\t,S$5,1,1,1,1,S$2,1"
    time = "\t05/09/2024 14:03:09"
    csv_a = f'\ufeff"Return Order ID",Product Name,{columns},Time Requested\r\n\r\n10,"A, ""B""\nC",{values},{time}\r\n'
    csv_b = f"time requested,{columns},product name,return order id\n{time},{values},D,9\n{time},{values},E,8,extra"
    landing.file("TikTok_Return_Refund_Sep2024_a.csv", csv_a)
    landing.file("TikTok_Return_Refund_Sep2024_b.csv", csv_b)

    returns_df = tiktok.tiktok_return_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(returns_df, "row_no", "order_id", "product_name") == [
        (1, "007", 'A, "B"\nC'),
        (1, "007", "D"),
    ]
    lines = read_exported_lines(warehouse, "TikTok_Return_Refund", SEPTEMBER)
    assert [json.loads(line)["return_order_id"] for line in lines] == ["9", "10"]
    assert collect_sorted_rows(
        warehouse.read("TikTok_Return_Refund_Quarantine"), "detail"
    ) == [("more fields than headers",)]


def test_unknown_order_columns_are_logged(spark, landing, caplog):
    landing.export(
        "tiktok_order_lines",
        "TikTok_Order_Sep2024.csv",
        [{}],
        phone="555 0100",
        gift_wrap="yes",
    )
    tiktok.tiktok_order_load(spark, landing.folder)
    assert "not loaded: ['gift_wrap']" in caplog.text


def test_newer_price_list_overwrites_table(spark, landing, warehouse):
    landing.export("price_list", "Inventory_Jun2024.xlsx", [{"sku": "old"}])
    dimensions.price_list_overwrite(spark, landing.folder, warehouse.folder)
    landing.export(
        "price_list", "Inventory_Dec2024.xlsx", [{"sku": "007"}, {"sale_price": "ask"}]
    )

    assert collect_sorted_rows(
        dimensions.price_list_overwrite(spark, landing.folder, warehouse.folder), "sku"
    ) == [("007",)]
    assert collect_sorted_rows(warehouse.read("Inventory_Quarantine"), "row_no") == [
        (2,)
    ]


def test_rejected_shipment_month_overwrites_previous_export(spark, landing, warehouse):
    landing.export(
        "outbound_lines",
        "Outbound_Sep2024.xlsx",
        [{"sales_channel_code": "", "created_date": "soon"}],
    )
    shipments_df = exports.fulfilment_outbound_load(
        spark, landing.folder, warehouse.folder
    )
    assert collect_sorted_rows(shipments_df, "sales_channel_code", "created_date") == [
        ("INSTORE", None)
    ]
    assert (
        '"created_date":null'
        in read_exported_lines(warehouse, "Outbound", SEPTEMBER)[0]
    )

    bad_rows = [{"row_no": row_no, "order_qty": "some"} for row_no in range(2, 13)]
    landing.export("outbound_lines", "Outbound_Sep2024.xlsx", bad_rows)
    assert exports.fulfilment_outbound_load(
        spark, landing.folder, warehouse.folder
    ).isEmpty()
    assert warehouse.read("Outbound_Quarantine").count() == 12


def test_calendar_accepts_custom_campaign_labels(spark, data_dir):
    payday = F.when(F.dayofmonth("date") == 25, "Payday").otherwise("None")
    calendar_df = dimensions.dim_calendar_build(
        spark, str(data_dir / "sf0.001"), campaign_day=payday
    )
    assert collect_sorted_rows(calendar_df.groupBy("campaign_day").count()) == [
        ("None", 354),
        ("Payday", 12),
    ]


def test_export_sorts_across_files_and_overwrites_only_its_periods(
    spark, landing, warehouse, any_scale, tmp_path
):
    ids = [*map(str, range(5, 45)), "1" * 38, "1" * 39, "M1", None]
    rows = [
        {"order_id": order_id, "product_name": "Day/Night é"}
        for order_id in reversed(ids)
    ]
    landing.export("tiktok_order_lines", "TikTok_Order_Sep2024.csv", rows)
    previous_landing = type(landing)(tmp_path / "earlier")
    for month in ("Sep", "Oct"):
        previous_landing.export(
            "tiktok_order_lines", f"TikTok_Order_{month}2024.csv", [{"order_id": "old"}]
        )
    exports.sorted_order_export(spark, previous_landing.folder, warehouse.folder)

    export_df = exports.sorted_order_export(spark, landing.folder, warehouse.folder)

    expected = [(SEPTEMBER, *indexed_id) for indexed_id in enumerate(ids, 1)] + [
        (OCTOBER, 1, "old")
    ]
    assert collect_sorted_rows(export_df, "period", "position", "order_id") == expected
    lines = read_exported_lines(warehouse, "TikTok_Order", SEPTEMBER)
    assert [json.loads(line)["order_id"] for line in lines] == ids
    assert "Day/Night é" in lines[0]
