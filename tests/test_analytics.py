"""Edge-case tests for the analytics jobs, using small handwritten inputs."""

import datetime as dt

import pytest

from sellerlake.analytics import chats, finance, quality, reconciliation, returns, sales
from tests.support.compare import collect_sorted_rows

LATER_TIMESTAMP = dt.datetime(2024, 11, 8)


@pytest.fixture
def shop(landing):
    """Return a landing zone with no valid Lazada or TikTok order rows, so only Shopee orders count."""
    landing.export(
        "lazada_order_units", "Laz_Order_Sep2024.xlsx", [{"paid_price": None}]
    )
    landing.export(
        "tiktok_order_lines", "TikTok_Order_Sep2024.csv", [{"quantity": "0.5"}]
    )
    return landing


def test_abc_class_uses_cumulative_share_of_preceding_skus(spark, shop):
    revenue = {
        "a": "80",
        "b": "15",
        "d": "2.5",
        "c": "2.495",
        "free": "0.004",
        "refund": "-9",
    }
    shop.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"sku": sku, "product_subtotal": amount} for sku, amount in revenue.items()],
    )
    assert collect_sorted_rows(sales.sku_abc_classes(spark, shop.folder)) == [
        ("a", 8000, 1, 0.8, "A"),
        ("b", 1500, 2, 0.95, "B"),
        ("c", 250, 3, 0.975, "C"),
        ("d", 250, 4, 1.0, "C"),
    ]


def test_previous_month_rank_includes_skus_outside_top_ten(spark, shop):
    december_lines = [
        {"sku": sku, "order_creation_date": "2023-12-31"} for sku in "abcdefghijkl"
    ]
    later_lines = [
        {"sku": "l", "order_creation_date": date}
        for date in ("2024-01-01", "2024-03-01")
    ]
    shop.export("shopee_order_lines", "a.xlsx", december_lines + later_lines)
    top_skus_df = sales.monthly_top_skus(spark, shop.folder).filter("sku = 'l'")
    assert collect_sorted_rows(top_skus_df, "month", "previous_place") == [
        (dt.date(2024, 1, 1), 12),
        (dt.date(2024, 3, 1), None),
    ]


def test_fee_breakdown_deduplicates_order_amounts_and_excludes_late_cancelled_orders(
    spark, shop
):
    shop.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"order_id": order_id} for order_id in "aaab"],
        total_amount="30",
    )
    shop.export(
        "shopee_order_lines",
        "b.xlsx",
        [{"order_id": "b", "order_status": "Cancelled"}],
        exported_at=LATER_TIMESTAMP,
    )
    fees_df = finance.shopee_fee_breakdown(spark, shop.folder)
    assert collect_sorted_rows(fees_df, "orders", "total_amount", "fee_rate") == [
        (1, 30.0, 0.1)
    ]


def test_shipments_are_reconciled_against_latest_order_export(spark, shop):
    shop.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"sku": "dropped"}, {"order_id": "not shipped"}],
    )
    latest_lines = [
        {"sku": "sent"},
        {"sku": "waiting"},
        {"sku": "cancelled", "order_status": "Cancelled"},
    ]
    shop.export(
        "shopee_order_lines", "b.xlsx", latest_lines, exported_at=LATER_TIMESTAMP
    )
    shipments = [
        {"sku": "sent"},
        {"sku": "dropped"},
        {"sku": "stray", "partner_or_code": "2"},
        {"order_qty": "-"},
    ]
    shop.export("outbound_lines", "a.xlsx", shipments, sales_channel_code="SHOPEE")
    assert collect_sorted_rows(
        reconciliation.fulfilment_reconciliation(spark, shop.folder), "sku", "status"
    ) == [
        ("cancelled", "matched"),
        ("dropped", "over_shipped"),
        ("sent", "matched"),
        ("stray", "unknown_order"),
        ("waiting", "under_shipped"),
    ]


def test_chat_attribution_window_is_exactly_seven_days(spark, shop):
    order_times = {
        "early": "05 11:59:59",
        "same": "05 12:00:59",
        "last": "12 12:00",
        "late": "12 12:00:01",
    }
    lines = [
        {"order_id": order_id, "order_creation_date": f"2024-09-{time}"}
        for order_id, time in order_times.items()
    ]
    shop.export("shopee_order_lines", "a.xlsx", lines)
    shop.export("chat_replies", "a.xlsx", [{}, {}])
    assert collect_sorted_rows(
        chats.order_last_chat(spark, shop.folder),
        "order_id",
        "chat_row_no",
        "minutes_to_order",
    ) == [
        ("early", None, None),
        ("last", 2, 10080),
        ("late", None, None),
        ("same", 2, 0),
    ]


def test_refund_percentiles_are_not_interpolated(spark, landing, any_scale):
    refund_times = [
        f"2024-09-05 {hour}:30" for hour in (1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    ] + ["2024-09-04", "-"]
    rows = {
        row_no: ["2024-09-05 0:00", refund_time]
        for row_no, refund_time in enumerate(refund_times, 1)
    }
    landing.sheet(
        "Shopee_Return_Refund_Sep2024.xls",
        {0: ["Return Creation Time", "Refund Completed Time"]} | rows,
    )
    landing.file(
        "TikTok_Return_Refund_Sep2024.csv",
        "Time Requested,Return Reason\n05/09/2024 10:00:00,Torn",
    )
    assert collect_sorted_rows(
        returns.refund_turnaround(spark, landing.folder).drop("month")
    ) == [
        ("Shopee", "Unknown", 13, 11, 4.5, 8.5),
        ("TikTok", "Torn", 1, 0, None, None),
    ]


def test_header_is_expected_only_if_present_in_majority_of_files(spark, landing):
    landing.sheet(
        "Dim_Product_Sep2024_a.xlsx",
        {0: ["SKU", "sku", "Price (SGD)", "Note", None, "#"]},
    )
    landing.sheet("Dim_Product_Sep2024_b.xlsx", {0: ["price", "S.K.U."]})
    landing.sheet("Dim_Product_Sep2024_c.xlsx", {1: ["no header row"]})
    assert collect_sorted_rows(quality.header_drift_report(spark, landing.folder)) == [
        ("Dim_Product_Sep2024_a.xlsx", "note", "Dim_Product", "extra", 1)
    ]


def test_csv_union_aligns_columns_by_name(spark, landing):
    landing.file("a.csv", 'x,Y,X,\n1,N/A,ignored,ignored,ignored\n""\n')
    landing.file("b.csv", '\ufeffy,x\r\n5" tall,1')
    landing.file("c.csv", "z")
    landing.file("d.csv", "")
    assert collect_sorted_rows(quality.csv_union_by_name(spark, landing.folder)) == [
        ("x", 2, 2, 1, 1),
        ("y", 2, 2, 1, 2),
        ("z", 1, 0, 3, 0),
    ]


def test_duplicate_download_requires_identical_cells(spark, landing):
    cells_by_suffix = {
        "Sep2024_a": ["x", None],
        "Sep2024_b": ["x", None],
        "Sep2024_c": [None, "x"],
        "Oct2024": ["x", None],
    }
    for suffix, cells in cells_by_suffix.items():
        landing.sheet(
            f"Dim_Product_{suffix}.xlsx", {0: ["SKU", "Product Name"], 1: cells}
        )
    assert collect_sorted_rows(
        quality.duplicate_download_report(spark, landing.folder)
    ) == [(1, "Dim_Product_Sep2024_b.xlsx", "Dim_Product_Sep2024_a.xlsx", 2)]
