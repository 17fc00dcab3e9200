"""Test the analytics jobs on a small synthetic shop against hand-calculated results."""

import datetime as dt
import math

import pytest

from sellerlake.analytics import (
    buyers,
    chats,
    finance,
    lifecycle,
    products,
    quality,
    reconciliation,
    returns,
    sales,
    videos,
)
from sellerlake.streaming.orders import stream_unit_collapse
from tests.support.compare import assert_rows
from tests.support.landing import EXPORTED_AT, LandingBuilder

SEPTEMBER, OCTOBER, NOVEMBER = (dt.date(2024, month, 1) for month in (9, 10, 11))


def september_date(day):
    return dt.date(2024, 9, day)


def line(order_id, buyer, month_day, sku, units, amount, **overrides):
    columns = (
        "order_id",
        "username",
        "order_creation_date",
        "sku",
        "quantity",
        "product_subtotal",
    )
    return (
        dict(
            zip(
                columns,
                (order_id, buyer, f"2024-{month_day}", sku, str(units), str(amount)),
            )
        )
        | overrides
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Build the shop's landing zone. Order b is re-exported in October with a new amount; order c is cancelled."""
    landing = LandingBuilder(tmp_path_factory.mktemp("shop"))
    september_export = [
        line(
            "a",
            "ana",
            "09-03",
            "tea",
            2,
            29,
            voucher_code="NEW",
            seller_voucher="2",
            total_amount="27",
        ),
        line("b", "ana", "09-09", "kit", 1, 12),
        line("c", "bo", "09-09", "tea", 5, 50, order_status="Cancelled"),
        line("x", "ana", "09-09", "tea", 1.5, 7),
    ]
    october_export = [line("b", "ana", "09-09", "kit", 1, 18.005, voucher_code="NEW")]
    october_export += [line("d", "ana", "11-02", "tea", 1, 7, voucher_code="")]
    landing.export("shopee_order_lines", "Shopee_Order_Sep2024.xlsx", september_export)
    landing.export(
        "shopee_order_lines",
        "Shopee_Order_Oct2024.xlsx",
        october_export,
        exported_at=dt.datetime(2024, 11, 3),
    )
    units = [{"paid_price": "4", "status": "done"}]
    units += [
        {"paid_price": "5", "status": "canceled", "create_time": "05 Sep 2024 09:00"}
    ]
    landing.export(
        "lazada_order_units",
        "Laz_Mall_Order_Sep2024.xlsx",
        units,
        order_number="a",
        seller_sku="cup",
        customer_name="",
    )
    tiktok_line = {
        "order_id": "t",
        "seller_sku": "tea",
        "quantity": "2",
        "sku_subtotal_after_discount": "SGD 58",
    }
    landing.export(
        "tiktok_order_lines",
        "TikTok_Order_Sep2024.csv",
        [tiktok_line],
        buyer_username="ana",
    )

    prices = [
        {"sku": "tea", "product_name": "Tea", "sale_price": "20"},
        {"sku": "tea", "sale_price": "99"},
    ]
    landing.export(
        "price_list",
        "Inventory_Sep2024.xlsx",
        [*prices, {"sku": "cup", "product_name": "Cup", "sale_price": "0"}],
    )
    landing.export("price_list", "Inventory_Aug2024.xlsx", [{"sku": "kit"}])
    bundle = dict(
        zip(
            ["sku_combo", *(f"sku{slot}" for slot in range(1, 7))],
            ["kit", "tea", "", "tea", "cup", "", ""],
        )
    )
    landing.export(
        "bundle_rows", "Dim_Combo_Sep2024.xlsx", [bundle], sheet_name="Sheet chuẩn "
    )
    shipments = [
        ("SHOPEE", "a", "2024-09-06"),
        ("SHOPEE", "a", "2024-09-04"),
        ("LAZADA", "a", "2024-09-07"),
        ("TIKTOK", "z", ""),
    ]
    columns = ("sales_channel_code", "partner_or_code", "created_date")
    landing.export(
        "outbound_lines",
        "Outbound_Sep2024.xlsx",
        [dict(zip(columns, row)) for row in shipments],
    )
    headers = "Order ID,Return Quantity,Return Reason,Seller SKU,Return unit price,Time Requested"
    extra_headers = (
        "Return Order ID,Order Amount,SKU ID,Product Name,SKU Name,Buyer Username"
    )
    records = [
        f"{prefix},tea,S$1.005,10/09/2024 08:00:00,1,1,1,1,1,1"
        for prefix in ("t,2,Wet", "z,3,Late")
    ]
    landing.file(
        "TikTok_Return_Refund_Sep2024.csv",
        "\n".join([f"{headers},{extra_headers}", *records]),
    )

    daily_metrics = [
        ("03-09-2024", 29, 1, 10),
        ("09-09-2024", 62, 2, "many"),
        ("Total", 91, 3, 10),
    ]
    landing.report(
        "Shopee_Key_Metrics_Sep2024.xlsx",
        3,
        [
            dict(zip(("Date", "Sales", "Orders", "Visitors"), row))
            for row in daily_metrics
        ],
    )
    landing.sheet("Shopee_Key_Metrics_Jul2024.xlsx", {0: ["Export failed"]})
    weekly_exports = [("a", 8, [("v", 9, 5)]), ("b", 8, [("v", 10, 1.005)])]
    weekly_exports += [("c", 15, [("v", 25, 2), ("w", 1, 4)]), ("d", 29, [("v", 5, 0)])]
    for suffix, end_day, rows in weekly_exports:
        video_rows = [
            {
                "Creator name": "A",
                "Creator ID": f"by {video_id}",
                "Video ID": video_id,
                "VV": views,
            }
            | {"Orders": 1, "Product Clicks": 4, "Shoppable video attributed GMV": gmv}
            for video_id, views, gmv in rows
        ]
        landing.report(
            f"TikTok_Linked_Account_Sep2024_{suffix}.xlsx",
            2,
            video_rows,
            banner=f"start ~ 2024-09-{end_day}",
        )
    replies = [
        ("ana", "09-09-2024 19:00", "0:04:00", "Don't worry, the PARCEL parcel"),
        ("ana", "10-09-2024 10:00", "0:02:00", "parcel!"),
        ("cy", "10-09-2024 19:01", "-", "Hello"),
    ]
    columns = ("sender", "responded_timestamp", "response_time", "responded_message")
    landing.export(
        "chat_replies",
        "Shopee_Chat_Sep2024.xlsx",
        [dict(zip(columns, reply)) for reply in replies],
    )
    return landing.folder


EXPECTED_ROWS = {
    sales.omnichannel_order_lines: [
        (
            "Lazada Mall",
            "a",
            "cup",
            1,
            None,
            dt.datetime(2024, 9, 5, 9),
            2,
            9.0,
            1,
            "Cup",
        ),
        ("Shopee", "a", "tea", 1, "ana", dt.datetime(2024, 9, 3), 2, 29.0, 0, "Tea"),
        ("Shopee", "b", "kit", 1, "ana", dt.datetime(2024, 9, 9), 1, 18.005, 0, None),
        ("Shopee", "c", "tea", 1, "bo", dt.datetime(2024, 9, 9), 5, 50.0, 5, "Tea"),
        ("Shopee", "d", "tea", 1, "ana", dt.datetime(2024, 11, 2), 1, 7.0, 0, "Tea"),
        (
            "TikTok",
            "t",
            "tea",
            1,
            "ana",
            dt.datetime(2024, 9, 5, 14, 3, 9),
            2,
            58.0,
            0,
            "Tea",
        ),
    ],
    sales.daily_channel_sales: [
        (1, "Lazada Mall", september_date(5), 1, 1, 4.0, 5.0, 4.0),
        (1, "Shopee", september_date(3), 1, 2, 29.0, 0.0, 29.0),
        (1, "Shopee", september_date(9), 1, 2, 30.005, 50.0, 59.005),
        (1, "Shopee", dt.date(2024, 11, 2), 1, 1, 7.0, 0.0, 7.0),
        (1, "TikTok", september_date(5), 1, 2, 58.0, 0.0, 58.0),
    ],
    sales.campaign_day_uplift: [
        ("Lazada Mall", september_date(9), 0.0, 4 / 29, 0.0),
        ("Shopee", september_date(9), 30.005, 1.0, 30.005),
        ("Shopee", dt.date(2024, 11, 11), 0.0, 7 / 29, 0.0),
        ("TikTok", september_date(9), 0.0, 2.0, 0.0),
    ],
    sales.channel_conversion_funnel: [
        ("Shopee", SEPTEMBER, 1, 10, 0, 0, 3, 91.0, 0.3, 91 / 3)
    ],
    products.bundle_component_demand: [
        (SEPTEMBER, "cup", 1, 2, 3),
        (SEPTEMBER, "tea", 4, 4, 8),
        (NOVEMBER, "tea", 1, 0, 1),
    ],
    products.list_price_realization: [
        ("Lazada Mall", "cup", 1, 4.0, 4.0, True, 0.0, None),
        ("Shopee", "kit", 2, 30.005, 15.0025, False, None, None),
        ("Shopee", "tea", 3, 36.0, 12.0, True, 20.0, 0.6),
        ("TikTok", "tea", 2, 58.0, 29.0, True, 20.0, 1.45),
    ],
    returns.sku_return_rates: [
        ("Lazada Mall", "cup", 1, 0, 0, 0.0, None),
        ("Shopee", "kit", 2, 0, 0, 0.0, None),
        ("Shopee", "tea", 3, 0, 0, 0.0, None),
        ("TikTok", "tea", 2, 5, 2, 1.0, "Late"),
    ],
    finance.voucher_usage: [("NEW", 2, 1, 1, 3.0, 28.0)],
    reconciliation.reported_sales_reconciliation: [
        (1, september_date(3), 1, 29.0, 1, 29.0, True),
        (1, september_date(9), 2, 62.0, 2, 68.005, False),
    ],
    buyers.buyer_cohort_retention: [
        ("Shopee", SEPTEMBER, 0, 1, 1, 1.0, 59.005),
        ("Shopee", SEPTEMBER, 2, 1, 1, 1.0, 7.0),
        ("TikTok", SEPTEMBER, 0, 1, 1, 1.0, 58.0),
    ],
    chats.chat_conversion_by_reply_speed: [
        (SEPTEMBER, "More than 5 minutes", "Outside of Working Hours", 1, 0, 0.0, None),
        (SEPTEMBER, "Within 5 minutes", "Office Hours", 2, 1, 0.5, 3.0),
    ],
    chats.chat_keyword_counts: [
        (SEPTEMBER, "dont", 1, 1, 1),
        (SEPTEMBER, "parcel", 3, 2, 1),
        (SEPTEMBER, "worry", 1, 1, 1),
    ],
    chats.unparsed_reply_count: [(SEPTEMBER, 3, 1, 7, 1)],
    videos.video_weekly_growth: [
        ("TikTok_Linked_Account", "v", september_date(8), 10, None, None, 10),
        ("TikTok_Linked_Account", "v", september_date(15), 25, 10, 2.5, 35),
        ("TikTok_Linked_Account", "v", september_date(29), 5, None, None, 40),
        ("TikTok_Linked_Account", "w", september_date(15), 1, None, None, 1),
    ],
    videos.creator_leaderboard: [
        (SEPTEMBER, "by v", 1, 40, 12, 3, 301, 0.25, 2),
        (SEPTEMBER, "by w", 1, 1, 4, 1, 400, 0.25, 1),
    ],
    quality.report_period_coverage: [
        (1, "Shopee_Key_Metrics", dt.date(2024, 7, 1), 1, 1, EXPORTED_AT, "late"),
        (1, "Shopee_Key_Metrics", dt.date(2024, 8, 1), 0, 0, None, "missing"),
        (1, "Shopee_Key_Metrics", SEPTEMBER, 1, 4, EXPORTED_AT, "on_time"),
        (1, "TikTok_Linked_Account", SEPTEMBER, 4, 13, EXPORTED_AT, "on_time"),
    ],
    stream_unit_collapse: [
        (
            "Laz_Mall_Order_Sep2024.xlsx",
            "a",
            "cup",
            2,
            dt.datetime(2024, 9, 5, 9),
            5.0,
            "canceled",
        )
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, shop, job):
    assert_rows(job(spark, shop), EXPECTED_ROWS[job])


def test_order_lifecycle_joins_shipments_and_returns(spark, shop, warehouse):
    assert_rows(
        lifecycle.order_lifecycle_facts(spark, shop, warehouse.folder),
        [
            (
                "Lazada Mall",
                "a",
                september_date(5),
                september_date(7),
                None,
                400,
                0,
                400,
            ),
            ("Shopee", "a", september_date(3), september_date(4), None, 2900, 0, 2900),
            ("Shopee", "b", september_date(9), None, None, 1801, 0, 1801),
            ("Shopee", "c", september_date(9), None, None, 0, 0, 0),
            ("Shopee", "d", dt.date(2024, 11, 2), None, None, 700, 0, 700),
            (
                "TikTok",
                "t",
                september_date(5),
                None,
                september_date(10),
                5800,
                202,
                5598,
            ),
        ],
    )
    unmatched_df = warehouse.read(lifecycle.UNMATCHED_TABLE).filter(
        "shipment_rows + return_rows > 0"
    )
    assert_rows(unmatched_df, [("TikTok", 1, 1)])


def test_columns_are_profiled_by_data_type(spark, shop):
    profile_df = quality.order_cell_profile(spark, shop)
    assert profile_df.count() == 2 * 27
    expected = [
        (SEPTEMBER, "quantity", 0, 1, 3, 1.0, 5.0),
        (OCTOBER, "quantity", 0, 0, 2, 1.0, 1.0),
    ]
    assert_rows(profile_df.filter("column_name = 'quantity'"), expected)


def test_price_elasticity_is_minus_two_when_doubling_price_quarters_units(
    spark, landing
):
    monthly_sales = [
        (1, 64, 64),
        (2, 16, 32),
        (3, 4, 16),
        (4, 1, 8),
        (5, 16, 32),
        (6, 4, 16),
    ]
    lines = [
        line("o", "ana", f"{month}-1", sku, *totals)
        for sku in ("tea", "cup")
        for month, *totals in monthly_sales
    ]
    landing.export("shopee_order_lines", "a.xlsx", lines[:-1])
    landing.export("lazada_order_units", "a.xlsx", [{}])
    landing.export("tiktok_order_lines", "a.csv", [{}])
    assert_rows(
        products.sku_price_response(spark, landing.folder),
        [("tea", 6, -2.0, math.log(64))],
    )
