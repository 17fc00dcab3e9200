"""Tests for each worksheet report, using a few synthetic rows and hand-calculated expected results."""

import datetime as dt

from sellerlake.plans import dimensions, lazada, shopee, tiktok
from tests.support.compare import assert_rows

SEPTEMBER = dt.date(2024, 9, 1)
FIFTH = dt.date(2024, 9, 5)
WEEK_END = dt.date(2024, 9, 8)
DATE_RANGE_HEADER = "2024-09-02 ~ 2024-09-08\n"


def values(df):
    return df.drop("file_name", "row_no", "period")


def make_numbered_cells(*headers):
    """Map the headers to sequential integers starting at 1, so that swapped columns are detected."""
    return {header: number for number, header in enumerate(headers, 1)}


def test_timed_orders_require_time_and_preserve_null_returned_quantity(spark, landing):
    lines = [
        {"order_creation_date": "2024-9-5 7:03", "returned_quantity": ""},
        {"order_creation_date": "2024-09-05"},
    ]
    landing.export("shopee_order_lines", "Shopee_Order_Sep2024.xlsx", lines)
    loaded_df = shopee.shopee_order_timed_load(spark, landing.folder)
    assert_rows(
        loaded_df.select(
            "row_no", "creation_date", "creation_time", "returned_quantity"
        ),
        [(1, FIFTH, "07:03:00", None)],
    )


def test_shopee_returns(spark, landing):
    row = {
        "Return ID": "r1",
        "Order ID": "o1",
        "Order Creation Date": "2024-9-1 08:30",
        "Product Name": "Tea",
        "Parent SKU": "-",
        "Variation Name": "Large",
        "SKU": "T1",
        "Unit Price": 4.5,
        "Return Creation Time": "2024-09-05 23:59",
        "Return / Refund Status": "Refunded",
        "Return Type": "Part",
        "Return Quantity": "2.0",
        "Return/Refund Solution": "Refund",
        "Return Reason": "Broken",
        "Buyer Return Remarks": "Wet",
        "Refund Total Amount": "9",
        "Refund Completed Time": "2024-09-08",
        "Return to Shopee Warehouse": "No",
        "Return Shipping Option": "Post",
        "Zip Code": "018956",
        "ZIP code": "999",
        "Compensation Status": "Paid",
        "Compensation Amount": "-",
        "Order Total Amount": 20,
        "Payment Method": "Card",
    }
    landing.report(
        "Shopee_Return_Refund_Sep2024.xls",
        0,
        [row, row | {"Return Creation Time": "2024-09-05 24:00"}],
    )
    assert_rows(
        values(shopee.shopee_return_load(spark, landing.folder)),
        [
            (
                "r1",
                "o1",
                SEPTEMBER,
                "08:30:00",
                "Tea",
                None,
                "Large",
                "T1",
                4.5,
                FIFTH,
                "23:59:00",
                "Refunded",
            )
            + ("Part", 2, "Refund", "Broken", "Wet", 9.0, WEEK_END, None)
            + ("No", "Post", "018956", None, None, 20.0, "Card", None)
        ],
    )


def test_shopee_chat_metrics(spark, landing):
    row = make_numbered_cells(
        "Visitors",
        "Chat Enquired",
        "Visitors Enquired",
        "Responded Chats",
        "Non-responded Chats",
        "Buyers",
    )
    row |= {
        "Date": "5-9-2024",
        "Enquiry Rate": "5",
        "Response Time": "1:59:30",
        "Chat Response Rate": "5",
        "Orders": 7,
        "Conversion Rate (Enquire to Response)": 0.5,
        "Units": 8,
        "Sales (SGD)": "9.5",
        "Conversion Rate (Respond to Placed)": "12.5%",
    }
    landing.report(
        "Shopee_Chat_Sep2024.xlsx",
        0,
        [row, row | {"Units": None}],
        name="Metric Trends",
        tab=1,
    )
    expected = (
        FIFTH,
        1,
        2,
        3,
        0.05,
        4,
        5,
        "1:59:30",
        0.5,
        5.0,
        6,
        7,
        8,
        9.5,
        0.125,
        119.5,
        "1-2 hours",
    )
    assert_rows(
        values(shopee.shopee_chat_metrics_load(spark, landing.folder)), [expected]
    )


def test_shopee_key_metrics_drop_invalid_dates_without_rejecting_file(spark, landing):
    row = make_numbered_cells(
        "Sales (SGD)",
        "Orders",
        "Sales per Order",
        "Page Views",
        "Visitors",
        "Cancelled Orders",
        "Cancelled Sales",
        "Returned/Refunded Orders",
        "Returned/Refunded Sales",
        "# of buyers",
        "# of new buyers",
        "# of existing buyers",
        "# of potential buyers",
    ) | {
        "Date": "05-09-2024",
        "Conversion Rate (by paid order)": "2.5%",
        "Repeat Purchase Rate": "0.3",
    }
    landing.report(
        "Shopee_Key_Metrics_Sep2024.xlsx",
        3,
        [row, row | {"Orders": "1,000"}, *[row | {"Date": "Total"}] * 11],
    )
    expected = (FIFTH, 1.0, 2, 3.0, 4, 5, 0.025, 6, 7.0, 8, 9.0, 10, 11, 12, 13, 0.3)
    assert_rows(
        values(shopee.shopee_key_metrics_load(spark, landing.folder)), [expected]
    )


def test_shopee_sales_overview(spark, landing):
    funnel_headers = [
        f"{metric} ({stage} Orders)"
        for stage in ("Placed", "Paid")
        for metric in ("Buyers", "Units", "Orders", "Sales")
    ]
    row = make_numbered_cells("Visitors (Visit)", *funnel_headers) | {
        "Date": "2024-09-05",
        "Conversion Rate (Visit to Placed)": "12.5%",
    }
    row |= {"Conversion Rate": "10%", "Conversion Rate (Placed to Paid)": 0.8}
    landing.report(
        "Shopee_Sales_Overview_Sep2024.xlsx", 3, [row, row | {"Visitors (Visit)": "-"}]
    )
    expected = (FIFTH, 1, 2, 3, 4, 5.0, 0.125, 6, 7, 8, 9.0, None, 0.1, 0.8)
    assert_rows(
        values(shopee.shopee_sales_overview_load(spark, landing.folder)), [expected]
    )


def test_shopee_products(spark, landing):
    item = {
        "Item ID": "007",
        "Product": "Tea",
        "Current Item Status": "Normal",
        "Current Variation Status": "-",
        "SKU": "-",
        "Parent SKU": "TEA",
        "Product Page Views": "1,234",
        "Product Bounce Rate": "25%",
        "Sales (Paid Order) (SGD)": "1,000.5",
    }
    variations = [
        item | {"Current Variation Status": status, "SKU": "T1"}
        for status in ("Deleted", "deleted")
    ]
    landing.report(
        "Shopee_Product_Sep2024.xlsx", 0, [item, *variations, item | {"Product": "-"}]
    )
    columns = [
        "item_id",
        "sku",
        "product_page_views",
        "product_bounce_rate",
        "sales_paid_order",
        "likes",
        "date",
    ]
    assert_rows(
        shopee.shopee_product_load(spark, landing.folder).select("row_no", *columns),
        [
            (1, "007", "TEA", 1234, 0.25, 1000.5, None, SEPTEMBER),
            (3, "007", "T1", 1234, 0.25, 1000.5, None, SEPTEMBER),
        ],
    )


def test_lazada_returns(spark, landing):
    row = {
        "Order ID": "o1",
        "Order Date": "01 SEP 2024 10:00",
        "Return Order Date": "9/5/2024",
        "Seller SKU ID": "T1",
        "Item Name": "Tea",
        "Paid Price + Shipping Fee": "12.50",
        "Refund Amount": "10",
        "Return Reason": "-",
        "Status": "Done",
    }
    landing.report(
        "Laz_Mall_Return_Refund_Sep2024.xlsx",
        0,
        [row, row | {"Paid Price + Shipping Fee": "-"}],
    )
    expected = (
        "Laz_Mall_Return_Refund",
        "o1",
        SEPTEMBER,
        FIFTH,
        "T1",
        "Tea",
        "12.50",
        10.0,
        "-",
        "Done",
    )
    assert_rows(values(lazada.lazada_return_load(spark, landing.folder)), [expected])


def test_lazada_key_metrics_skip_two_summary_rows(spark, landing):
    row = make_numbered_cells(
        "Revenue",
        "Visitors",
        "Buyers",
        "Orders",
        "Pageviews",
        "Units Sold",
        "Revenue per Buyer",
        "Visitor Value",
        "Add to Cart Users",
        "Add to Cart Units",
        "Wishlists",
        "Wishlist Users",
        "Average Order Value",
        "Average Basket Size",
        "Cancelled Amount",
        "Return/Refund Amount",
    ) | {"Date": "2024-09-05", "Conversion Rate": "5"}
    landing.report(
        "Laz_Key_Metrics_Sep2024.xls", 5, [row, row, row, row | {"Buyers": "-"}]
    )
    expected = (
        "Laz_Key_Metrics",
        FIFTH,
        1.0,
        2,
        3,
        4,
        5,
        6,
        0.05,
        7.0,
        8.0,
        9,
        10,
        11,
        12,
        13.0,
        14.0,
        15.0,
        16.0,
    )
    assert_rows(
        values(lazada.lazada_key_metrics_load(spark, landing.folder)), [expected]
    )


def test_lazada_products(spark, landing):
    product = {
        "Product Name": "Tea",
        "Product ID": "01",
        "Seller SKU": "-",
        "SKU ID": "-",
        "Revenue per Buyer": "-",
    }
    product |= make_numbered_cells(
        "Add to Cart Users",
        "Add to Cart Units",
        "Wishlist Users",
        "Wishlists",
        "Buyers",
        "Orders",
        "Revenue",
    )
    product |= {"Revenue share": "40%"}
    landing.report("Laz_Product_Sep2024.xls", 5, [product, product | {"Orders": "-"}])
    expected = (
        "Laz_Product",
        "Tea",
        "01",
        "-",
        "-",
        1,
        2,
        3,
        4,
        5,
        6,
        None,
        7.0,
        0.0,
        0.4,
        SEPTEMBER,
    )
    assert_rows(values(lazada.lazada_product_load(spark, landing.folder)), [expected])


def test_account_videos_require_date_range_header(spark, landing):
    video = make_numbered_cells(
        "VV",
        "Likes",
        "Comments",
        "Shares",
        "New followers",
        "V-to-L clicks",
        "Product Impressions",
        "Product Clicks",
        "Buyers",
        "Orders",
        "Unit Sales",
        "Video Revenue (S$)",
        "GPM (S$)",
        "Shoppable video attributed GMV (S$)",
    ) | {
        "Creator name": "Ana",
        "Creator ID": "01",
        "Video ID": "02",
        "Products": "--",
        "Time": "2024/09/05 10:00:00",
    }
    video |= {"CTR": "1%", "V-to-L rate": "--", "Video Finish Rate": 0.3, "CTOR": "4"}
    landing.report(
        "TikTok_Affiliate_Account_Sep2024.xlsx", 2, [video], banner=DATE_RANGE_HEADER
    )
    landing.report(
        "TikTok_Linked_Account_Sep2024.xlsx", 2, [video], banner="Last 7 days"
    )
    expected = (
        "TikTok_Affiliate_Account",
        "Ana",
        "01",
        "02",
        None,
        *range(1, 15),
        0.01,
        None,
        0.3,
        0.04,
        FIFTH,
        WEEK_END,
    )
    assert_rows(
        values(tiktok.tiktok_account_video_load(spark, landing.folder)), [expected]
    )


def test_product_videos(spark, landing):
    product = make_numbered_cells(
        "Units sold",
        "Orders",
        "Video units sold",
        "Video impressions",
        "Page views from video",
        "Video unique product buyers",
    ) | {
        "ID": "01",
        "Product": "Tea",
        "GMV": "S$1,234.50",
        "Video GMV": "about 5",
        "Video click-through rate": "2%",
    }
    landing.report(
        "TikTok_Product_Video_Sep2024.xlsx",
        2,
        [product, product | {"Product": "--"}],
        banner=DATE_RANGE_HEADER,
    )
    expected = ("01", "Tea", 1234.5, 1, 2, None, 3, 4, 5, 6, 0.02, None, WEEK_END)
    assert_rows(
        values(tiktok.tiktok_product_video_load(spark, landing.folder)), [expected]
    )


def test_affiliate_videos_fill_missing_metrics_with_zero(spark, landing):
    video = {
        "Video name": "Unboxing",
        "Creator username": "ana",
        "Affiliate CTR": "3%",
        "GMV": 8,
        "Est. commission": "1.5",
    }
    landing.report(
        "TikTok_Affiliate_Video_Sep2024.xlsx",
        2,
        [video, video | {"GMV": "--"}],
        banner=DATE_RANGE_HEADER,
    )
    expected = (
        "Unboxing",
        "ana",
        0.03,
        0.0,
        0.0,
        0,
        0,
        0,
        0,
        8.0,
        0,
        0,
        0.0,
        1.5,
        0.0,
        0.0,
        None,
        WEEK_END,
    )
    assert_rows(
        values(tiktok.tiktok_affiliate_video_load(spark, landing.folder)), [expected]
    )


def test_dim_product_keeps_first_name_per_sku(spark, landing):
    header = {0: ["SKU", "Product Name"]}
    landing.sheet(
        "Dim_Product_Sep2024_b.xlsx",
        header | {1: ["t", "Late"], 2: ["T", "Other"], 3: ["u", "Too late"]},
    )
    landing.sheet(
        "Dim_Product_Sep2024_a.xlsx",
        header | {7: ["t", "Tea"], 8: ["u"], 9: ["N/A", "Loose"], 10: [None, "More"]},
    )
    assert_rows(
        dimensions.dim_product_load(spark, landing.folder).drop("file_name"),
        [
            (SEPTEMBER, "T", "Other", 2),
            (SEPTEMBER, "t", "Tea", 7),
            (SEPTEMBER, None, "Loose", 9),
        ],
    )


def test_dim_combo_keeps_only_latest_approved_bundles(spark, landing):
    bundle = {
        "barcode_combo": "007",
        "sku_combo": "kit",
        "sku1": "a",
        "sku2": "",
        "sku3": "a",
        "sheet_name": "Sheet chuẩn ",
    }
    landing.export(
        "bundle_rows", "Dim_Combo_Sep2024.xlsx", [bundle | {"sku_combo": "old"}]
    )
    landing.export(
        "bundle_rows",
        "Dim_Combo_Oct2024.xlsx",
        [bundle | {"sheet_name": "Sheet chuẩn"}, bundle],
    )
    expected = (
        "Dim_Combo_Oct2024.xlsx",
        2,
        "007",
        "kit",
        "a",
        None,
        "a",
        "1",
        "1",
        "1",
    )
    assert_rows(dimensions.dim_combo_overwrite(spark, landing.folder), [expected])
