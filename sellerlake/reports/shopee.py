"""Parsers for Shopee's order, return, product and daily shop reports.

Each field list defines the columns of a warehouse table, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.cells import integer, marked_rate, number, present, rate
from sellerlake.functions.dates import (
    clock_piece,
    date_piece,
    duration_minutes,
    iso_minute,
    time_of_day,
    time_piece,
)
from sellerlake.functions.labels import average_reply_band
from sellerlake.reports.fields import (
    REPORT_DAY,
    SNAPSHOT_MONTH,
    DerivedField,
    Field,
    Fields,
    get_source_columns,
    optional,
    parse,
    parse_export,
    parse_sheets,
    required,
)
from sellerlake.reports.verdicts import mark_rejected
from sellerlake.sources.sheets import get_layouts, extract_named_cells


def _order_fields(creation_fields: Fields, returned_quantity: Field) -> Fields:
    """Build the order line fields. The two schemas differ only in the fields passed in."""
    return (
        required("order_id"),
        required("order_status"),
        optional("cancel_reason"),
        optional("return_refund_status"),
        required("shipping_option"),
        *creation_fields,
        required("product_name"),
        required("sku"),
        optional("variation_name"),
        required("original_price", number),
        required("deal_price", number),
        required("quantity", integer),
        returned_quantity,
        required("product_subtotal", number),
        required("seller_rebate", number),
        required("seller_discount", number),
        required("shopee_rebate", number),
        required("sku_total_weight", number),
        required("no_of_product_in_order", integer),
        required("order_total_weight", number),
        optional("voucher_code"),
        required("seller_voucher", number),
        required("seller_absorbed_coin_cashback", number),
        required("shopee_voucher", number),
        required("bundle_deal_indicator"),
        required("shopee_bundle_discount", number),
        required("seller_bundle_discount", number),
        required("shopee_coins_offset", number),
        required("credit_card_discount_total", number),
        required("total_amount", number),
        required("buyer_paid_shipping_fee", number),
        required("shipping_rebate_estimate", number),
        required("reverse_shipping_fee", number),
        required("transaction_fee", number),
        required("commission_fee", number),
        required("service_fee", number),
        required("grand_total", number),
        required("estimated_shipping_fee", number),
        optional("username"),
    )


ORDER_FIELDS = _order_fields(
    [required("created_date", date_piece, "order_creation_date")],
    required("returned_quantity", integer, default=0),
)

TIMED_ORDER_FIELDS = _order_fields(
    [
        required(
            "creation_date",
            lambda cell: iso_minute(cell).cast("date"),
            "order_creation_date",
        ),
        required(
            "creation_time",
            lambda cell: time_of_day(iso_minute(cell)),
            "order_creation_date",
        ),
    ],
    optional("returned_quantity", integer),
)

RETURN_FIELDS = (
    required("return_id"),
    required("order_id"),
    required("order_creation_date", date_piece),
    required("order_creation_time", clock_piece, "order_creation_date"),
    required("product_name"),
    optional("parent_sku"),
    optional("variation_name"),
    optional("sku"),
    required("unit_price", number),
    required("return_creation_date", date_piece, "return_creation_time"),
    required("return_creation_time", clock_piece),
    required("return_refund_status"),
    required("return_type"),
    required("return_quantity", integer),
    required("return_refund_solution"),
    required("return_reason"),
    optional("buyer_return_remarks"),
    required("refund_total_amount", number),
    optional("refund_completed_date", date_piece, "refund_completed_time"),
    optional("refund_completed_time", time_piece, lenient=True),
    required("return_to_shopee_warehouse"),
    optional("return_shipping_option"),
    required("zip_code"),
    # This column is in the table schema, but Shopee does not export it.
    DerivedField("compensation_status", lambda: F.lit(None).cast("string")),
    optional("compensation_amount", number),
    required("order_total_amount", number),
    optional("payment_method"),
    optional("buyer_remark_for_order"),
)

CHAT_METRIC_FIELDS = (
    REPORT_DAY,
    required("visitors", integer),
    required("chat_enquired", integer),
    required("visitors_enquired", integer),
    required("enquiry_rate", rate),
    required("responded_chats", integer),
    required("non_responded_chats", integer),
    required("response_time"),
    required("conversion_rate_enquire_to_response", rate),
    required("chat_response_rate", marked_rate),
    required("buyers", integer),
    required("orders", integer),
    required("units", integer),
    required("sales", number),
    required("conversion_rate_respond_to_placed", rate),
    required("reply_minutes", duration_minutes, "response_time"),
    DerivedField("time_reply", lambda: average_reply_band(F.col("reply_minutes"))),
)

KEY_METRIC_FIELDS = (
    REPORT_DAY,
    required("sales", number),
    required("orders", integer),
    required("sales_per_order", number),
    required("page_views", integer),
    required("visitors", integer),
    required(
        "conversion_rate_paid_order", marked_rate, "Conversion Rate (by paid order)"
    ),
    required("cancelled_orders", integer),
    required("cancelled_sales", number),
    required("returned_refunded_orders", integer),
    required("returned_refunded_sales", number),
    required("num_of_buyers", integer, "# of buyers"),
    required("num_of_new_buyers", integer, "# of new buyers"),
    required("num_of_existing_buyers", integer, "# of existing buyers"),
    required("num_of_potential_buyers", integer, "# of potential buyers"),
    required("repeat_purchase_rate", marked_rate),
)

SALES_OVERVIEW_FIELDS = (
    REPORT_DAY,
    optional("visitors_visit", integer),
    optional("buyers_placed_orders", integer),
    optional("units_placed_orders", integer),
    optional("orders_placed_orders", integer),
    optional("sales_placed_orders", number),
    optional(
        "conversion_rate_visitor_placed_order",
        rate,
        "Conversion Rate (Visit to Placed)",
    ),
    optional("buyers_paid_orders", integer),
    optional("units_paid_orders", integer),
    optional("orders_paid_orders", integer),
    optional("sales_paid_orders", number),
    optional("sales_per_buyer_paid_orders", number),
    optional("conversion_rate", rate),
    optional("conversion_rate_placed_to_paid", rate),
)

TRAFFIC_FIELDS = (
    REPORT_DAY,
    optional("page_views", integer),
    optional("avg_page_views", number),
    # Duration in minutes, cast to string to match the table schema.
    optional("avg_time_spent", lambda cell: duration_minutes(cell).cast("string")),
    optional("bounce_rate", rate),
    optional("visitors", integer),
    optional("new_visitors", integer),
    optional("existing_visitors", integer),
    optional("new_followers", integer),
)

PRODUCT_FIELDS = (
    required("item_id"),
    required("product"),
    required("current_item_status"),
    optional("variation_id"),
    optional("variation_name"),
    optional("current_variation_status"),
    optional("sku"),
    optional("product_visitors_visit", integer, grouped=True),
    optional("product_page_views", integer, grouped=True),
    optional("product_bounce_visitors", integer, grouped=True),
    optional("product_bounce_rate", rate, grouped=True),
    optional("search_clicks", integer, grouped=True),
    optional("likes", integer, grouped=True),
    optional("product_visitors_add_to_cart", integer, grouped=True),
    optional("units_add_to_cart", integer, grouped=True),
    optional("conversion_rate_add_to_cart", rate, grouped=True),
    optional("buyers_placed_order", integer, grouped=True),
    optional("units_placed_order", integer, grouped=True),
    optional("sales_placed_order", number, grouped=True),
    optional("conversion_rate_placed_order", rate, grouped=True),
    optional("buyers_paid_order", integer, grouped=True),
    optional("units_paid_order", integer, grouped=True),
    optional("sales_paid_order", number, grouped=True),
    optional("conversion_rate_paid_order", rate, grouped=True),
    optional("repeat_order_rate_paid_order", rate, grouped=True),
    optional("average_days_to_repeat_order_paid_order", number, grouped=True),
    SNAPSHOT_MONTH,
)


def orders(order_lines: DataFrame) -> DataFrame:
    """Parse order lines, keeping only the date part of the creation timestamp."""
    return parse_export(order_lines, ORDER_FIELDS)


def timed_orders(order_lines: DataFrame) -> DataFrame:
    """Parse order lines into the newer schema, which includes the time of day."""
    return parse_export(order_lines, TIMED_ORDER_FIELDS)


def returns(sheet_rows: DataFrame) -> DataFrame:
    """Parse return lines, excluding the buyer's name, address and phone number."""
    return parse_sheets(sheet_rows, ["Shopee_Return_Refund"], RETURN_FIELDS)


def chat_metrics(sheet_rows: DataFrame) -> DataFrame:
    """Parse daily chat metrics, adding the response time in minutes and its band."""
    return parse_sheets(sheet_rows, ["Shopee_Chat"], CHAT_METRIC_FIELDS)


def key_metrics(sheet_rows: DataFrame) -> DataFrame:
    """Parse daily sales, order, cancellation and buyer metrics."""
    return parse_sheets(sheet_rows, ["Shopee_Key_Metrics"], KEY_METRIC_FIELDS)


def sales_overview(sheet_rows: DataFrame) -> DataFrame:
    """Parse the daily conversion funnel from visits to placed and paid orders."""
    return parse_sheets(sheet_rows, ["Shopee_Sales_Overview"], SALES_OVERVIEW_FIELDS)


def traffic(sheet_rows: DataFrame) -> DataFrame:
    """Parse daily traffic metrics for all devices combined."""
    return parse_sheets(sheet_rows, ["Shopee_Traffic"], TRAFFIC_FIELDS)


def products(sheet_rows: DataFrame) -> DataFrame:
    """Parse monthly item and variation metrics. A missing SKU falls back to the parent SKU."""
    headers = [*get_source_columns(PRODUCT_FIELDS), "parent_sku"]
    raw_df = extract_named_cells(sheet_rows, get_layouts("Shopee_Product"), headers)
    raw_df = raw_df.withColumn("sku", F.coalesce(present("sku"), "parent_sku"))
    is_deleted = F.col("current_variation_status") == "Deleted"
    return mark_rejected(parse(raw_df, PRODUCT_FIELDS), is_deleted, "deleted_variation")
