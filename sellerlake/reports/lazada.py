"""Parsers for Lazada reports.

Both storefronts use the same report layouts and load into tables with identical schemas.
Each field list defines the columns of a warehouse table, in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.cells import integer, number, number_text, present, rate
from sellerlake.functions.dates import (
    named_month_minute,
    time_of_day,
    timestamp,
    timestamp_date,
)
from sellerlake.functions.file_names import file_period, file_report, is_report
from sellerlake.functions.labels import average_reply_band
from sellerlake.operators.rows import all_not_null, first_per_group
from sellerlake.reports.fields import (
    REPORT_DAY,
    SNAPSHOT_MONTH,
    DerivedField,
    Field,
    Fields,
    optional,
    parse,
    parse_sheets,
    required,
)
from sellerlake.reports.verdicts import mark_rejected
from sellerlake.sources.sheets import LAYOUTS

ORDER_REPORTS = ("Laz_Order", "Laz_Mall_Order")
RETURN_REPORTS = ("Laz_Return_Refund", "Laz_Mall_Return_Refund")
KEY_METRIC_REPORTS = ("Laz_Key_Metrics", "Laz_Mall_Key_Metrics")
PRODUCT_REPORTS = ("Laz_Product", "Laz_Mall_Product")
CHAT_REPORTS = ("Laz_Chat", "Laz_Mall_Chat")

# Grouping key for aggregating unit rows into order lines.
LINE_KEY = ("file_name", "order_id", "sku")
MISSING_KEY = "missing_key"


def storefront_for_report(report: Column) -> Column:
    """Map a Lazada report name to its storefront."""
    return F.when(report.startswith("Laz_Mall_"), "Lazada Mall").otherwise("Lazada")


def order_report() -> Column:
    """Derive the order report name from the file name. Non-Mall files default to ``Laz_Order``."""
    return F.when(is_report(["Laz_Mall_Order"]), "Laz_Mall_Order").otherwise(
        "Laz_Order"
    )


def _order_fields(parse_time: Callable[[Column], Column]) -> Fields:
    return (
        required("order_id"),
        required("sku"),
        required("delivery_type"),
        required(
            "creation_date", lambda cell: parse_time(cell).cast("date"), "create_time"
        ),
        required(
            "creation_time", lambda cell: time_of_day(parse_time(cell)), "create_time"
        ),
        optional("customer_name"),
        optional("pay_method"),
        required("paid_price", number),
        required("unit_price", number),
        optional("seller_discount_total", number),
        required("shipping_fee", number),
        required("item_name"),
        required("status"),
        optional("bfd_return_initiator"),
        optional("bfd_reason"),
        DerivedField("quantity", lambda: F.col("quantity")),
    )


ORDER_FIELDS = _order_fields(timestamp)

STRICT_ORDER_FIELDS = tuple(
    replace(field, is_required=False) if isinstance(field, Field) else field
    for field in _order_fields(named_month_minute)
)

RETURN_FIELDS = (
    required("order_id"),
    required("order_date", timestamp_date),
    required("return_order_date", timestamp_date),
    required("seller_sku_id"),
    required("item_name"),
    optional("paid_price_shipping_fee", number_text),
    required("refund_amount", number),
    required("return_reason"),
    required("status"),
)

KEY_METRIC_FIELDS = (
    REPORT_DAY,
    required("revenue", number),
    required("visitors", integer),
    required("buyers", integer),
    required("orders", integer),
    required("page_views", integer),
    required("units_sold", integer),
    required("conversion_rate", rate),
    required("revenue_per_buyer", number),
    required("visitor_value", number),
    required("add_to_cart_users", integer),
    required("add_to_cart_units", integer),
    required("wishlists", integer),
    required("wishlist_users", integer),
    required("average_order_value", number),
    required("average_basket_size", number),
    required("cancelled_amount", number),
    required("return_refund_amount", number),
)

PRODUCT_FIELDS = (
    required("product_name"),
    required("product_id"),
    required("seller_sku"),
    required("sku_id"),
    optional("add_to_cart_users", integer),
    optional("add_to_cart_units", integer),
    optional("wishlist_users", integer),
    optional("wishlists", integer),
    optional("buyers", integer),
    optional("orders", integer),
    optional("units_sold", integer),
    optional("revenue", number),
    optional("revenue_per_buyer", number, dash=0),
    optional("revenue_share", rate, dash=0),
    SNAPSHOT_MONTH,
)

# Days without chats are exported as dashes. No chat went unanswered, so response rates map to 1.
CHAT_FIELDS = (
    REPORT_DAY,
    optional("visitors", integer),
    optional("response_rate_holiday_mode", rate, dash=1),
    optional("enquiry_rate", rate, dash=0),
    optional("received_conversations", integer, dash=0),
    optional("responded_conversations", integer, dash=0),
    optional("average_response_time", number, dash=0),
    optional("customers_enquired", integer, dash=0),
    optional("response_rate", rate, dash=1),
    optional("responded_customers", integer, dash=0),
    optional("guided_buyers", integer, dash=0),
    optional("guided_revenue", number, dash=0),
    optional("conversion_rate", rate, dash=0),
    optional("guided_orders", integer, dash=0),
    optional("non_responded_customers", integer, dash=0),
    optional("estimated_lost_revenue", number, dash=0),
    DerivedField(
        "time_reply", lambda: average_reply_band(F.col("average_response_time"))
    ),
    DerivedField("source", lambda: storefront_for_report(F.col("report"))),
)


def with_unit_keys(
    units: DataFrame, parse_time: Callable[[Column], Column] = timestamp
) -> DataFrame:
    """Add ``order_id``, ``sku`` and ``created_at`` to unit rows, each null if missing or malformed."""
    return units.withColumns(
        {
            "order_id": present("order_number"),
            "sku": present("seller_sku"),
            "created_at": parse_time(F.col("create_time")),
        }
    ).drop("order_number", "seller_sku")


def unit_sort_order() -> list[Column | str]:
    """Return the sort keys for units: parsed creation time (nulls last), then source row number."""
    return [F.col("created_at").isNull(), "created_at", "row_no"]


def aggregate_order_lines(
    units: DataFrame, order_by: Sequence[Column | str], fields: Fields
) -> DataFrame:
    """Aggregate units into validated order lines, with the first unit's values and a unit count.

    Prices are per unit and are not summed. Units missing an order number or SKU are kept as
    separate rows and marked as rejected.
    """
    is_missing_key = ~all_not_null(LINE_KEY)
    lines_df = first_per_group(
        units.drop("exported_at").withColumn(
            "loose", F.when(is_missing_key, F.col("row_no"))
        ),
        [*LINE_KEY, "loose"],
        order_by,
        F.count("*").alias("quantity"),
    ).withColumns({"report": order_report(), "period": file_period()})
    return mark_rejected(parse(lines_df, fields), is_missing_key, MISSING_KEY)


def orders(units: DataFrame) -> DataFrame:
    """Build order lines from an export that has one row per unit sold."""
    return aggregate_order_lines(with_unit_keys(units), unit_sort_order(), ORDER_FIELDS)


def strict_orders(units: DataFrame) -> DataFrame:
    """Build order lines, rejecting a line if any unit (not just the first) has a malformed timestamp."""
    is_time_valid_or_missing = (
        F.col("created_at").isNotNull() | present("create_time").isNull()
    )
    keyed_df = with_unit_keys(units, named_month_minute)
    return aggregate_order_lines(
        keyed_df, [is_time_valid_or_missing, *unit_sort_order()], STRICT_ORDER_FIELDS
    )


def returns(sheet_rows: DataFrame) -> DataFrame:
    """Parse returned units, truncating timestamps to dates."""
    return parse_sheets(sheet_rows, RETURN_REPORTS, RETURN_FIELDS)


def key_metrics(sheet_rows: DataFrame) -> DataFrame:
    """Parse daily shop metrics."""
    return parse_sheets(sheet_rows, KEY_METRIC_REPORTS, KEY_METRIC_FIELDS)


def products(sheet_rows: DataFrame) -> DataFrame:
    """Parse monthly product and SKU metrics. Product-level rows have ``-`` as their SKU."""
    return parse_sheets(sheet_rows, PRODUCT_REPORTS, PRODUCT_FIELDS)


def chats(sheet_rows: DataFrame) -> DataFrame:
    """Parse daily chat metrics for each storefront that has an export."""
    return parse_sheets(sheet_rows, CHAT_REPORTS, CHAT_FIELDS)


def find_chat_export_gaps(sheet_rows: DataFrame) -> DataFrame:
    """Find chat exports with no header row, and periods where a storefront has no valid export."""
    layout = LAYOUTS[CHAT_REPORTS[0]]
    files_df = (
        sheet_rows.filter(is_report(CHAT_REPORTS))
        .groupBy("file_name")
        .agg(F.bool_or(layout.on_sheet() & layout.is_header()).alias("has_header"))
        .withColumns({"report": file_report(), "period": file_period()})
    )
    failed_df = files_df.filter(~F.col("has_header")).select(
        "period", "report", "file_name", F.lit("failed_export").alias("gap")
    )
    valid_reports = F.collect_set(F.when(F.col("has_header"), F.col("report")))
    missing_df = (
        files_df.groupBy("period")
        .agg(F.array_except(F.lit(list(CHAT_REPORTS)), valid_reports).alias("absent"))
        .select(
            "period", F.explode("absent").alias("report"), F.lit("absent").alias("gap")
        )
    )
    return failed_df.unionByName(missing_df, allowMissingColumns=True)
