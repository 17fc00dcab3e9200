"""Parsers for TikTok's order, return, daily shop and weekly video reports.

Each field list defines the columns of a warehouse table, in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.cells import (
    dollar_amount,
    grouped_dollar_amount,
    integer,
    number,
    percent_ratio,
    rate,
    sgd_amount,
)
from sellerlake.functions.dates import (
    banner_end_date,
    day_first_second,
    time_of_day,
    timestamp_date,
)
from sellerlake.operators.rows import all_not_null
from sellerlake.reports.fields import (
    REPORT_DAY,
    get_source_columns,
    optional,
    parse,
    parse_export,
    parse_sheets,
    required,
)
from sellerlake.reports.verdicts import BAD_ROW, mark_rejected
from sellerlake.sources.csv_text import extract_named_fields

ACCOUNT_VIDEO_REPORTS = ("TikTok_Linked_Account", "TikTok_Affiliate_Account")


def _parse_date(cell: Column) -> Column:
    return day_first_second(cell).cast("date")


def _parse_time(cell: Column) -> Column:
    return time_of_day(day_first_second(cell))


ORDER_FIELDS = (
    required("order_id"),
    required("order_status"),
    required("sku", source="seller_sku"),
    required("product_name"),
    optional("variation"),
    required("quantity", integer),
    required("sku_quantity_of_return", integer),
    required("sku_unit_original_price", sgd_amount),
    required("sku_subtotal_before_discount", sgd_amount),
    required("sku_platform_discount", sgd_amount),
    required("sku_seller_discount", sgd_amount),
    required("sku_subtotal_after_discount", sgd_amount),
    required("shipping_fee_after_discount", sgd_amount),
    required("original_shipping_fee", sgd_amount),
    required("shipping_fee_seller_discount", sgd_amount),
    required("shipping_fee_platform_discount", sgd_amount),
    required("taxes", sgd_amount),
    required("order_amount", sgd_amount),
    optional("order_refund_amount", sgd_amount),
    optional("cancel_by"),
    optional("cancel_reason"),
    optional("buyer_username"),
    optional("payment_method"),
    required("created_date", _parse_date, "created_time"),
    required("created_time", _parse_time),
)

RETURN_FIELDS = (
    required("return_order_id"),
    required("order_id"),
    required("order_amount", dollar_amount),
    optional("order_status"),
    optional("order_substatus"),
    optional("payment_method"),
    required("sku_id"),
    required("seller_sku"),
    required("product_name"),
    required("sku_name"),
    required("buyer_username"),
    optional("return_type"),
    optional("return_reason"),
    required("return_unit_price", dollar_amount),
    required("return_quantity", integer),
    optional("return_status"),
    optional("return_sub_status"),
    optional("refund_date", _parse_date, "refund_time"),
    optional("refund_time", _parse_time),
    required("day_requested", _parse_date, "time_requested"),
    required("time_requested", _parse_time),
)

KEY_MEASURES = (
    optional("gmv", number),
    optional("refunds", number),
    optional("gross_revenue", number, "Gross Revenue (with platform product subsidy)"),
    optional("items_sold", integer),
    optional("buyers", integer),
    optional("page_views", integer),
    optional("visitors", integer),
    optional("sku_orders", integer),
    optional("orders", integer),
)

# Weekly snapshots use the week-ending date from the report banner.
_WEEK_END = required("recorded_date", banner_end_date, "banner")

ACCOUNT_VIDEO_FIELDS = (
    required("creator_name"),
    required("creator_id"),
    required("video_id"),
    optional("products"),
    optional("views", integer, "VV"),
    optional("likes", integer),
    optional("comments", integer),
    optional("shares", integer),
    optional("new_followers", integer),
    optional("vtol_clicks", integer),
    optional("product_impressions", integer),
    optional("product_clicks", integer),
    optional("buyers", integer),
    optional("orders", integer),
    optional("unit_sales", integer),
    optional("video_revenue", number),
    optional("gpm", number),
    optional("gmv", number, "Shoppable video attributed GMV"),
    optional("ctr", rate),
    optional("vtol_rate", rate),
    optional("video_finish_rate", rate),
    optional("ctor", rate),
    optional("created_date", timestamp_date, "Time"),
    _WEEK_END,
)

PRODUCT_VIDEO_FIELDS = (
    required("id"),
    required("product"),
    optional("gmv", grouped_dollar_amount, lenient=True),
    optional("units_sold", integer),
    optional("orders", integer),
    optional("video_gmv", grouped_dollar_amount, lenient=True),
    optional("video_units_sold", integer),
    optional("video_impressions", integer),
    optional("page_views_from_video", integer),
    optional("video_unique_product_buyers", integer),
    optional("video_clickthrough_rate", rate),
    optional("video_conversion_rate", rate),
    _WEEK_END,
)

AFFILIATE_VIDEO_FIELDS = (
    required("video_name"),
    required("creator_username"),
    optional("affiliate_ctr", rate, default=0),
    optional("shoppable_video_gpm", number, default=0),
    optional("affiliate_shoppable_video_gmv", number, default=0),
    optional("affiliate_items_sold", integer, default=0),
    optional("shoppable_video_impressions", integer, default=0),
    optional("shoppable_video_likes", integer, default=0),
    optional("shoppable_video_comments", integer, default=0),
    optional("gmv", number, default=0),
    optional("affiliate_orders", integer, default=0),
    optional("affiliate_items_refunded", integer, default=0),
    optional("affiliate_refunded_gmv", number, default=0),
    optional("est_commission", number, default=0),
    optional("shoppable_video_avg_order_value", number, default=0),
    optional("avg_affiliate_customers", number, default=0),
    optional("created_date", timestamp_date, "Video post date"),
    _WEEK_END,
)


def orders(order_lines: DataFrame) -> DataFrame:
    """Parse order lines for all accounts, converting currency strings to numeric amounts."""
    return _reject_overlong_records(
        parse_export(order_lines, ORDER_FIELDS, keep=["overlong"])
    )


def returns(csv_files: DataFrame) -> DataFrame:
    """Parse return lines from the full text of CSV files."""
    raw_df = extract_named_fields(csv_files, get_source_columns(RETURN_FIELDS))
    return _reject_overlong_records(parse(raw_df, RETURN_FIELDS, keep=["overlong"]))


def _reject_overlong_records(validated_df: DataFrame) -> DataFrame:
    """Reject records with more fields than the header, since their columns may be misaligned."""
    return mark_rejected(
        validated_df, F.col("overlong"), BAD_ROW, "more fields than headers"
    ).drop("overlong")


def key_metric_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse daily metrics for each account."""
    return parse_sheets(sheet_rows, ["TikTok_Key_Metrics"], (REPORT_DAY, *KEY_MEASURES))


def key_metrics(sheet_rows: DataFrame) -> DataFrame:
    """Sum daily metrics across accounts and recompute the conversion percentage from the totals.

    The exported rates are ignored because rates cannot be averaged across accounts.
    """
    validated_df = key_metric_rows(sheet_rows)
    is_valid = F.col("reject_reason").isNull()
    measure_cols = [measure.name for measure in KEY_MEASURES]
    # Rejected rows are also grouped by their lineage columns so that each stays a separate row.
    lineage_keys = [
        F.when(~is_valid, F.col(name)).alias(name)
        for name in ("file_name", "row_no", "account_id")
    ]
    daily_df = (
        validated_df.groupBy(
            *lineage_keys, "period", "date", "reject_reason", "reject_detail"
        )
        .agg(*(F.try_sum(F.zeroifnull(name)).alias(name) for name in measure_cols))
        .withColumn(
            "conversion_rate", percent_ratio(F.col("orders"), F.col("visitors"))
        )
    )
    date_str = F.col("date").cast("string")
    daily_df = mark_rejected(
        daily_df, is_valid & ~all_not_null(measure_cols), "sum_too_large", date_str
    )
    return mark_rejected(
        daily_df, is_valid & (F.col("visitors") == 0), "no_visitors", date_str
    )


def account_videos(sheet_rows: DataFrame) -> DataFrame:
    """Parse weekly per-video metrics for linked and affiliate accounts."""
    return parse_sheets(sheet_rows, ACCOUNT_VIDEO_REPORTS, ACCOUNT_VIDEO_FIELDS)


def product_videos(sheet_rows: DataFrame) -> DataFrame:
    """Parse weekly video sales per product."""
    return parse_sheets(sheet_rows, ["TikTok_Product_Video"], PRODUCT_VIDEO_FIELDS)


def affiliate_videos(sheet_rows: DataFrame) -> DataFrame:
    """Parse weekly sales and commission per affiliate video. Missing metrics default to zero."""
    return parse_sheets(sheet_rows, ["TikTok_Affiliate_Video"], AFFILIATE_VIDEO_FIELDS)
