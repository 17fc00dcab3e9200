"""Load jobs for Shopee reports. Each accepts ``LoadOptions`` and returns the contents of its target table."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.plans.loader import LoadSpec, LoadOptions, run_load
from sellerlake.reports import chats, shopee
from sellerlake.sources.landing import Landing


def _with_order_lines(labelled_chats: DataFrame, landing: Landing) -> DataFrame:
    return chats.with_order_lines(labelled_chats, landing.table("shopee_order_lines"))


ORDERS = LoadSpec(["Shopee_Order"], "shopee_order_lines", shopee.orders)
TIMED_ORDERS = LoadSpec(
    ["Shopee_Order_Timed"], "shopee_order_lines", shopee.timed_orders
)
RETURNS = LoadSpec(["Shopee_Return_Refund"], "sheet_rows", shopee.returns)
CHAT_METRICS = LoadSpec(["Shopee_Chat"], "sheet_rows", shopee.chat_metrics)
KEY_METRICS = LoadSpec(["Shopee_Key_Metrics"], "sheet_rows", shopee.key_metrics)
SALES_OVERVIEW = LoadSpec(
    ["Shopee_Sales_Overview"], "sheet_rows", shopee.sales_overview
)
TRAFFIC = LoadSpec(["Shopee_Traffic"], "sheet_rows", shopee.traffic)
PRODUCTS = LoadSpec(["Shopee_Product"], "sheet_rows", shopee.products)
CHAT_DETAILS = LoadSpec(
    ["Shopee_Details_Chat"],
    "chat_replies",
    chats.labelled_chats,
    max_bad_rows=None,
    extend=_with_order_lines,
    warning=("reply_minutes", None, "added %d rows without a readable response time"),
)


def shopee_order_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load order exports into ``Shopee_Order``, excluding personal delivery details.

    One row per order line, including duplicates. The creation time is truncated to a date, and a missing
    returned quantity defaults to 0.
    """
    return run_load(ORDERS, spark, landing_dir, warehouse_dir, **selection)


def shopee_order_timed_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load order exports into ``Shopee_Order_Timed``, which keeps each order's time of day.

    In this newer schema a date without a time fails to parse, and a missing returned quantity stays
    null.
    """
    return run_load(TIMED_ORDERS, spark, landing_dir, warehouse_dir, **selection)


def shopee_return_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load returns into ``Shopee_Return_Refund``, splitting three timestamps into date and time."""
    return run_load(RETURNS, spark, landing_dir, warehouse_dir, **selection)


def shopee_chat_metrics_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load daily chat metrics into ``Shopee_Chat``, with response time in minutes and a response-time bucket."""
    return run_load(CHAT_METRICS, spark, landing_dir, warehouse_dir, **selection)


def shopee_key_metrics_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load daily sales, order, cancellation and buyer metrics into ``Shopee_Key_Metrics``."""
    return run_load(KEY_METRICS, spark, landing_dir, warehouse_dir, **selection)


def shopee_sales_overview_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load the daily funnel from visits to paid orders into ``Shopee_Sales_Overview``."""
    return run_load(SALES_OVERVIEW, spark, landing_dir, warehouse_dir, **selection)


def shopee_traffic_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load daily traffic into ``Shopee_Traffic``. Time spent is returned as a number of minutes."""
    return with_minutes_spent(
        run_load(TRAFFIC, spark, landing_dir, warehouse_dir, **selection)
    )


def with_minutes_spent(traffic_df: DataFrame) -> DataFrame:
    """Cast ``avg_time_spent``, which the table schema declares as a string, to a double."""
    return traffic_df.withColumn(
        "avg_time_spent", F.col("avg_time_spent").try_cast("double")
    )


def shopee_product_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load monthly item and variation metrics into ``Shopee_Product``, excluding deleted items and variations."""
    return run_load(
        PRODUCTS,
        spark,
        landing_dir,
        warehouse_dir,
        ["file_name", "row_no"],
        **selection,
    )


def shopee_chat_detail_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load answered chats, labelled and left-joined to their senders' order lines for the same month.

    ``Shopee_Details_Chat`` lets the service team see whether quick replies lead to orders. A chat
    appears once per matching order line, or once if there is no match.
    """
    return run_load(
        CHAT_DETAILS, spark, landing_dir, warehouse_dir, ["period"], **selection
    )
