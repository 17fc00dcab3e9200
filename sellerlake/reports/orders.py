"""Normalize marketplace order exports to a common schema for cross-channel analysis.

An *order row* has a valid, non-null order ID, SKU, creation time, unit count and amount.
A *sold row* is an order row that is not cancelled. Both include duplicates and re-exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.cells import integer, number, present, sgd_amount
from sellerlake.functions.dates import day_first_second, timestamp
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import (
    EXPORT_ORDER,
    all_not_null,
    last_per_group,
    union_by_name,
    filter_without_pushdown,
)
from sellerlake.reports import lazada
from sellerlake.sources.landing import Landing

REQUIRED_COLUMNS = ("order_id", "sku", "created_at", "units", "amount")
COLUMNS = (
    *EXPORT_ORDER,
    "account_id",
    "channel",
    "buyer",
    "cancelled",
    *REQUIRED_COLUMNS,
)

# Raw source columns used to derive the common schema.
SHOPEE_CELLS = (
    "order_id",
    "sku",
    "username",
    "order_creation_date",
    "quantity",
    "product_subtotal",
    "order_status",
)
TIKTOK_CELLS = (
    "order_id",
    "seller_sku",
    "buyer_username",
    "created_time",
    "quantity",
    "sku_subtotal_after_discount",
    "order_status",
)


def shopee_rows(order_lines: DataFrame) -> DataFrame:
    """Add the common columns to Shopee order lines. Missing or malformed values become null."""
    return order_lines.withColumns(
        {
            "channel": F.lit("Shopee"),
            "order_id": present("order_id"),
            "sku": present("sku"),
            "buyer": present("username"),
            "created_at": timestamp(F.col("order_creation_date")),
            "units": integer(F.col("quantity")),
            "amount": number(F.col("product_subtotal")),
            "cancelled": F.col("order_status").eqNullSafe("Cancelled"),
        }
    )


def lazada_rows(units: DataFrame) -> DataFrame:
    """Add the common columns to Lazada unit rows. Missing or malformed values become null."""
    return lazada.with_unit_keys(units).withColumns(
        {
            "channel": lazada.storefront_for_report(lazada.order_report()),
            "buyer": present("customer_name"),
            "units": F.lit(1).cast("long"),
            "amount": number(F.col("paid_price")),
            "cancelled": F.col("status").eqNullSafe("canceled"),
        }
    )


def tiktok_rows(order_lines: DataFrame) -> DataFrame:
    """Add the common columns to TikTok order lines. Missing or malformed values become null."""
    return order_lines.withColumns(
        {
            "channel": F.lit("TikTok"),
            "order_id": present("order_id"),
            "sku": present("seller_sku"),
            "buyer": present("buyer_username"),
            "created_at": day_first_second(F.col("created_time")),
            "units": integer(F.col("quantity")),
            "amount": sgd_amount(F.col("sku_subtotal_after_discount")),
            "cancelled": F.col("order_status").eqNullSafe("Canceled"),
        }
    )


SOURCES = {
    "shopee_order_lines": shopee_rows,
    "lazada_order_units": lazada_rows,
    "tiktok_order_lines": tiktok_rows,
}


def is_order_row() -> Column:
    """Return whether all required columns of a normalized row are non-null."""
    return all_not_null(REQUIRED_COLUMNS)


def filter_order_rows(df: DataFrame) -> DataFrame:
    """Drop normalized rows that have a null in any required column."""
    return filter_without_pushdown(df, is_order_row())


def read_shopee_order_rows(landing: Landing) -> DataFrame:
    """Read Shopee order rows, retaining the other raw columns."""
    return filter_order_rows(shopee_rows(landing.table("shopee_order_lines")))


def read_order_rows(landing: Landing) -> DataFrame:
    """Union the order rows of all four channels, with the landing table name as ``source``."""
    return union_by_name(
        filter_order_rows(normalize(landing.table(table_name))).select(
            *COLUMNS, F.lit(table_name).alias("source")
        )
        for table_name, normalize in SOURCES.items()
    )


def read_sold_rows(landing: Landing) -> DataFrame:
    """Read the non-cancelled order rows of all four channels."""
    return read_order_rows(landing).filter(~F.col("cancelled"))


def aggregate_sales(landing: Landing, *keys: Column | str) -> DataFrame:
    """Sum ``units`` and ``amount`` over non-cancelled order rows, grouped by ``keys``."""
    return (
        read_sold_rows(landing)
        .groupBy(*keys)
        .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    )


def latest_per_order(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by ``order_id``, keeping ``columns`` from the most recently exported row."""
    projected_df = df.select("order_id", *EXPORT_ORDER, *columns)
    return last_per_group(projected_df, ["order_id"], EXPORT_ORDER).drop(*EXPORT_ORDER)


def filter_latest_export(df: DataFrame, order_key: Sequence[str]) -> DataFrame:
    """Keep only the rows from each order's latest export file, which supersedes earlier exports.

    Few orders are exported more than once, so the join lookup is limited to those orders.
    """
    latest_files_df = df.groupBy(*order_key).agg(
        latest_export_file().alias("current_file"),
        (F.min("file_name") != F.max("file_name")).alias("is_repeated"),
    )
    reexport_lookup = Lookup(
        latest_files_df.filter("is_repeated").drop("is_repeated"), order_key
    )
    is_current = F.col("current_file").isNull() | (
        F.col("current_file") == F.col("file_name")
    )
    return reexport_lookup.join(df, "left").filter(is_current).drop("current_file")


def latest_export_file() -> Column:
    """Return an aggregate expression for the name of a group's most recently exported file."""
    return F.max(F.struct("exported_at", "file_name"))["file_name"]
