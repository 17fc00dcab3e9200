"""Reconciliation checks between data sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.cells import integer, number, present, total
from sellerlake.functions.dates import day
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import (
    EXPORT_ORDER,
    all_not_null,
    last_per_group,
    union_by_name,
    filter_without_pushdown,
)
from sellerlake.reports.orders import (
    filter_latest_export,
    latest_export_file,
    read_order_rows,
    read_shopee_order_rows,
)
from sellerlake.sources.landing import Landing
from sellerlake.sources.sheets import get_layouts, extract_named_cells
from sellerlake.storage import checkpoint

# The fulfilment provider's code for each channel.
CHANNEL_CODES = {
    "Shopee": "SHOPEE",
    "Lazada": "LAZADA",
    "Lazada Mall": "LAZADA",
    "TikTok": "TIKTOK",
}
HALF_A_CENT = 0.005


def fulfilment_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile shipped and ordered units for every order in the fulfilment provider's data.

    Returns one row per order and SKU in either source, with a ``status`` of ``matched``, ``over_shipped``,
    ``under_shipped`` or ``unknown_order``. Uses each order's latest export and excludes cancelled
    units.
    """
    landing = Landing(spark, landing_dir)
    order_keys = ["channel_code", "order_id"]
    shipments = landing.table("outbound_lines").select(
        F.col("sales_channel_code").alias("channel_code"),
        present("partner_or_code").alias("order_id"),
        present("sku").alias("sku"),
        integer(F.col("order_qty")).alias("shipped"),
    )
    shipments = shipments.filter(
        F.col("channel_code").isin(*CHANNEL_CODES.values())
    ).dropna()
    order_rows = (
        read_order_rows(landing)
        .replace(CHANNEL_CODES, subset="channel")
        .withColumnRenamed("channel", "channel_code")
        .withColumn("ordered", F.when(~F.col("cancelled"), F.col("units")))
    )
    # After the union, shipment rows have a null file_name.
    lines = checkpoint(
        union_by_name([shipments, order_rows])
        .groupBy(*order_keys, "sku", "file_name")
        .agg(
            total("shipped").alias("shipped"),
            total("ordered").alias("ordered"),
            F.max("exported_at").alias("exported_at"),
        )
    )
    is_shipment = F.col("file_name").isNull()
    order_summaries = lines.groupBy(*order_keys).agg(
        latest_export_file().alias("current_file"),
        F.bool_or(is_shipment).alias("is_shipped"),
    )
    unit_diff = F.col("shipped_units") - F.col("ordered_units")
    status = (
        F.when(F.col("current_file").isNull(), "unknown_order")
        .when(unit_diff == 0, "matched")
        .when(unit_diff > 0, "over_shipped")
        .otherwise("under_shipped")
    )
    return (
        Lookup(order_summaries.filter("is_shipped").drop("is_shipped"), order_keys)
        .join(lines)
        .filter(is_shipment | (F.col("file_name") == F.col("current_file")))
        .groupBy(*order_keys, "sku", "current_file")
        .agg(
            F.sum("shipped").alias("shipped_units"),
            F.sum("ordered").alias("ordered_units"),
        )
        .withColumn("status", status)
        .drop("current_file")
    )


def reported_sales_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile Shopee's reported daily orders and sales with the totals from its order exports.

    Returns one row per account and reported day, using the latest report for that day. A mismatch
    indicates a missing or late order export.
    """
    landing = Landing(spark, landing_dir)
    cells = extract_named_cells(
        landing.table("sheet_rows"),
        get_layouts("Shopee_Key_Metrics"),
        ["date", "orders", "sales"],
    )
    metrics = cells.select(
        "account_id",
        *EXPORT_ORDER,
        day(F.col("date")).alias("date"),
        integer(F.col("orders")).alias("reported_orders"),
        number(F.col("sales")).alias("reported_sales"),
    )
    reported_totals = last_per_group(
        filter_without_pushdown(metrics, all_not_null(metrics.columns)),
        ["account_id", "date"],
        EXPORT_ORDER,
    )
    order_totals = checkpoint(
        read_shopee_order_rows(landing)
        .groupBy(
            "order_id", "file_name", "account_id", F.to_date("created_at").alias("date")
        )
        .agg(F.sum("amount").alias("amount"), F.max("exported_at").alias("exported_at"))
    )
    computed_totals = (
        filter_latest_export(order_totals, ["order_id"])
        .groupBy("account_id", "date")
        .agg(
            F.count("*").alias("counted_orders"), F.sum("amount").alias("counted_sales")
        )
    )
    orders_match = F.col("reported_orders") == F.col("counted_orders")
    sales_match = F.abs(F.col("reported_sales") - F.col("counted_sales")) < HALF_A_CENT
    return (
        reported_totals.drop(*EXPORT_ORDER)
        .join(computed_totals, ["account_id", "date"], "left")
        .fillna(0, ["counted_orders", "counted_sales"])
        .withColumn("agrees", orders_match & sales_match)
    )
