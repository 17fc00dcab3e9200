"""Shopee selling costs: fees, vouchers and advertising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.cells import number, present, total
from sellerlake.functions.dates import day, truncate_to_month
from sellerlake.operators.rows import first_per_group, union_by_name
from sellerlake.reports.orders import latest_per_order, read_shopee_order_rows
from sellerlake.sources.landing import Landing
from sellerlake.staged.jobs import ADS_TABLE, read_staged
from sellerlake.staged.loader import get_loadable_rows
from sellerlake.storage import checkpoint

FEES = ("transaction_fee", "commission_fee", "service_fee")


def shopee_fee_breakdown(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate marketplace fees and payout per account and month.

    Orders are deduplicated to their latest export, then cancelled orders are excluded. ``fee_rate``
    is total fees divided by total order amount.
    """
    amount_columns = ("total_amount", *FEES, "grand_total")
    return (
        _get_non_cancelled_orders(
            Landing(spark, landing_dir), "account_id", *amount_columns
        )
        .groupBy("account_id", truncate_to_month("created_at").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            *(total(number(F.col(name))).alias(name) for name in amount_columns),
        )
        .withColumn("fee_rate", F.try_divide(sum(map(F.col, FEES)), "total_amount"))
    )


def voucher_usage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate cost, revenue, buyers and first orders per seller voucher.

    ``first_orders`` measures buyer acquisition by counting orders that are their buyer's earliest.
    Orders are deduplicated to their latest export, then cancelled orders are excluded.
    """
    voucher_code = present("voucher_code").alias("voucher_code")
    orders = checkpoint(
        _get_non_cancelled_orders(
            Landing(spark, landing_dir),
            "buyer",
            voucher_code,
            "seller_voucher",
            "total_amount",
        )
    )
    orders_with_buyer = orders.dropna(subset="buyer").select(
        "buyer", "created_at", "order_id", "voucher_code"
    )
    first_order_counts = (
        first_per_group(orders_with_buyer, ["buyer"], ["created_at", "order_id"])
        .groupBy("voucher_code")
        .agg(F.count("*").alias("first_orders"))
    )
    usage = (
        orders.dropna(subset="voucher_code")
        .groupBy("voucher_code")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("buyer").alias("buyers"),
            total(number(F.col("seller_voucher"))).alias("voucher_cost"),
            total(number(F.col("total_amount"))).alias("total_amount"),
        )
    )
    return (
        usage.join(first_order_counts, "voucher_code", "left")
        .fillna(0, ["first_orders"])
        .select(
            "voucher_code",
            "orders",
            "buyers",
            "first_orders",
            "voucher_cost",
            "total_amount",
        )
    )


def ad_spend_return(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare ad spend with Shopee sales per account and month.

    Only charges that the staged load would accept are included. Months with only charges or only
    sales are kept, with 0 for the missing side.
    """
    landing = Landing(spark, landing_dir)
    charges = get_loadable_rows(ADS_TABLE, *read_staged(landing)).select(
        "account_id",
        truncate_to_month(day(F.col("date"))).alias("month"),
        F.col("amount").alias("charge"),
    )
    sales = (
        read_shopee_order_rows(landing)
        .filter(~F.col("cancelled"))
        .select(
            "account_id",
            truncate_to_month("created_at").alias("month"),
            "order_id",
            "amount",
        )
    )
    ad_spend = F.col("ad_spend")
    return (
        union_by_name([charges.dropna(subset="month"), sales])
        .groupBy("account_id", "month")
        .agg(
            total("charge").alias("ad_spend"),
            total("amount").alias("sales_amount"),
            F.count_distinct("order_id").alias("orders"),
        )
        .withColumn(
            "sales_per_ad_dollar",
            F.when(ad_spend > 0, F.col("sales_amount") / ad_spend),
        )
    )


def _get_non_cancelled_orders(landing: Landing, *columns: Column | str) -> DataFrame:
    """Return one row per non-cancelled order, since order-level amounts repeat on every line."""
    latest_orders = latest_per_order(
        read_shopee_order_rows(landing), "cancelled", "created_at", *columns
    )
    return latest_orders.filter(~F.col("cancelled"))
