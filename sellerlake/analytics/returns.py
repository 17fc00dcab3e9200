"""Return analytics across all channels. Rows are included even if their file fails validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.cells import integer, present, total
from sellerlake.functions.dates import day_first_second, truncate_to_month, timestamp
from sellerlake.operators.ranking import running_totals
from sellerlake.operators.rows import (
    first_per_group,
    union_by_name,
    filter_without_pushdown,
)
from sellerlake.reports import lazada
from sellerlake.reports.orders import read_sold_rows
from sellerlake.sources.csv_text import extract_named_fields
from sellerlake.sources.landing import Landing
from sellerlake.sources.sheets import get_layouts, extract_named_cells
from sellerlake.storage import checkpoint

_LINE = ("channel", "order_id", "sku")


def sku_return_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the return rate and most common return reason per channel and SKU.

    ``returned_units`` counts every return, and ``matched_units`` those whose order and SKU match a
    sold row. Only matched returns count towards the rate.
    """
    landing = Landing(spark, landing_dir)
    returns = union_by_name(
        reader(landing)
        for reader in (_read_shopee_returns, _read_lazada_returns, _read_tiktok_returns)
    )
    returns = checkpoint(returns.select(*_LINE, "returned", "reason")).dropna(
        subset=[*_LINE, "returned"]
    )
    sales = read_sold_rows(landing).select(*_LINE, F.col("units").alias("sold"))
    # Union and aggregate instead of joining, to avoid fan-out on duplicate keys.
    return_rates = (
        union_by_name([sales, returns])
        .groupBy(*_LINE)
        .agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
        .groupBy("channel", "sku")
        .agg(
            total("sold").alias("sold_units"),
            total("returned").alias("returned_units"),
            total(F.when(F.col("sold").isNotNull(), F.col("returned"))).alias(
                "matched_units"
            ),
        )
        .withColumn("return_rate", F.try_divide("matched_units", "sold_units"))
    )
    reason_counts = (
        returns.dropna(subset="reason").groupBy("channel", "sku", "reason").count()
    )
    top_reasons = first_per_group(
        reason_counts, ["channel", "sku"], [-F.col("count"), "reason"]
    )
    return return_rates.join(
        top_reasons.selectExpr("channel", "sku", "reason AS top_reason"),
        ["channel", "sku"],
        "left",
    )


def refund_turnaround(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute exact median and 90th-percentile hours from return request to refund, by month and reason.

    Covers Shopee and TikTok. A return counts as ``refunded`` if its refund time is at or after its
    request time. Percentiles use the nearest-rank method, without interpolation.
    """
    landing = Landing(spark, landing_dir)
    group_keys = ["channel", "month", "reason"]
    requested_at = F.col("requested_at")
    refunded_at = F.col("refunded_at")
    wait_seconds = F.col("wait")
    returns = union_by_name(
        filter_without_pushdown(reader(landing), requested_at.isNotNull())
        for reader in (_read_shopee_returns, _read_tiktok_returns)
    )
    wait_counts = checkpoint(
        returns.groupBy(
            "channel",
            truncate_to_month(requested_at).alias("month"),
            F.coalesce("reason", F.lit("Unknown")).alias("reason"),
            F.when(
                refunded_at >= requested_at, (refunded_at - requested_at).cast("long")
            ).alias("wait"),
        ).count()
    )
    refund_count = F.when(wait_seconds.isNotNull(), F.col("count")).otherwise(0)

    def percentile_hours(percentile: int) -> Column:
        return (
            F.min(
                F.when(
                    F.col("place") * 100 >= F.col("place_total") * percentile,
                    wait_seconds,
                )
            )
            / 3600
        )

    return (
        running_totals(wait_counts, group_keys, ["wait"], {"place": refund_count})
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("returns"),
            F.sum(refund_count).alias("refunded"),
            percentile_hours(50).alias("median_hours"),
            percentile_hours(90).alias("p90_hours"),
        )
    )


def _common_return_columns(channel: Column, sku: str, units: Column) -> list[Column]:
    return [
        channel.alias("channel"),
        present("order_id").alias("order_id"),
        present(sku).alias("sku"),
        units.cast("long").alias("returned"),
        present("return_reason").alias("reason"),
    ]


def _read_shopee_returns(landing: Landing) -> DataFrame:
    timestamp_headers = ["return_creation_time", "refund_completed_time"]
    headers = [
        "order_id",
        "sku",
        "return_quantity",
        "return_reason",
        *timestamp_headers,
    ]
    return extract_named_cells(
        landing.table("sheet_rows"), get_layouts("Shopee_Return_Refund"), headers
    ).select(
        *_common_return_columns(
            F.lit("Shopee"), "sku", integer(F.col("return_quantity"))
        ),
        timestamp(F.col("return_creation_time")).alias("requested_at"),
        timestamp(F.col("refund_completed_time")).alias("refunded_at"),
    )


def _read_lazada_returns(landing: Landing) -> DataFrame:
    headers = ["order_id", "seller_sku_id", "return_reason"]
    cells = extract_named_cells(
        landing.table("sheet_rows"), get_layouts(*lazada.RETURN_REPORTS), headers
    )
    return cells.select(
        *_common_return_columns(
            lazada.storefront_for_report(F.col("report")), "seller_sku_id", F.lit(1)
        )
    )


def _read_tiktok_returns(landing: Landing) -> DataFrame:
    timestamp_headers = ["time_requested", "refund_time"]
    headers = [
        "order_id",
        "seller_sku",
        "return_quantity",
        "return_reason",
        *timestamp_headers,
    ]
    return extract_named_fields(landing.table("csv_exports"), headers).select(
        *_common_return_columns(
            F.lit("TikTok"), "seller_sku", integer(F.col("return_quantity"))
        ),
        day_first_second(F.col("time_requested")).alias("requested_at"),
        day_first_second(F.col("refund_time")).alias("refunded_at"),
    )
