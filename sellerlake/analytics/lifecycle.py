"""Order lifecycle facts, from creation through shipment to return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.analytics.reconciliation import CHANNEL_CODES
from sellerlake.functions.cells import cents, total
from sellerlake.operators.rows import EXPORT_ORDER, union_by_name
from sellerlake.reports import fulfilment, lazada, shopee, tiktok
from sellerlake.reports.orders import filter_latest_export, read_order_rows
from sellerlake.reports.verdicts import apply_bad_row_threshold
from sellerlake.session import WIDE_ROWS, run_concurrently, session_defaults
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

FACTS_TABLE = "Order_Lifecycle"
UNMATCHED_TABLE = "Order_Lifecycle_Unmatched"

_DATES = ("created_date", "shipped_date", "return_date")


def order_lifecycle_facts(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per order, with its first shipment and return dates and its revenue net of refunds.

    Uses each order's latest export and excludes cancelled rows from revenue. Shipments and returns are
    included if they pass load validation, regardless of status. ``Order_Lifecycle_Unmatched`` counts,
    per channel, those with no matching order. The fulfilment provider does not distinguish the two
    Lazada storefronts, so shipments for both are counted under ``Lazada``.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    readers = (
        _read_orders,
        _read_shipments,
        _read_shopee_returns,
        _read_lazada_returns,
        _read_tiktok_returns,
    )
    with session_defaults(spark, WIDE_ROWS):
        events = union_by_name(
            run_concurrently(spark, lambda reader: reader(landing), readers)
        )
    channel_code = F.coalesce(
        "code",
        *(
            F.when(F.col("channel") == name, code)
            for name, code in CHANNEL_CODES.items()
        ),
    )
    # After the union and aggregation, an order ID has at most three rows: one for shipments and one per storefront.
    order_window = Window.partitionBy("code", "order_id")
    event_totals = checkpoint(
        events.groupBy(channel_code.alias("code"), "order_id", "channel")
        .agg(
            *(F.min(name).alias(name) for name in _DATES),
            *(total(name).alias(name) for name in ("sold_cents", "refund_cents")),
            F.count("*").alias("rows"),
        )
        .withColumn("shipped_date", F.min("shipped_date").over(order_window))
        .withColumn("is_known", F.count("created_date").over(order_window) > 0)
    )
    net_cents = (F.col("sold_cents") - F.col("refund_cents")).alias("net_cents")
    orders = event_totals.dropna(subset="created_date")
    warehouse.overwrite(UNMATCHED_TABLE, _summarize_unmatched(event_totals))
    warehouse.overwrite(
        FACTS_TABLE,
        orders.select(
            "channel", "order_id", *_DATES, "sold_cents", "refund_cents", net_cents
        ),
    )
    return warehouse.read(FACTS_TABLE)


def _summarize_unmatched(event_totals: DataFrame) -> DataFrame:
    is_shipment = F.col("channel").isNull()
    channel = F.coalesce(
        "channel",
        *(F.when(F.col("code") == code, name) for name, code in CHANNEL_CODES.items()),
    )
    return event_totals.groupBy(channel.alias("channel")).agg(
        total(F.when(is_shipment & ~F.col("is_known"), F.col("rows"))).alias(
            "shipment_rows"
        ),
        total(
            F.when(~is_shipment & F.col("created_date").isNull(), F.col("rows"))
        ).alias("return_rows"),
    )


def _read_orders(landing: Landing) -> DataFrame:
    sold_cents = F.when(~F.col("cancelled"), cents(F.col("amount"))).alias("sold_cents")
    created_date = F.to_date("created_at").alias("created_date")
    order_rows = checkpoint(
        read_order_rows(landing).select(
            "channel", "order_id", *EXPORT_ORDER, created_date, sold_cents
        )
    )
    return filter_latest_export(order_rows, ["channel", "order_id"]).drop(*EXPORT_ORDER)


def _read_shipments(landing: Landing) -> DataFrame:
    shipments = _select_valid_rows(
        fulfilment.outbound(landing.table("outbound_lines")),
        code=F.col("sales_channel_code"),
        order_id=F.col("partner_or_code"),
        shipped_date=F.col("created_date"),
    )
    return shipments.filter(F.col("code").isin(*CHANNEL_CODES.values()))


def _read_shopee_returns(landing: Landing) -> DataFrame:
    validated = shopee.returns(landing.table("sheet_rows"))
    return _normalize_returns(
        validated,
        F.lit("Shopee"),
        "return_creation_date",
        "refund_total_amount",
        F.lit(1),
    )


def _read_lazada_returns(landing: Landing) -> DataFrame:
    validated = lazada.returns(landing.table("sheet_rows"))
    return _normalize_returns(
        validated,
        lazada.storefront_for_report(F.col("report")),
        "return_order_date",
        "refund_amount",
        F.lit(1),
    )


def _read_tiktok_returns(landing: Landing) -> DataFrame:
    validated = tiktok.returns(landing.table("csv_exports"))
    return _normalize_returns(
        validated,
        F.lit("TikTok"),
        "day_requested",
        "return_unit_price",
        F.col("return_quantity"),
    )


def _normalize_returns(
    validated: DataFrame, channel: Column, date: str, price: str, units: Column
) -> DataFrame:
    returns = _select_valid_rows(
        validated,
        channel=channel,
        order_id=F.col("order_id"),
        return_date=F.col(date),
        price=F.col(price),
        units=units,
    )
    return returns.withColumn(
        "refund_cents", cents(F.col("price")) * F.col("units")
    ).drop("price", "units")


def _select_valid_rows(validated: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns from the rows that pass load validation."""
    validation_columns = (
        "file_name",
        "row_no",
        "period",
        "reject_reason",
        "reject_detail",
    )
    projected = validated.select(
        *validation_columns, *(expr.alias(name) for name, expr in columns.items())
    )
    return apply_bad_row_threshold(checkpoint(projected)).accepted.select(*columns)
