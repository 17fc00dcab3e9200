"""Streaming jobs for order exports.

Each job is a streaming aggregation. Rows are partially aggregated before the shuffle, so even a
hot key costs only one state entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.cells import number, present
from sellerlake.functions.dates import truncate_to_hour
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import (
    EXPORT_ORDER,
    INPUT_ORDER,
    first_per_group,
    union_by_name,
)
from sellerlake.reports import lazada
from sellerlake.reports.orders import (
    REQUIRED_COLUMNS,
    TIKTOK_CELLS,
    filter_order_rows,
    tiktok_rows,
)
from sellerlake.sinks.upserts import UpsertTable
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.streaming.runner import StreamJob

HOURS = UpsertTable("TikTok_Hourly_Sales", ["account_id", "hour_start"])
STATUSES = UpsertTable("Shopee_Order_Status", ["order_id"])
LINES = UpsertTable("Laz_Order_Lines", lazada.LINE_KEY)


def new_lines(order_lines: DataFrame) -> DataFrame:
    """Deduplicate TikTok order lines, emitting each only in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task. Instead, the state tracks
    when a line was first and last seen; the two timestamps are equal only in its first batch.
    """
    return (
        filter_order_rows(tiktok_rows(order_lines))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("account_id", *REQUIRED_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )


def add_to_hours(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Add new order lines to the hourly totals from earlier batches and upsert the result."""
    hour_start = truncate_to_hour(F.col("created_at")).alias("hour_start")
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "units", "amount")]
    batch_totals = Lookup(
        lines.withColumn("lines", F.lit(1))
        .groupBy("account_id", hour_start)
        .agg(*sum_exprs),
        HOURS.keys,
    )
    totals = batch_totals.rows
    if warehouse.has_table(HOURS.versions):
        first_hour = totals.agg(F.min("hour_start")).scalar()
        prior_versions = HOURS.versions_before(warehouse, batch_id).filter(
            F.col("hour_start") >= first_hour
        )
        existing_totals = HOURS.newest(batch_totals.join(prior_versions, "left_semi"))
        totals = (
            union_by_name([existing_totals, totals])
            .groupBy(*HOURS.keys)
            .agg(*sum_exprs)
        )
    HOURS.upsert(warehouse, totals, batch_id)


def order_statuses(order_lines: DataFrame) -> DataFrame:
    """Return each Shopee order's latest and earliest status by export time."""
    cleaned_lines = order_lines.withColumns(
        {name: present(name) for name in ("order_id", "order_status")}
    )
    version = F.struct(*EXPORT_ORDER, "order_status")
    return (
        cleaned_lines.dropna(subset=["order_id", "order_status"])
        .groupBy("order_id")
        .agg(
            *(
                F.max(version)[name].alias(name)
                for name in ("order_status", "file_name", "exported_at")
            ),
            F.min(version)["order_status"].alias("first_status"),
            F.count("*").alias("rows_seen"),
        )
    )


def collapsed_units(units: DataFrame) -> DataFrame:
    """Aggregate Lazada units into order lines, with a running unit count and the first unit's values."""
    keyed_units = (
        lazada.with_unit_keys(units)
        .dropna(subset=list(lazada.LINE_KEY))
        .drop("create_time")
    )
    lines = first_per_group(
        keyed_units,
        lazada.LINE_KEY,
        lazada.unit_sort_order(),
        F.count("*").alias("quantity"),
    )
    return lines.select(
        *lazada.LINE_KEY,
        "quantity",
        "created_at",
        number(F.col("paid_price")).alias("paid_price"),
        present("status").alias("status"),
    )


HOURLY_SALES = StreamJob(
    "hourly_sales",
    {"tiktok_order_lines": ["account_id", *TIKTOK_CELLS]},
    new_lines,
    add_to_hours,
    "update",
)
ORDER_STATUS = StreamJob(
    "order_status",
    {"shopee_order_lines": [*EXPORT_ORDER, "order_id", "order_status"]},
    order_statuses,
    STATUSES.upsert,
    "update",
)
UNIT_COLLAPSE = StreamJob(
    "unit_collapse",
    {
        "lazada_order_units": [
            *INPUT_ORDER,
            "order_number",
            "seller_sku",
            "create_time",
            "paid_price",
            "status",
        ]
    },
    collapsed_units,
    LINES.upsert,
    "update",
)


def stream_hourly_sales(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream TikTok exports into hourly sales per account, ignoring duplicate lines.

    Order lines are deduplicated across all files by account, order, SKU, timestamp, units and
    amount.
    """
    return HOURS.read(HOURLY_SALES.replay(spark, landing_dir, warehouse_dir))


def stream_order_status(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream Shopee exports to track each order's latest status. An older export never overwrites it."""
    return STATUSES.read(ORDER_STATUS.replay(spark, landing_dir, warehouse_dir))


def stream_unit_collapse(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream Lazada units into order lines, even when a line's units arrive in different batches."""
    return LINES.read(UNIT_COLLAPSE.replay(spark, landing_dir, warehouse_dir))
