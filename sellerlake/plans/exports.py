"""Jobs that export newline-delimited JSON for downstream teams."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.cells import present, sgd_amount
from sellerlake.functions.file_names import file_period
from sellerlake.functions.text import id_sort_keys
from sellerlake.operators.rows import INPUT_ORDER
from sellerlake.plans.loader import (
    LoadSpec,
    prepare,
    quarantine_table_name,
    get_periods_to_replace,
)
from sellerlake.reports import fulfilment
from sellerlake.sinks.exports import export_periods, with_position
from sellerlake.sinks.warehouse import Periods, Warehouse
from sellerlake.sources.landing import Landing

OUTBOUND = LoadSpec(["Outbound"], "outbound_lines", fulfilment.outbound)


def fulfilment_outbound_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    periods: Collection[dt.date] | None = None,
) -> DataFrame:
    """Export each month's outbound shipments, overwriting any previous export, and read them back."""
    landing = Landing(spark, landing_dir, periods)
    warehouse = Warehouse(spark, warehouse_dir)
    [table_name] = OUTBOUND.tables
    with prepare(
        OUTBOUND, landing, warehouse, replaced=get_periods_to_replace(OUTBOUND, landing)
    ) as batch:
        batch.write(
            quarantine_table_name(table_name),
            batch.outputs(table_name)[quarantine_table_name(table_name)],
        )
        return export_shipments(batch.rows.accepted, warehouse, batch.replaced)


def export_shipments(
    shipments: DataFrame, warehouse: Warehouse, periods: Periods
) -> DataFrame:
    """Overwrite the export for ``periods`` with ``shipments``, then read back all exported periods."""
    columns = [
        *INPUT_ORDER,
        "period",
        *(field.name for field in fulfilment.OUTBOUND_FIELDS),
    ]
    export_dir = warehouse.export_folder(OUTBOUND.tables[0])
    return export_periods(
        shipments.select(*columns), export_dir, replaced=periods
    ).select(*columns)


def sorted_order_export(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    periods: Collection[dt.date] | None = None,
) -> DataFrame:
    """Export each month's TikTok order lines sorted by order ID, and read them back in order.

    Rows are not validated. ``position`` is the row number within each month's export.
    """
    order_lines = (
        Landing(spark, landing_dir, periods)
        .table("tiktok_order_lines")
        .select(
            file_period().alias("period"),
            present("order_id").alias("order_id"),
            present("seller_sku").alias("sku"),
            present("product_name").alias("product_name"),
            sgd_amount(F.col("order_amount")).alias("order_amount"),
            *INPUT_ORDER,
        )
    )
    exported_lines = export_periods(
        order_lines.dropna(subset="period"),
        Warehouse(spark, warehouse_dir).export_folder("TikTok_Order"),
        order=[*id_sort_keys(F.col("order_id")), *INPUT_ORDER],
    )
    return with_position(exported_lines).select(
        "period", "position", *order_lines.drop("period").columns
    )
