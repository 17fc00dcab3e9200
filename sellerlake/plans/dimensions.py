"""Jobs that maintain the dimension tables."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.rows import INPUT_ORDER, all_not_null
from sellerlake.plans.loader import LoadSpec, LoadOptions, prepare, run_load
from sellerlake.reports import dimensions
from sellerlake.reports.orders import read_order_rows
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

PRODUCTS = LoadSpec(
    ["Dim_Product"], "sheet_rows", dimensions.products, max_bad_rows=None
)
PRICES = LoadSpec(["Inventory"], "price_list", dimensions.prices, max_bad_rows=None)
BUNDLES = LoadSpec(["Dim_Combo"], "bundle_rows", dimensions.bundles, max_bad_rows=None)
CALENDAR_TABLE = "Dim_Calendar"


def dim_product_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Append the first product name per SKU in each month's files to ``Dim_Product``."""
    leading_columns = ["period", "sku", "product_name", *INPUT_ORDER]
    return run_load(
        PRODUCTS, spark, landing_dir, warehouse_dir, leading_columns, **selection
    )


def price_list_overwrite(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``Inventory`` with the latest full snapshot of the price list.

    Rows with an unparseable price are quarantined. Rows with duplicate or missing SKUs are kept as is.
    """
    return _overwrite_snapshot(
        PRICES, Landing(spark, landing_dir), Warehouse(spark, warehouse_dir)
    )


def dim_combo_overwrite(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``Dim_Combo`` with the approved sheet of the latest bundle list."""
    return _overwrite_snapshot(
        BUNDLES, Landing(spark, landing_dir), Warehouse(spark, warehouse_dir)
    )


def dim_calendar_build(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    month_type: Column | None = None,
    campaign_day: Column | None = None,
) -> DataFrame:
    """Write ``Dim_Calendar`` for all years in which orders were placed.

    ``month_type`` and ``campaign_day`` are optional expressions over ``date`` and must never evaluate to null.
    """
    order_dates = read_order_rows(Landing(spark, landing_dir)).select(
        F.to_date("created_at").alias("date")
    )
    calendar_df = checkpoint(
        dimensions.build_calendar(order_dates, month_type, campaign_day)
    )
    if incomplete_row := calendar_df.filter(~all_not_null(calendar_df.columns)).first():
        raise ValueError(
            f"Every calendar column must be filled, but got {incomplete_row}"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite(CALENDAR_TABLE, calendar_df)
    return warehouse.read(CALENDAR_TABLE)


def _overwrite_snapshot(
    spec: LoadSpec, landing: Landing, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a snapshot table and its quarantine table. Neither is partitioned by period."""
    with prepare(spec, landing, warehouse) as batch:
        batch.store(
            lambda table, df: warehouse.overwrite(table, df.drop("period", "upload_id"))
        )
    return warehouse.read(spec.tables[0])
