"""Load jobs for Lazada reports. Each accepts ``LoadOptions`` and returns its tables as stored."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.rows import first_per_group
from sellerlake.plans.loader import LoadBatch, LoadSpec, LoadOptions, run_load
from sellerlake.reports import lazada
from sellerlake.reports.verdicts import BAD_ROW

REFUSED_FILES_TABLE = "Laz_Order_Refused_Files"
CHAT_GAPS_TABLE = "Combined_Laz_Chat_Gaps"

_LINE_LINEAGE = ("table_name", "file_name", "period")
_ROW_LINEAGE = ("table_name", "file_name", "row_no", "period")


def _record_rejected_files(batch: LoadBatch) -> None:
    invalid_rows = batch.rows.rejected.filter(F.col("reason") == BAD_ROW)
    first_invalid_rows = first_per_group(
        invalid_rows.drop("reason"), ["file_name"], ["row_no"]
    )
    batch.write(REFUSED_FILES_TABLE, first_invalid_rows)


def _record_chat_gaps(batch: LoadBatch) -> None:
    batch.write(CHAT_GAPS_TABLE, lazada.find_chat_export_gaps(batch.source))


ORDERS = LoadSpec(
    lazada.ORDER_REPORTS,
    "lazada_order_units",
    lazada.orders,
    twin=lazada.order_report,
    warning=(
        "reason",
        lazada.MISSING_KEY,
        "%d Lazada units have no order number or no SKU",
    ),
)
STRICT_ORDERS = LoadSpec(
    [f"{report}_Strict" for report in lazada.ORDER_REPORTS],
    "lazada_order_units",
    lazada.strict_orders,
    max_bad_rows=0,
    twin=lambda: F.concat(lazada.order_report(), F.lit("_Strict")),
    side_outputs=_record_rejected_files,
)
RETURNS = LoadSpec(lazada.RETURN_REPORTS, "sheet_rows", lazada.returns)
KEY_METRICS = LoadSpec(lazada.KEY_METRIC_REPORTS, "sheet_rows", lazada.key_metrics)
PRODUCTS = LoadSpec(lazada.PRODUCT_REPORTS, "sheet_rows", lazada.products)
CHATS = LoadSpec(
    ["Combined_Laz_Chat"],
    "sheet_rows",
    lazada.chats,
    reports=lazada.CHAT_REPORTS,
    side_outputs=_record_chat_gaps,
)


def lazada_order_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Aggregate one-row-per-unit exports into order lines, and load both storefronts' tables.

    Units are grouped by file, order and SKU. ``quantity`` is the unit count, and all other values come
    from the earliest unit. Units without an order number or SKU are counted and quarantined.
    """
    return run_load(
        ORDERS, spark, landing_dir, warehouse_dir, _LINE_LINEAGE, **selection
    )


def lazada_order_strict_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load order lines, rejecting an entire file if any timestamp or price is malformed.

    Missing values are allowed, so each storefront's lines go to ``<table_name>_Strict``, which has
    no required columns. ``Laz_Order_Refused_Files`` records each rejected file's first invalid row.
    """
    order_lines = run_load(
        STRICT_ORDERS, spark, landing_dir, warehouse_dir, _LINE_LINEAGE, **selection
    )
    return order_lines.withColumn("table_name", lazada.order_report())


def lazada_return_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load returned units for both storefronts."""
    return run_load(
        RETURNS, spark, landing_dir, warehouse_dir, _ROW_LINEAGE, **selection
    )


def lazada_key_metrics_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load daily shop metrics for both storefronts, skipping banner and total rows."""
    return run_load(
        KEY_METRICS, spark, landing_dir, warehouse_dir, _ROW_LINEAGE, **selection
    )


def lazada_product_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Load monthly product snapshots for both storefronts."""
    lineage_columns = ["table_name", "file_name", "row_no"]
    return run_load(
        PRODUCTS, spark, landing_dir, warehouse_dir, lineage_columns, **selection
    )


def lazada_chat_combined_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    **selection: Unpack[LoadOptions],
) -> DataFrame:
    """Union both storefronts' daily chat metrics into ``Combined_Laz_Chat``.

    A failed or missing export does not block the other storefront; it is recorded in
    ``Combined_Laz_Chat_Gaps``.
    """
    return run_load(CHATS, spark, landing_dir, warehouse_dir, **selection)
