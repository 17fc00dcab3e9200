"""End-to-end order loading for all channels, from a folder of raw exports to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.rows import union_by_name
from sellerlake.plans import lazada, shopee, tiktok
from sellerlake.plans.ingest import COMPLETED_STATUSES, ingest_exports
from sellerlake.plans.loader import LoadSpec, prepare, get_periods_to_replace
from sellerlake.session import WIDE_ROWS, run_concurrently, session_defaults
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing

FILE_NOTES_TABLE = "Order_File_Notes"

_COMMON_COLUMNS = ("order_status", "product_name", "created_date", "amount")
# Each order load, paired with its channel-specific names for _COMMON_COLUMNS.
_ORDER_LOADS = (
    (
        shopee.ORDERS,
        ("order_status", "product_name", "created_date", "product_subtotal"),
    ),
    (lazada.ORDERS, ("status", "item_name", "creation_date", "paid_price")),
    (
        tiktok.ORDERS,
        ("order_status", "product_name", "created_date", "sku_subtotal_after_discount"),
    ),
)


def load_order_files(
    export_dir: str, landing: Landing, warehouse: Warehouse
) -> DataFrame:
    """Ingest new exports, rebuild the landing zone's periods in the four order tables, and return their union.

    Text is preserved exactly, including tabs. ``Order_File_Notes`` lists the files that could not be
    ingested and those with undeclared columns, whose cells are in the landing table ``undeclared_cells``.
    """
    results_df = ingest_exports(
        landing.spark, export_dir, landing.folder, landing.periods, keep_tabs=True
    )
    warehouse.append(
        FILE_NOTES_TABLE,
        results_df.filter(
            ~F.col("status").isin(*COMPLETED_STATUSES)
            | (F.size("undeclared_columns") > 0)
        ),
    )

    def reload_periods(load: LoadSpec) -> None:
        with prepare(
            load, landing, warehouse, replaced=get_periods_to_replace(load, landing)
        ) as batch:
            batch.store()

    with session_defaults(landing.spark, WIDE_ROWS):
        run_concurrently(
            landing.spark, reload_periods, [load for load, _ in _ORDER_LOADS]
        )
    columns = [
        "file_name",
        "period",
        "order_id",
        "order_status",
        "sku",
        "product_name",
        "created_date",
        "quantity",
        "amount",
    ]
    return union_by_name(
        warehouse.read(table)
        .withColumnsRenamed(dict(zip(channel_columns, _COMMON_COLUMNS)))
        .select(F.lit(table).alias("table_name"), *columns)
        for load, channel_columns in _ORDER_LOADS
        for table in load.tables
    )
