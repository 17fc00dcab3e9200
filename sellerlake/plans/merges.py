"""Incremental merges of new exports into existing warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.cells import present
from sellerlake.functions.file_names import file_period
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import EXPORT_ORDER, union_by_name
from sellerlake.reports import dimensions, orders
from sellerlake.reports.verdicts import apply_bad_row_threshold
from sellerlake.sinks.warehouse import Periods, Warehouse, in_periods, collect_periods
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

CURRENT_ORDERS_TABLE = "Shopee_Order_Current"
NAME_HISTORY_TABLE = "Dim_Product_History"
BATCHES = 2


def order_line_upsert(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert Shopee's exports in batches of months, keeping one row per order and SKU.

    A re-exported order replaces all of its older lines. Returns the updated table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = checkpoint(
        prepare_merge_rows(Landing(spark, landing_dir).table("shopee_order_lines"))
    )
    for periods in _batch_periods(collect_periods(source_df)):
        merge_order_lines(warehouse, source_df.filter(in_periods(periods)))
    return warehouse.read(CURRENT_ORDERS_TABLE).select(
        "order_id", "sku", "order_status", "units", "amount", "file_name"
    )


def prepare_merge_rows(order_lines_df: DataFrame) -> DataFrame:
    """Parse Shopee's order lines and select the typed columns that :func:`merge_order_lines` needs."""
    return orders.shopee_rows(order_lines_df).select(
        *EXPORT_ORDER,
        *orders.REQUIRED_COLUMNS,
        present("order_status").alias("order_status"),
        file_period().alias("period"),
    )


def merge_order_lines(warehouse: Warehouse, rows: DataFrame) -> None:
    """Upsert the rows of complete files into the current-state table. Idempotent and order-independent.

    Every stored line records its order's source export, so an older export never
    overwrites a newer one. Only the months that contain a replaced order are rewritten.
    """
    _quarantine_invalid_rows(warehouse, rows)
    lines_df = checkpoint(
        rows.filter(orders.is_order_row())
        .groupBy("order_id", "sku", "file_name", "period")
        .agg(
            F.max_by("order_status", F.struct("exported_at", "row_no")).alias(
                "order_status"
            ),
            F.sum("units").alias("units"),
            F.sum("amount").alias("amount"),
            F.max("exported_at").alias("exported_at"),
        )
    )
    warehouse.create(CURRENT_ORDERS_TABLE, lines_df.schema)
    conflicts = Lookup(
        _resolve_order_conflicts(warehouse.read(CURRENT_ORDERS_TABLE), lines_df),
        ["order_id"],
    )
    latest = F.col("winner")
    is_latest = latest.isNull() | (
        latest["is_new"] & (latest["file_name"] == F.col("file_name"))
    )
    replaced_orders = Lookup(
        conflicts.rows.filter(latest["is_new"]).select("order_id"), ["order_id"]
    )
    warehouse.replace_rows(
        CURRENT_ORDERS_TABLE,
        conflicts.join(lines_df, "left").filter(is_latest).drop("winner"),
        replaced_orders,
    )


def product_name_history(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the monthly product dimensions, oldest first, into an SCD Type 2 history of product names."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = dimensions.products(Landing(spark, landing_dir).table("sheet_rows"))
    products_df = checkpoint(
        apply_bad_row_threshold(validated_df, None).accepted.select(
            "period", "sku", "product_name"
        )
    )
    for periods in _batch_periods(collect_periods(products_df)):
        merge_product_names(warehouse, products_df.filter(in_periods(periods)))
    return warehouse.read(NAME_HISTORY_TABLE)


def merge_product_names(warehouse: Warehouse, products_df: DataFrame) -> None:
    """Merge later months of ``(period, sku, product_name)`` into the stored history.

    A name change closes the SKU's current version. Re-merging a month is a no-op, because its name
    matches the version valid for that month. Each window partition holds one row per month.
    """
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    names_df = products_df.dropna(subset="sku").selectExpr(
        "sku", "period AS valid_from", "product_name"
    )
    if warehouse.has_table(NAME_HISTORY_TABLE):
        existing_df = warehouse.read(NAME_HISTORY_TABLE).select(*names_df.columns)
        names_df = union_by_name(
            [
                existing_df,
                names_df.join(existing_df, ["sku", "valid_from"], "left_anti"),
            ]
        )
    is_new_name = (
        ~F.lag("product_name").over(sku_window).eqNullSafe(F.col("product_name"))
    )
    history_df = (
        names_df.withColumn("is_new_name", is_new_name)
        .filter("is_new_name")
        .select(
            *names_df.columns, F.lead("valid_from").over(sku_window).alias("valid_to")
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
    warehouse.overwrite(NAME_HISTORY_TABLE, checkpoint(history_df))


def _resolve_order_conflicts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch's orders that have multiple versions, with the latest version as ``winner``.

    The batch takes precedence on ties, so rerunning it repairs an interrupted merge. The existing
    table is filtered first, so only the orders in the batch are shuffled.
    """
    version = F.struct("exported_at", "file_name", "is_new")
    existing_df = Lookup(batch_df.select("order_id").distinct(), ["order_id"]).join(
        existing_df, "left_semi"
    )
    return (
        union_by_name(
            [
                existing_df.withColumn("is_new", F.lit(False)),
                batch_df.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy("order_id")
        .agg(F.max(version).alias("winner"), F.min(version).alias("oldest"))
        .filter("winner != oldest")
        .select("order_id", "winner")
    )


def _quarantine_invalid_rows(warehouse: Warehouse, rows: DataFrame) -> None:
    table = f"{CURRENT_ORDERS_TABLE}_Quarantine"
    null_columns = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in orders.REQUIRED_COLUMNS)
    )
    rejected_df = rows.filter(~orders.is_order_row()).select(
        "file_name",
        "row_no",
        F.concat(F.lit("no usable "), null_columns).alias("detail"),
    )
    warehouse.append_missing(
        table, rejected_df.hint("rebalance"), ["file_name", "row_no"]
    )


def _batch_periods(periods: Periods) -> list[Periods]:
    """Split the periods into consecutive batches, oldest first. A null period goes in the first batch."""
    sorted_periods = sorted(periods, key=lambda period: (period is not None, period))
    batch_size = -(-len(sorted_periods) // BATCHES)
    return [
        sorted_periods[i * batch_size : (i + 1) * batch_size] for i in range(BATCHES)
    ]
