"""Sales analytics across all channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.cells import cents, integer, number, total
from sellerlake.functions.dates import day, truncate_to_month
from sellerlake.operators.joins import Lookup
from sellerlake.operators.ranking import running_totals
from sellerlake.operators.rows import union_by_name, filter_without_pushdown
from sellerlake.reports import lazada, orders
from sellerlake.reports.dimensions import is_campaign_day, get_current_listings
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.sources.sheets import get_layouts, extract_named_cells
from sellerlake.storage import checkpoint

ORDER_LINES_TABLE = "Omnichannel_Order_Lines"
SOURCE_COUNTS_TABLE = "Omnichannel_Source_Counts"
TOP_SKUS = 10
# A SKU qualifies for a class if higher-ranked SKUs account for less than this percentage of total revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
# Maps each daily shop report to its channel and revenue header.
SHOP_REPORTS = {
    "Shopee_Key_Metrics": ("Shopee", "sales"),
    "Laz_Key_Metrics": ("Lazada", "revenue"),
    "Laz_Mall_Key_Metrics": ("Lazada Mall", "revenue"),
    "TikTok_Key_Metrics": ("TikTok", "gmv"),
}


def omnichannel_order_lines(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a cross-channel fact table with one row per order and SKU, including catalog product names.

    Re-exported orders are deduplicated to their latest file. ``Omnichannel_Source_Counts`` records how
    many rows of each source were unusable.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    latest_row = F.max(F.struct("exported_at", "row_no", "account_id", "buyer"))
    lines = checkpoint(
        orders.read_order_rows(landing)
        .groupBy("source", "channel", "order_id", "sku", "file_name")
        .agg(
            *(
                latest_row[name].alias(name)
                for name in ("exported_at", "account_id", "buyer")
            ),
            F.min("created_at").alias("created_at"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("amount"),
            total(F.when(F.col("cancelled"), F.col("units"))).alias("cancelled_units"),
            F.count("*").alias("order_rows"),
        )
    )
    product_names = Lookup(
        get_current_listings(landing.table("price_list")).select("sku", "product_name"),
        ["sku"],
    )
    facts = product_names.join(
        orders.filter_latest_export(lines, ["channel", "order_id"]), "left"
    ).select(
        "channel",
        "order_id",
        "sku",
        "account_id",
        "buyer",
        "created_at",
        "units",
        "amount",
        "cancelled_units",
        "product_name",
    )
    warehouse.overwrite(ORDER_LINES_TABLE, facts)
    warehouse.overwrite(SOURCE_COUNTS_TABLE, _count_source_rows(landing, lines))
    return warehouse.read(ORDER_LINES_TABLE)


def lazada_unit_numbering(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Number Lazada units chronologically within each order line, and add the line's quantity.

    This shows which units the order load aggregates into a line. The line takes its values from the
    unit with ``unit_no`` 1.
    """
    units = (
        lazada.with_unit_keys(Landing(spark, landing_dir).table("lazada_order_units"))
        .select("file_name", "row_no", "order_id", "sku", "created_at")
        .dropna(subset=list(lazada.LINE_KEY))
    )
    numbered = running_totals(
        units, lazada.LINE_KEY, lazada.unit_sort_order(), {"unit_no": F.lit(1)}
    )
    return numbered.withColumnRenamed("unit_no_total", "quantity")


def daily_channel_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue per account, channel and day, with rolling seven-day revenue.

    Rows are dated by order creation time, not by file. Re-exported rows are not deduplicated.
    Cancelled rows count only towards ``cancelled_amount``.
    """
    is_sold = ~F.col("cancelled")
    daily_sales = (
        orders.read_order_rows(Landing(spark, landing_dir))
        .groupBy("account_id", "channel", F.to_date("created_at").alias("date"))
        .agg(
            F.count_distinct(F.when(is_sold, F.col("order_id"))).alias("orders"),
            total(F.when(is_sold, F.col("units"))).alias("units"),
            total(F.when(is_sold, F.col("amount"))).alias("amount"),
            total(F.when(~is_sold, F.col("amount"))).alias("cancelled_amount"),
        )
    )
    window_7d = (
        Window.partitionBy("account_id", "channel")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    return daily_sales.withColumn("amount_7d", F.sum("amount").over(window_7d))


def monthly_top_skus(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top ten SKUs per channel and month, with their unit share and previous month's rank.

    SKUs are ranked by units sold, then by SKU. ``previous_place`` can exceed ten, and is null if
    the SKU had no sales in the previous calendar month.
    """
    month = truncate_to_month("created_at").alias("month")
    sales = checkpoint(
        orders.aggregate_sales(Landing(spark, landing_dir), "channel", month, "sku")
    )
    ranked = running_totals(
        sales,
        ["channel", "month"],
        [F.desc("units"), "sku"],
        {"place": F.lit(1), "sold": F.col("units")},
    )
    month_index = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("channel", "sku").orderBy(month_index).rangeBetween(-1, -1)
    )
    return ranked.select(
        "channel",
        "month",
        "place",
        "sku",
        "units",
        "amount",
        F.try_divide("units", "sold_total").alias("unit_share"),
        F.max("place").over(previous_month_window).alias("previous_place"),
    ).filter(F.col("place") <= TOP_SKUS)


def sku_abc_classes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classify each SKU as A, B or C by cumulative revenue share.

    The classes show which SKUs need the tightest inventory control. Revenue is summed over all channels
    in whole cents, and SKUs without positive revenue are excluded.
    """
    revenue = F.col("revenue_cents")
    sku_revenue = (
        orders.read_sold_rows(Landing(spark, landing_dir))
        .groupBy("sku")
        .agg(F.sum(cents(F.col("amount"))).alias("revenue_cents"))
        .filter(revenue > 0)
    )
    measures = {"place": F.lit(1), "earned": revenue.cast("decimal(19,0)")}
    preceding_revenue = F.col("earned") - revenue
    total_revenue = F.col("earned_total")
    return running_totals(sku_revenue, [], [revenue.desc(), "sku"], measures).select(
        "sku",
        "revenue_cents",
        "place",
        (F.col("earned").cast("double") / total_revenue).alias("cumulative_share"),
        F.when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def campaign_day_uplift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each channel's ratio of double-date campaign sales (e.g. 11.11) to that month's baseline.

    The baseline is mean daily sales over the month's other calendar days, including those without sales.
    """
    is_campaign = is_campaign_day(F.col("created_at"))
    month = F.col("month")
    monthly_sales = (
        orders.read_sold_rows(Landing(spark, landing_dir))
        .groupBy("channel", truncate_to_month("created_at").alias("month"))
        .agg(
            total(F.when(is_campaign, F.col("amount"))).alias("campaign_amount"),
            total(F.when(~is_campaign, F.col("amount"))).alias("other_amount"),
        )
    )
    baseline = F.col("other_amount") / (F.dayofmonth(F.last_day(month)) - 1)
    return monthly_sales.select(
        "channel",
        F.date_add(month, F.month(month) - 1).alias("campaign_date"),
        "campaign_amount",
        baseline.alias("ordinary_day_amount"),
        F.when(baseline > 0, F.col("campaign_amount") / baseline).alias("uplift"),
    )


def channel_conversion_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate each channel's reported daily metrics by month, recomputing rates from the sums.

    A row needs only a parseable date. Missing and unparseable metrics count as 0.
    """
    count_headers = ("visitors", "page_views", "buyers", "orders")
    revenue_headers = sorted({header for _, header in SHOP_REPORTS.values()})
    cells = extract_named_cells(
        Landing(spark, landing_dir).table("sheet_rows"),
        get_layouts(*SHOP_REPORTS),
        ["date", *count_headers, *revenue_headers],
    )
    channel_revenue = F.coalesce(
        *(
            F.when(
                F.col("report") == report,
                F.struct(
                    F.lit(channel).alias("channel"), F.col(header).alias("revenue")
                ),
            )
            for report, (channel, header) in SHOP_REPORTS.items()
        )
    )
    daily_metrics = cells.withColumns(
        {"own": channel_revenue, "month": truncate_to_month(day(F.col("date")))}
    )
    return (
        filter_without_pushdown(daily_metrics, F.col("month").isNotNull())
        .groupBy("own.channel", "month")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            *(total(integer(F.col(name))).alias(name) for name in count_headers),
            total(number(F.col("own.revenue"))).alias("revenue"),
        )
        .withColumn("conversion_rate", F.try_divide("orders", "visitors"))
        .withColumn("revenue_per_order", F.try_divide("revenue", "orders"))
    )


def _count_source_rows(landing: Landing, lines: DataFrame) -> DataFrame:
    """Count each source's landing rows, and how many were not aggregated into ``lines``."""
    source_rows = (
        landing.table(name).selectExpr(f"'{name}' AS source", "1 AS rows")
        for name in orders.SOURCES
    )
    return (
        union_by_name([*source_rows, lines])
        .groupBy("source")
        .agg(
            total("rows").alias("rows"),
            (total("rows") - total("order_rows")).alias("unusable_rows"),
        )
    )
