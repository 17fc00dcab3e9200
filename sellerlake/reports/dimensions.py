"""The product, price, bundle and calendar dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.cells import number, present
from sellerlake.functions.dates import truncate_to_month
from sellerlake.functions.file_names import file_period, is_period
from sellerlake.operators.rows import INPUT_ORDER, first_per_group
from sellerlake.reports.fields import optional, parse, parse_sheets, required

# The only non-draft sheet in the bundle workbook. The trailing space is part of its name.
APPROVED_BUNDLE_SHEET = "Sheet chuẩn "
BUNDLE_SLOTS = ("sku1", "sku2", "sku3", "sku4", "sku5", "sku6")

PRODUCT_FIELDS = (required("product_name"), optional("sku"))

PRICE_FIELDS = (
    optional("sku"),
    optional("partner_sku"),
    optional("variant_sku"),
    optional("product_name"),
    optional("sale_price", number),
    optional("discounted_price", number),
)

BUNDLE_FIELDS = tuple(
    optional(name) for name in ("barcode_combo", "sku_combo", *BUNDLE_SLOTS)
)


def product_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse and validate the rows of all product lists."""
    return parse_sheets(sheet_rows, ["Dim_Product"], PRODUCT_FIELDS)


def products(sheet_rows: DataFrame) -> DataFrame:
    """Deduplicate products by month and SKU, keeping the first row even if its name is missing."""
    return first_per_group(product_rows(sheet_rows), ["period", "sku"], INPUT_ORDER)


def get_latest_snapshot(master_list: DataFrame) -> DataFrame:
    """Filter a master list to its latest period. Each period is a full snapshot."""
    [latest_period] = master_list.agg(F.max(file_period())).first()
    snapshot_df = master_list.filter(
        is_period([latest_period] if latest_period else [])
    )
    return snapshot_df.withColumn("period", F.lit(latest_period).cast("date"))


def prices(price_list: DataFrame) -> DataFrame:
    """Parse and validate the latest price list snapshot."""
    return parse(get_latest_snapshot(price_list), PRICE_FIELDS)


def bundles(bundle_rows: DataFrame) -> DataFrame:
    """Parse and validate the latest approved bundle sheet, with one column per component."""
    approved_df = get_latest_snapshot(bundle_rows).filter(
        F.col("sheet_name") == APPROVED_BUNDLE_SHEET
    )
    return parse(approved_df, BUNDLE_FIELDS)


def get_current_listings(price_list: DataFrame) -> DataFrame:
    """Return the name and price from each SKU's first row in the latest price list."""
    listings_df = get_latest_snapshot(price_list).select(
        *INPUT_ORDER,
        present("sku").alias("sku"),
        present("product_name").alias("product_name"),
        number(F.col("sale_price")).alias("list_price"),
    )
    return first_per_group(listings_df.dropna(subset="sku"), ["sku"], INPUT_ORDER).drop(
        *INPUT_ORDER
    )


def get_bundle_components(bundle_rows: DataFrame) -> DataFrame:
    """Return one row per bundle, with the non-null SKUs of its first row as ``components``.

    Each array element represents one unit. Bundles without components are dropped.
    """
    components_df = bundles(bundle_rows).select(
        *INPUT_ORDER,
        "sku_combo",
        F.array_compact(F.array(*BUNDLE_SLOTS)).alias("components"),
    )
    deduped_df = first_per_group(
        components_df.dropna(subset="sku_combo"), ["sku_combo"], INPUT_ORDER
    )
    return deduped_df.filter(F.size("components") > 0).drop(*INPUT_ORDER)


def is_campaign_day(date: Column) -> Column:
    """Return whether the day equals the month (e.g. 9.9), when marketplaces run major campaigns."""
    return F.dayofmonth(date) == F.month(date)


def build_calendar(
    dates_df: DataFrame,
    month_type: Column | None = None,
    campaign_day: Column | None = None,
) -> DataFrame:
    """Build a daily calendar dimension covering the full years spanned by ``date`` in ``dates_df``.

    Weekdays are numbered from Monday = 1. ``month_type`` and ``campaign_day`` are label
    expressions over the ``date`` column. By default, September to December are peak months and
    dates whose day equals their month are campaign days.
    """
    date = F.col("date")
    if month_type is None:
        month_type = F.when(F.month(date) >= 9, "Peak Month").otherwise("Normal Month")
    if campaign_day is None:
        campaign_day = F.when(is_campaign_day(date), "Campaign Day").otherwise(
            "Normal Day"
        )
    date_spine_df = (
        dates_df.agg(
            F.sequence(F.year(F.min(date)), F.year(F.max(date))).alias("years")
        )
        .selectExpr("explode(years) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date"
        )
    )
    return date_spine_df.select(
        date,
        F.year(date).cast("double").alias("year"),
        F.month(date).cast("double").alias("month"),
        F.date_format(date, "MMMM").alias("month_name"),
        (F.weekday(date) + 1).cast("double").alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.when(F.weekday(date) >= 5, "Weekend")
        .otherwise("Weekday")
        .alias("is_weekend"),
        truncate_to_month(date).cast("string").alias("start_of_month"),
        (F.year(date) * 100 + F.month(date)).cast("double").alias("year_month"),
        month_type.alias("month_type"),
        campaign_day.alias("campaign_day"),
    )
