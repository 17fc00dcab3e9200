"""Data quality reports on raw exports, for review before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.functions.cells import integer, number, present, total
from sellerlake.functions.file_names import file_period, file_report, file_stem
from sellerlake.functions.text import capitalized, header_key, underscored
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import INPUT_ORDER, union_by_name
from sellerlake.reports.shopee import ORDER_FIELDS
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.csv_text import parse_csv_records, parse_header_fields
from sellerlake.sources.landing import Landing
from sellerlake.sources.sheets import extract_header_rows
from sellerlake.storage import checkpoint

CSV_TABLE = "Csv_Records"
# A monthly export is late on or after this day of the following month.
LATE_FROM_DAY = 8


def header_normalization(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each report's headers with the column name produced by each normalization rule."""
    return (
        extract_header_rows(Landing(spark, landing_dir).table("sheet_rows"))
        .select("report", "file_name", F.explode("cells").alias("header"))
        .filter(F.col("header") != "")
        .groupBy("report", "header")
        .agg(F.count_distinct("file_name").alias("files"))
        .withColumn("underscored", underscored(F.col("header")))
        .withColumn("capitalized", capitalized(F.col("header")))
    )


def header_drift_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each file's missing and extra columns, relative to the majority of its report's files.

    This detects schema drift before it causes rejected rows. Header order, case and punctuation are
    ignored.
    """
    header_keys = F.flatten(F.collect_list(F.transform("cells", header_key)))
    files = checkpoint(
        extract_header_rows(Landing(spark, landing_dir).table("sheet_rows"))
        .groupBy("report", "file_name")
        .agg(F.array_except(header_keys, F.lit(["", None])).alias("keys"))
    )
    # Both broadcast tables have one row per report with a layout, regardless of the number of files.
    file_counts = files.groupBy("report").agg(F.count("*").alias("files"))
    header_counts = Lookup(
        files.select("report", F.explode("keys").alias("header_key"))
        .groupBy("report", "header_key")
        .agg(F.count("*").alias("files_with_header")),
        ["report", "header_key"],
    )
    is_majority_header = F.col("files_with_header") * 2 > F.col("files")
    expected_headers = (
        header_counts.rows.join(F.broadcast(file_counts), "report")
        .groupBy("report")
        .agg(
            F.collect_list(F.when(is_majority_header, F.col("header_key"))).alias(
                "usual"
            )
        )
    )
    header_diff = F.concat(
        F.array_except("usual", "keys"), F.array_except("keys", "usual")
    )
    drifted_headers = files.join(F.broadcast(expected_headers), "report").withColumn(
        "header_key", F.explode(header_diff)
    )
    drift_type = F.when(
        F.array_contains("keys", F.col("header_key")), "extra"
    ).otherwise("missing")
    return header_counts.join(drifted_headers).select(
        "file_name",
        "header_key",
        "report",
        drift_type.alias("drift"),
        "files_with_header",
    )


def report_period_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the delivery status for each account, report and month.

    An account that has ever delivered a report is expected to do so for every month between that report's
    first and last month across all accounts. ``status`` is ``on_time``, ``late`` or ``missing``.
    """
    files = checkpoint(
        Landing(spark, landing_dir)
        .table("sheet_rows")
        .groupBy("account_id", "file_name")
        .agg(F.count("*").alias("rows"), F.max("exported_at").alias("exported_at"))
        .withColumns({"report": file_report(), "period": file_period()})
    ).dropna(subset="period")
    months = F.sequence(F.min("period"), F.max("period"), F.expr("INTERVAL 1 MONTH"))
    report_months = Lookup(
        files.groupBy("report").agg(months.alias("months")), ["report"]
    )
    expected_periods = report_months.join(
        files.select("account_id", "report").distinct()
    ).select("account_id", "report", F.explode("months").alias("period"))
    deadline = F.date_add(F.last_day("period"), LATE_FROM_DAY)
    status = (
        F.when(F.col("files") == 0, "missing")
        .when(F.to_date("last_exported_at") >= deadline, "late")
        .otherwise("on_time")
    )
    return (
        union_by_name([files, expected_periods])
        .groupBy("account_id", "report", "period")
        .agg(
            F.count("file_name").alias("files"),
            total("rows").alias("row_count"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .withColumn("status", status)
    )


def duplicate_download_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find worksheet files that exactly duplicate an earlier file and would be loaded twice.

    Files with the same account, report and month are compared by an order-independent sum of 120-bit
    row hashes, which avoids shuffling all of a file's rows to one partition.
    """
    row_hash = F.sha2(F.to_json(F.struct("sheet_no", "row_no", "cells")), 256)
    hash_sums = (
        F.sum(F.conv(F.substring(row_hash, start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16)
    )
    files = checkpoint(
        Landing(spark, landing_dir)
        .table("sheet_rows")
        .groupBy("account_id", "file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.concat_ws("/", *hash_sums).alias("fingerprint"),
        )
        .withColumn("stem", file_stem())
    )
    dedup_keys = ["account_id", "stem", "fingerprint"]
    groups = files.groupBy(*dedup_keys).agg(
        F.min("file_name").alias("copy_of"), F.count("*").alias("copies")
    )
    return (
        Lookup(groups.filter("copies > 1"), dedup_keys)
        .join(files)
        .filter("file_name != copy_of")
        .select("account_id", "file_name", "copy_of", "row_count")
    )


def order_cell_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count missing, unparseable and parseable cells in each numeric Shopee order column, per month.

    Together with the minimum and maximum parsed values, this shows which column causes a month's bad rows.
    """
    integer_columns, number_columns = (
        [field.name for field in ORDER_FIELDS if field.read is parser]
        for parser in (integer, number)
    )
    cell, value = F.col("cell"), F.col("value")
    return (
        Landing(spark, landing_dir)
        .table("shopee_order_lines")
        .withColumn("period", file_period())
        .unpivot("period", [*integer_columns, *number_columns], "column_name", "cell")
        .withColumn("cell", present("cell"))
        .withColumn(
            "value",
            F.when(F.col("column_name").isin(integer_columns), integer(cell)).otherwise(
                number(cell)
            ),
        )
        .groupBy("period", "column_name")
        .agg(
            (F.count("*") - F.count(cell)).alias("missing"),
            (F.count(cell) - F.count(value)).alias("unreadable"),
            F.count(value).alias("readable"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def csv_union_by_name(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Union CSV files by header into ``Csv_Records``, and profile every column.

    A record's non-empty fields are stored in a map keyed by lower-cased header, so that the table
    can accept any number of drifting columns without a schema change.
    """
    files = (
        Landing(spark, landing_dir).table("csv_exports").select("file_name", "content")
    )
    entries = F.filter(
        F.arrays_zip("header", "cells"),
        lambda entry: entry["header"].isNotNull() & (entry["cells"] != ""),
    )
    records = parse_csv_records(files, _normalize_column_names).select(
        *INPUT_ORDER, F.map_from_entries(entries).alias("fields")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite(CSV_TABLE, records)

    stored_records = warehouse.read(CSV_TABLE)
    values = stored_records.select(F.explode("fields").alias("header", "value"))
    # Each file adds one null-valued row per column, which is used to count the files with that column.
    headers = files.select(
        F.explode(
            F.array_compact(_normalize_column_names(parse_header_fields()))
        ).alias("header")
    )
    profile = (
        union_by_name([values, headers])
        .groupBy("header")
        .agg(
            F.count_if(F.col("value").isNull()).alias("files"),
            F.count("value").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    null_count = stored_records.agg(F.count("*")).scalar() - F.col("filled")
    return profile.select(
        "header", "files", "filled", null_count.alias("nulls"), "distinct_values"
    )


def _normalize_column_names(header: Column) -> Column:
    """Lower-case the headers, replacing empty names and duplicates after the first occurrence with null."""
    return bind_once(
        F.transform(header, lambda name: F.lower(name)),
        lambda names: F.transform(
            names,
            lambda name, index: F.when(
                (name != "") & (F.array_position(names, name) == index + 1), name
            ),
        ),
    )
