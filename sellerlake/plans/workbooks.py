"""Jobs that read raw Excel files. Corrupt files are recorded and skipped without failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.file_names import is_report
from sellerlake.operators.rows import INPUT_ORDER
from sellerlake.plans import shopee, tiktok
from sellerlake.plans.loader import LoadSpec, prepare, read_target_tables
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.sources.sheets import (
    LAYOUTS,
    extract_data_rows,
    distinct_headers,
    extract_header_rows,
)
from sellerlake.sources.workbooks import decode_workbooks

PROBLEM_FILES_TABLE = "Workbook_Problems"


def workbook_cell_scan(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every non-empty cell of every sheet, typed as text, number or date.

    Sheet, row and column indexes are zero-based. Corrupt files are recorded in ``Workbook_Problems``.
    """
    workbooks = decode_workbooks(Landing(spark, landing_dir).table("workbook_files"))
    Warehouse(spark, warehouse_dir).append(PROBLEM_FILES_TABLE, workbooks.unreadable)
    value = F.col("value")
    cell_type = F.col("cell_type")
    return _explode_cells(workbooks.rows).select(
        "file_name",
        "sheet_no",
        "row_no",
        "col_no",
        "sheet_name",
        "cell_type",
        F.when(cell_type == "text", value).alias("text_value"),
        F.when(cell_type == "number", value.try_cast("double")).alias("number_value"),
        F.when(cell_type == "date", _normalize_date_text(value).cast("date")).alias(
            "date_value"
        ),
    )


def workbook_report_scan(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every non-empty data cell of the known reports, with its header and its sheet's banner.

    The second occurrence of a header is renamed ``Header.1``. Files that are corrupt or missing their sheet
    or header row are recorded in ``Workbook_Problems``.
    """
    files_df = (
        Landing(spark, landing_dir).table("workbook_files").filter(is_report(LAYOUTS))
    )
    workbooks = decode_workbooks(files_df)
    problem_files_df = (
        files_df.select("file_name")
        .join(extract_header_rows(workbooks.rows), "file_name", "left_anti")
        .join(workbooks.unreadable, "file_name", "left")
        .fillna("the report's sheet or header row is absent")
    )
    Warehouse(spark, warehouse_dir).append(PROBLEM_FILES_TABLE, problem_files_df)
    cells_df = _explode_cells(
        extract_data_rows(workbooks.rows, LAYOUTS, distinct_headers)
    )
    value = F.when(
        F.col("cell_type") == "date", _normalize_date_text(F.col("value"))
    ).otherwise(F.col("value"))
    return cells_df.select(
        "file_name",
        "row_no",
        "col_no",
        "report",
        "period",
        F.get("header", F.col("col_no").cast("int")).alias("header"),
        value.alias("value"),
        "banner",
    ).dropna(subset="header")


def workbook_video_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load weekly linked-account video reports from raw Excel files into ``TikTok_Linked_Account``."""
    load = replace(tiktok.ACCOUNT_VIDEOS, tables=["TikTok_Linked_Account"])
    return _load_workbooks(load, spark, landing_dir, warehouse_dir, INPUT_ORDER)


def workbook_key_metrics_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate daily metrics across all TikTok accounts from raw Excel files, including date-typed cells."""
    return _load_workbooks(
        tiktok.KEY_METRICS, spark, landing_dir, warehouse_dir, ["period"]
    )


def workbook_traffic_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load Shopee's daily traffic from raw Excel files, selecting the sheet by name."""
    leading_columns = [*INPUT_ORDER, "period"]
    return shopee.with_minutes_spent(
        _load_workbooks(
            shopee.TRAFFIC, spark, landing_dir, warehouse_dir, leading_columns
        )
    )


def _load_workbooks(
    load: LoadSpec,
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    leading: Sequence[str],
) -> DataFrame:
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    workbooks = decode_workbooks(
        landing.table("workbook_files").filter(is_report(load.tables))
    )
    warehouse.append(PROBLEM_FILES_TABLE, workbooks.unreadable)
    with prepare(load, landing, warehouse, source=workbooks.rows) as batch:
        batch.store()
    return read_target_tables(load, warehouse, leading)


def _explode_cells(sheet_rows: DataFrame) -> DataFrame:
    return (
        sheet_rows.select("*", F.posexplode("cells").alias("col_no", "value"))
        .dropna(subset="value")
        .withColumns(
            {
                "cell_type": F.get("cell_types", "col_no"),
                "col_no": F.col("col_no").cast("long"),
            }
        )
    )


def _normalize_date_text(value: Column) -> Column:
    """Strip the time component that some formats include in a date cell."""
    return F.substring(value, 1, 10)
