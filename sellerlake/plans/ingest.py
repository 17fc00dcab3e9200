"""Ingest a directory of raw marketplace exports into the landing zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlake.functions.file_names import is_period, is_report
from sellerlake.functions.quoting import quote_name, quote_text
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import INPUT_ORDER, first_per_group, union_by_name
from sellerlake.reports.lazada import ORDER_REPORTS
from sellerlake.session import WIDE_ROWS, run_concurrently, session_defaults
from sellerlake.sources.csv_text import (
    parse_csv_records,
    parse_header_fields,
    extract_named_fields,
)
from sellerlake.sources.export_folder import SMALL_FILES_CONF, ExportFolder
from sellerlake.sources.landing import RAW_COLUMNS, SCHEMAS, Landing
from sellerlake.sources.order_headers import (
    get_header_aliases,
    get_table_headers,
    undeclared_headers,
)
from sellerlake.sources.sheets import (
    LAYOUTS,
    Layout,
    extract_data_rows,
    extract_header_rows,
    extract_named_cells,
)
from sellerlake.sources.workbooks import decode_workbooks
from sellerlake.storage import (
    checkpoint,
    has_unfinished_write,
    scratch_folder,
    materialize_to_parquet,
)

# The seller account is taken from a suffix such as "_a12"; files without one default to account 0.
ACCOUNT_PATTERN = r"_a(\d+)"
CHAT_DETAILS_SHEET = "Responded Chat Details"
INGESTION_LOG_TABLE = "ingested_files"
# A single task holds the entire file in memory, and Spark values must be smaller than 2 GB.
MAX_FILE_BYTES = 1024**3
# Above this many files, an IN filter on their names costs more scan time than it saves.
MAX_NAMED_FILES = 1000
# Statuses that require no follow-up.
COMPLETED_STATUSES = ("landed", "unchanged")

# Workbook reports with a dedicated landing table. Shipment file names include the provider.
ROW_EXPORTS = {
    "shopee_order_lines": {"Shopee_Order": Layout()},
    "lazada_order_units": dict.fromkeys(ORDER_REPORTS, Layout()),
    "chat_replies": {"Shopee_Chat": Layout(sheet=CHAT_DETAILS_SHEET)},
    "outbound_lines": {"Outbound*": Layout()},
    "price_list": {"Inventory": Layout()},
    "bundle_rows": {"Dim_Combo": Layout(sheet=None)},
}

_CSV_ORDERS_TABLE = "tiktok_order_lines"
_STATUS_REASONS = {
    "unknown_report": "the name or the extension is not that of a known report",
    "too_large": "the file is too large for one task; export it in parts",
    "unreadable": "the file is empty",
    "name_taken": "other content has landed under this name; give the correction a new suffix",
}


def ingest_exports(
    spark: SparkSession,
    export_dir: str,
    landing_dir: str,
    periods: Collection[dt.date] | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    keep_tabs: bool = False,
) -> DataFrame:
    """Recursively ingest a directory's new Excel, CSV and JSON files into the landing tables.

    Files whose path, size and modification time are already logged are not opened. All others are
    read once and compared by content hash with any ingested file of the same name, so the job is
    idempotent, even after an interrupted run. A JSON upload may reuse its name, but a corrected
    export needs a new suffix. Personal delivery details in order exports are never ingested, and
    values from their undeclared columns go to the ``undeclared_cells`` table. Tab padding in TikTok
    order cells is removed unless ``keep_tabs`` is set.

    Returns each new file's ``status``, its ``undeclared_columns``, and a ``reason`` unless it is
    ``landed`` or ``unchanged``. Files marked ``unknown_report``, ``too_large``, ``unreadable`` or
    ``name_taken`` do not block other files and are retried on the next run.
    """
    landing = Landing(spark, landing_dir)
    exports = ExportFolder(spark, export_dir)
    files = _classify_files(exports.listing(), max_file_bytes)
    files = files if periods is None else files.filter(is_period(periods))
    is_pending = F.col("status").isNull()
    kind = F.col("kind")
    with scratch_folder(spark, "ingest") as scratch_dir, session_defaults(
        spark, WIDE_ROWS | SMALL_FILES_CONF
    ):
        files = checkpoint(
            _exclude_existing_rows(
                files, landing, INGESTION_LOG_TABLE, "upload_id", among=F.lit(True)
            )
        )
        contents = Lookup(files.select("uri", "kind"), ["uri"]).join(
            exports.contents(files.filter(is_pending))
        )
        contents = materialize_to_parquet(
            contents.withColumn("content_hash", F.sha2("content", 256)),
            f"{scratch_dir}/files",
            "kind",
        )
        files = checkpoint(
            _flag_duplicate_files(
                files.join(contents.select("uri", "content_hash"), "uri", "left"),
                landing,
            )
        )
        new_files = files.filter(is_pending).select(
            "uri", "file_name", "upload_id", "account_id", "exported_at"
        )
        new_files = (
            Lookup(new_files, ["uri"]).join(contents).drop("uri", "content_hash")
        )
        append = partial(_append, landing=landing, is_own=_build_file_filters(files))
        workbooks = decode_workbooks(
            new_files.filter(kind == "workbook"),
            partial(_store_sheets, folder=f"{scratch_dir}/sheets"),
        )
        text_files = new_files.withColumn(
            "content", F.make_valid_utf8(F.col("content").cast("string"))
        )

        undeclared_columns, undeclared_cells = _find_undeclared_columns(
            workbooks.rows, text_files.filter(kind == "orders")
        )
        file_statuses = checkpoint(
            _with_ingestion_status(files, workbooks.unreadable, undeclared_columns)
        )
        tables = (
            _tables_from_workbooks(workbooks.rows)
            | _tables_from_text_files(text_files, keep_tabs)
            | {"undeclared_cells": undeclared_cells}
        )
        run_concurrently(spark, lambda table: append(tables[table], table), tables)
    append(
        file_statuses.filter(F.col("status").isin(*COMPLETED_STATUSES)),
        INGESTION_LOG_TABLE,
    )
    return file_statuses.select("file_name", "status", "reason", "undeclared_columns")


def _classify_files(listing: DataFrame, max_file_bytes: int) -> DataFrame:
    """Derive each file's lineage columns and ``kind``, setting ``status`` if its metadata fails validation."""
    file_name = F.col("file_name")
    account_id = F.regexp_extract("file_name", ACCOUNT_PATTERN, 1).try_cast("long")
    extension = F.lower(F.regexp_extract(file_name, r"\.(\w+)\z", 1))
    workbook_reports = {
        *LAYOUTS,
        *(report for reports in ROW_EXPORTS.values() for report in reports),
    }
    kind = (
        F.when(extension == "json", "upload")
        .when(
            extension.isin("xlsx", "xls") & is_report(sorted(workbook_reports)),
            "workbook",
        )
        .when((extension == "csv") & is_report(["TikTok_Order"]), "orders")
        .when((extension == "csv") & is_report(["TikTok_Return_Refund"]), "returns")
    )
    status = (
        F.when(kind.isNull(), "unknown_report")
        .when(F.col("length") > max_file_bytes, "too_large")
        .when((F.col("length") == 0) & (kind != "upload"), "unreadable")
    )
    return listing.withColumn("file_name", F.substring_index("path", "/", -1)).select(
        "uri",
        "length",
        "file_name",
        F.xxhash64("path", "length", "modified").alias("upload_id"),
        F.coalesce(account_id, F.lit(0)).alias("account_id"),
        F.col("modified").cast("timestamp_ntz").alias("exported_at"),
        kind.alias("kind"),
        status.alias("status"),
    )


def _flag_duplicate_files(files: DataFrame, landing: Landing) -> DataFrame:
    """Set ``status`` for exports that share a name with an ingested file or an older file in this batch."""
    is_pending_export = F.col("status").isNull() & (F.col("kind") != "upload")
    candidates = [files.filter(is_pending_export).withColumn("is_new", F.lit(True))]
    if landing.has_table(INGESTION_LOG_TABLE):
        candidates.append(
            landing.table(INGESTION_LOG_TABLE)
            .join(files, "file_name", "left_semi")
            .withColumn("is_new", F.lit(False))
        )
    originals = first_per_group(
        union_by_name(candidates), ["file_name"], ["is_new", "exported_at", "uri"]
    )
    status = (
        F.when(
            ~is_pending_export | (F.col("upload_id") == F.col("owner_id")),
            F.col("status"),
        )
        .when(F.col("content_hash") == F.col("owner_hash"), "unchanged")
        .otherwise("name_taken")
    )
    joined = files.join(
        originals.selectExpr(
            "file_name", "upload_id AS owner_id", "content_hash AS owner_hash"
        ),
        "file_name",
        "left",
    )
    return joined.withColumn("status", status).select(*files.columns)


def _store_sheets(decoded: DataFrame, folder: str) -> DataFrame:
    """Materialize decoded rows to Parquet in ``folder``, keeping cell types only for worksheet reports."""
    return materialize_to_parquet(
        decoded.withColumn(
            "cell_types", F.when(is_report(LAYOUTS), F.col("cell_types"))
        ),
        folder,
    )


def _with_ingestion_status(
    files: DataFrame, unreadable_files: DataFrame, undeclared_columns: DataFrame
) -> DataFrame:
    # Mark duplicates of a corrupt workbook as unreadable too, so the name is not logged as ingested.
    provisional_status = F.coalesce("status", F.lit("landed"))
    status = F.when(
        provisional_status.isin(*COMPLETED_STATUSES) & F.col("reason").isNotNull(),
        "unreadable",
    ).otherwise(provisional_status)
    reason = F.coalesce(
        *(
            F.when(F.col("status") == name, message)
            for name, message in _STATUS_REASONS.items()
        ),
        "reason",
    )
    return (
        files.join(unreadable_files, "file_name", "left")
        .join(undeclared_columns, "file_name", "left")
        .withColumns(
            {
                "status": status,
                "reason": reason,
                "undeclared_columns": F.coalesce("undeclared_columns", F.array()),
            }
        )
    )


def _find_undeclared_columns(
    sheet_rows: DataFrame, csv_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each order export's undeclared columns and their non-empty, non-personal cells."""
    find_undeclared_in_csv = partial(undeclared_headers, table=_CSV_ORDERS_TABLE)
    header_dfs = [
        csv_orders.select(
            "file_name", find_undeclared_in_csv(parse_header_fields()).alias("header")
        )
    ]
    records = parse_csv_records(
        csv_orders,
        lambda fields: F.struct(
            find_undeclared_in_csv(fields).alias("odd"), F.size(fields).alias("width")
        ),
    )
    row_dfs = [
        records.filter("size(cells) <= header.width").withColumn(
            "header", F.col("header.odd")
        )
    ]
    for table in ("shopee_order_lines", "lazada_order_units"):
        find_undeclared_in_sheet = partial(undeclared_headers, table=table)
        layouts = ROW_EXPORTS[table]
        header_dfs.append(
            extract_header_rows(sheet_rows, layouts).select(
                "file_name", find_undeclared_in_sheet(F.col("cells")).alias("header")
            )
        )
        row_dfs.append(
            extract_data_rows(
                sheet_rows,
                layouts,
                find_undeclared_in_sheet,
                lambda header: F.size(header) > 0,
            )
        )
    cells = (
        union_by_name(
            df.select(*INPUT_ORDER, "cells", F.inline("header")) for df in row_dfs
        )
        .withColumn("value", F.get("cells", "place"))
        .filter("NOT is_personal AND value != ''")
    )
    return (
        union_by_name(header_dfs).selectExpr(
            "file_name", "header.header AS undeclared_columns"
        ),
        cells,
    )


def _tables_from_workbooks(sheet_rows: DataFrame) -> dict[str, DataFrame]:
    row_exports = {
        table: _to_landing_schema(
            extract_named_cells(sheet_rows, layouts, get_table_headers(table)),
            table,
            F.lit(True),
        )
        for table, layouts in ROW_EXPORTS.items()
    }
    is_sheet_report = is_report(LAYOUTS) & (F.col("sheet_name") != CHAT_DETAILS_SHEET)
    return row_exports | {"sheet_rows": sheet_rows.filter(is_sheet_report)}


def _tables_from_text_files(
    text_files: DataFrame, keep_tabs: bool
) -> dict[str, DataFrame]:
    kind = F.col("kind")
    order_cells = extract_named_fields(
        text_files.filter(kind == "orders"),
        get_table_headers(_CSV_ORDERS_TABLE),
        keep_tabs,
    )
    return {
        _CSV_ORDERS_TABLE: _to_landing_schema(
            order_cells, _CSV_ORDERS_TABLE, ~F.col("overlong")
        ),
        "csv_exports": text_files.filter(kind == "returns"),
        "staged_files": text_files.filter(kind == "upload").withColumnRenamed(
            "exported_at", "uploaded_at"
        ),
    }


def _to_landing_schema(df: DataFrame, table: str, is_valid: Column) -> DataFrame:
    def coalesce_aliases(column: str) -> Column:
        return F.when(
            is_valid, F.coalesce(*map(quote_name, get_header_aliases(table, column)))
        )

    return df.withColumns(
        {column: coalesce_aliases(column) for column in RAW_COLUMNS[table]}
    )


def _build_file_filters(files: DataFrame) -> dict[str, Column]:
    """Build name and ID predicates for rows from ``files`` that an interrupted run may have written.

    Predicate pushdown uses Parquet statistics and dictionaries to skip rows from earlier files.
    Above ``MAX_NAMED_FILES``, the predicates match every row and the subsequent join does the filtering.
    """
    file_keys = files.select("file_name", "upload_id").take(MAX_NAMED_FILES + 1)
    if len(file_keys) > MAX_NAMED_FILES:
        return dict.fromkeys(("file_name", "upload_id"), F.lit(True))
    in_lists = {
        "file_name": ", ".join(quote_text(row.file_name) for row in file_keys),
        "upload_id": ", ".join(f"{row.upload_id}L" for row in file_keys),
    }
    return {
        key: F.expr(f"{key} IN ({literals})" if literals else "false")
        for key, literals in in_lists.items()
    }


def _exclude_existing_rows(
    rows: DataFrame, landing: Landing, table: str, join_key: str, among: Column
) -> DataFrame:
    if not landing.has_table(table):
        return rows
    return Lookup(
        landing.table(table).filter(among).select(join_key).distinct(), [join_key]
    ).join(rows, "left_anti")


def _append(
    rows: DataFrame, table: str, landing: Landing, is_own: Mapping[str, Column]
) -> None:
    """Append new rows sorted by file name, so loading one report can skip other reports' row groups.

    Wide rows from reports with a dedicated table were already partitioned by file for parsing and
    are written as is.
    """
    columns = StructType.fromDDL(SCHEMAS[table]).names
    if has_unfinished_write(landing.spark, landing.location(table)):
        rows.select(*columns).limit(0).write.mode("append").parquet(
            landing.location(table)
        )
    sort_columns = [name for name in INPUT_ORDER if name in columns]
    join_key = "upload_id" if "upload_id" in columns else "file_name"
    new_rows = _exclude_existing_rows(
        rows, landing, table, join_key, among=is_own[join_key]
    ).select(*columns)
    clustered = (
        new_rows
        if table in RAW_COLUMNS
        else new_rows.hint("rebalance", "file_name").sortWithinPartitions(*sort_columns)
    )
    clustered.write.mode("append").parquet(landing.location(table))
