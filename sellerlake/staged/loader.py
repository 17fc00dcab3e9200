"""Load each upload into its catalog table exactly once."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlake.functions.file_names import file_period
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import last_per_group, union_by_name
from sellerlake.reports.verdicts import BAD_ROW, FILE_REJECTED, MAX_BAD_ROWS
from sellerlake.session import run_concurrently
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.staged.catalog import Catalog, CatalogTable
from sellerlake.staged.records import (
    validate_records,
    is_usable,
    repair_dates,
    split_records,
    typed_columns,
)
from sellerlake.storage import checkpoint, scratch_folder, materialize_to_parquet

logger = logging.getLogger(__name__)

# An upload is recorded in STARTED_TABLE before any of its rows are written, and in LOG_TABLE after all are.
STARTED_TABLE = "Staged_Uploads_Started"
LOG_TABLE = "Staged_Uploads"
QUARANTINE_TABLE = "Staged_Quarantine"

UPLOAD_ORDER = ("uploaded_at", "upload_id")
_LINEAGE_SCHEMA = (
    "file_name string, row_no bigint, account_id bigint, upload_id bigint, period date"
)


def create_table(warehouse: Warehouse, table: CatalogTable) -> None:
    """Create a catalog table with lineage columns if it does not exist. Log and skip invalid entries."""
    if table.problem:
        logger.error("%s, so the table's uploads fail", table.problem)
    else:
        warehouse.create(
            table.name,
            StructType([*table.schema(), *StructType.fromDDL(_LINEAGE_SCHEMA)]),
        )


def get_referenced_tables(rows: DataFrame, catalog: Catalog) -> list[CatalogTable]:
    """Return the catalog tables referenced in the ``table_name`` column."""
    names = {row.table_name for row in rows.select("table_name").distinct().collect()}
    return [table for table in catalog.tables if table.name in names]


def load_uploads(
    uploads_df: DataFrame, catalog: Catalog, warehouse: Warehouse, replace: bool = False
) -> None:
    """Repair, route, validate and write the uploads that have not been fully processed yet.

    Every upload's status is computed before any row is written. With ``replace``, the latest accepted
    upload for a file name replaces all rows stored under that name; otherwise every accepted upload
    is appended. The load is idempotent: an interrupted run can be retried without losing or duplicating rows.
    """
    uploads_df = catalog.route(uploads_df).withColumn("period", file_period())
    if warehouse.has_table(LOG_TABLE):
        uploads_df = _lookup_logged_uploads(uploads_df, warehouse, LOG_TABLE).join(
            uploads_df, "left_anti"
        )
    has_earlier_runs = warehouse.has_table(STARTED_TABLE)
    is_retry = (
        has_earlier_runs
        and _lookup_logged_uploads(uploads_df, warehouse, STARTED_TABLE).count > 0
    )
    append = partial(_append_missing_rows, warehouse) if is_retry else warehouse.append

    with scratch_folder(warehouse.spark, "staged") as folder:
        lines_df = split_records(uploads_df.drop("uploaded_at"), "table_name", "period")
        records_df = materialize_to_parquet(
            _with_reject_reason(lines_df, catalog), f"{folder}/records", "table_name"
        )
        statuses_df = checkpoint(
            _compute_upload_statuses(uploads_df, records_df, catalog)
        )
        accepted_df, write = statuses_df.filter(F.col("status") == "loaded"), append
        if replace:
            accepted_df = checkpoint(_latest_upload_per_file(accepted_df, warehouse))
        if replace and has_earlier_runs:
            write = partial(
                warehouse.replace_rows,
                replaced=Lookup(accepted_df.select("file_name"), ["file_name"]),
            )
        excluded_df = statuses_df.select("upload_id", "status").join(
            accepted_df, "upload_id", "left_anti"
        )
        excluded_lookup = Lookup(excluded_df, ["upload_id"])

        def write_table(table: CatalogTable) -> None:
            create_table(warehouse, table)
            if table.is_loadable:
                write(
                    table.name,
                    _to_typed_rows(
                        excluded_lookup.join(records_df, "left_anti"), table
                    ),
                )

        warehouse.append(STARTED_TABLE, statuses_df.select("upload_id"))
        run_concurrently(
            warehouse.spark, write_table, get_referenced_tables(statuses_df, catalog)
        )
        append(
            QUARANTINE_TABLE,
            _get_rejected_records(excluded_lookup.join(records_df, "left")),
        )
        append(LOG_TABLE, statuses_df)


def get_loadable_rows(name: str, uploads_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the typed rows that appending ``uploads_df`` would add to a table, without loading them."""
    table = catalog.table(name)
    routed_df = catalog.uploads_of(name, uploads_df).withColumn("period", file_period())
    records_df = checkpoint(
        _with_reject_reason(split_records(routed_df), Catalog([table])).drop(
            "line", "violations"
        )
    )
    rejected_df = (
        _compute_upload_statuses(routed_df, records_df, catalog)
        .filter(F.col("status") != "loaded")
        .select("upload_id")
    )
    return _to_typed_rows(
        Lookup(rejected_df, ["upload_id"]).join(records_df, "left_anti"), table
    )


def dry_run_uploads(uploads_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each upload's record counts and first validation error without loading anything."""
    routed_df = catalog.route(uploads_df)
    records_df = checkpoint(
        _with_reject_reason(split_records(routed_df), catalog).select(
            "upload_id", "line_no", "outcome", "reason", "violations"
        )
    )
    message = F.expr(
        "format_string('row %d: %s is %s', line_no, violations[0].column_name, violations[0].problem)"
    )
    first_errors_df = (
        records_df.filter(F.col("reason") == BAD_ROW)
        .groupBy("upload_id")
        .agg(F.min_by(message, "line_no").alias("first_problem"))
    )
    return (
        _compute_upload_statuses(routed_df, records_df, catalog)
        .join(first_errors_df, "upload_id", "left")
        .selectExpr(
            "table_name",
            "file_name",
            "upload_id",
            "records - dropped - bad AS good_rows",
            "bad AS bad_rows",
            "dropped AS set_aside_rows",
            "status = 'refused' AS is_refused",
            "first_problem",
        )
    )


def read_stored_lineage(
    warehouse: Warehouse, tables: Sequence[CatalogTable]
) -> list[DataFrame]:
    """Return one DataFrame per table with the ``table_name``, ``file_name`` and ``period`` of its uploaded rows."""
    return [
        warehouse.read(table.name)
        .dropna(subset="upload_id")
        .select(F.lit(table.name).alias("table_name"), "file_name", "period")
        for table in tables
    ]


def _lookup_logged_uploads(
    uploads_df: DataFrame, warehouse: Warehouse, table: str
) -> Lookup:
    """Return a lookup of the upload IDs in ``uploads_df`` that are recorded in the given control table."""
    ids_df = uploads_df.select("upload_id").join(
        warehouse.read(table), "upload_id", "left_semi"
    )
    return Lookup(ids_df, ["upload_id"])


def _append_missing_rows(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    warehouse.append_missing(
        table, rows, [key for key in ("upload_id", "row_no") if key in rows.columns]
    )


def _with_reject_reason(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Repair and validate records, adding a reject ``reason`` that is null for valid records."""
    reason = F.when(~is_usable(), F.col("outcome")).when(
        F.size("violations") > 0, BAD_ROW
    )
    return validate_records(repair_dates(lines_df), catalog).withColumn(
        "reason", reason
    )


def _compute_upload_statuses(
    uploads_df: DataFrame, records_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return each upload's ``status`` and its ``records``, ``dropped``, ``bad`` and ``loaded`` counts."""
    counts_df = records_df.groupBy("upload_id").agg(
        F.count("*").alias("records"),
        F.count_if(~is_usable()).alias("dropped"),
        F.count_if(F.col("reason") == BAD_ROW).alias("bad"),
    )
    status = (
        F.when(F.col("table_name").isNull(), "unrouted")
        .when(catalog.is_faulty(), "failed")
        .when(~catalog.is_loadable(), "skipped")
        .when(F.col("bad") > MAX_BAD_ROWS, "refused")
        .otherwise("loaded")
    )
    valid_count = F.col("records") - F.col("dropped") - F.col("bad")
    return (
        uploads_df.select("file_name", "table_name", *UPLOAD_ORDER)
        .join(counts_df, "upload_id", "left")
        .fillna(0, ["records", "dropped", "bad"])
        .withColumn("status", status)
        .withColumn(
            "loaded", F.when(F.col("status") == "loaded", valid_count).otherwise(0)
        )
    )


def _latest_upload_per_file(accepted_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the latest upload in ``accepted_df`` for each file name, unless a later one is already loaded."""
    candidate_dfs = [accepted_df.withColumn("is_new", F.lit(True))]
    if warehouse.has_table(LOG_TABLE):
        candidate_dfs.append(
            warehouse.read(LOG_TABLE).filter(F.col("status") == "loaded")
        )
    return last_per_group(
        union_by_name(candidate_dfs), ["file_name"], UPLOAD_ORDER
    ).filter("is_new")


def _to_typed_rows(records_df: DataFrame, table: CatalogTable) -> DataFrame:
    valid_df = records_df.filter(
        (F.col("table_name") == table.name) & F.col("reason").isNull()
    )
    lineage_columns = [
        "file_name",
        F.col("line_no").alias("row_no"),
        "account_id",
        "upload_id",
        "period",
    ]
    return valid_df.select(*typed_columns(table), *lineage_columns)


def _get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return records that are unusable, fail validation, or belong to an upload that was not accepted."""
    status = F.col("status")
    upload_reason = F.when(status == "refused", FILE_REJECTED).when(
        status != "loaded", status
    )
    reason = F.coalesce("reason", upload_reason)
    return (
        records_df.filter(reason.isNotNull())
        .withColumns({"reason": reason, "row_no": F.col("line_no")})
        .select(
            "upload_id",
            "file_name",
            "table_name",
            "row_no",
            "reason",
            "violations",
            "line",
        )
        .hint("rebalance")
    )
