"""Incremental, file-level loading of reports that arrive during the month: weekly videos and shipments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.file_names import file_period
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import INPUT_ORDER, create_small_df, union_by_name
from sellerlake.plans import exports, tiktok
from sellerlake.plans.loader import LoadSpec, group_by_source, prepare
from sellerlake.session import WIDE_ROWS, run_concurrently, session_defaults
from sellerlake.sinks.warehouse import Periods, Warehouse, in_periods
from sellerlake.sources.landing import Landing

FILE_LOADS = (
    exports.OUTBOUND,
    tiktok.ACCOUNT_VIDEOS,
    tiktok.PRODUCT_VIDEOS,
    tiktok.AFFILIATE_VIDEOS,
)
FILE_TABLES = tuple(table for load in FILE_LOADS for table in load.tables)
PROCESSED_FILES_TABLE = "Taken_Files"

_FILE_KEY = ["table_name", "file_name"]
_PROCESSED_FILE_SCHEMA = "table_name string, file_name string, run_no bigint"


def load_new_files(
    landing: Landing,
    warehouse: Warehouse,
    tables: Collection[str] = FILE_TABLES,
    files: Collection[str] | None = None,
    arrived_before: dt.date | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Append the rows of unprocessed files to ``tables``, and return those files.

    Files are filtered by the landing zone's periods, ``files`` and ``arrived_before``. Once loaded or
    rejected, a file is marked as processed under ``run_no``, which defaults to the next run number.
    The load is idempotent, so an interrupted run can be retried safely. The shipments export is
    rewritten for the months that received a new file.
    """
    spark = landing.spark
    warehouse.create(
        PROCESSED_FILES_TABLE, create_small_df(spark, _PROCESSED_FILE_SCHEMA).schema
    )
    processed_df = warehouse.read(PROCESSED_FILES_TABLE)
    pending_df = _list_landed_files(landing, tables).join(
        processed_df, _FILE_KEY, "left_anti"
    )
    if files is not None:
        pending_df = pending_df.filter(F.col("file_name").isin(list(files)))
    if arrived_before:
        pending_df = pending_df.filter(F.to_date("arrived_at") < arrived_before)
    run_no = run_no or (processed_df.agg(F.max("run_no")).first()[0] or 0) + 1
    new_files = Lookup(
        pending_df.select(*_FILE_KEY, F.lit(run_no).cast("long").alias("run_no")),
        _FILE_KEY,
    )
    table_periods = (
        new_files.rows.select("table_name", file_period()).distinct().collect()
    )

    def load_pending_files(load: LoadSpec) -> None:
        if periods := {
            period for table, period in table_periods if table in load.tables
        }:
            _load(load, landing, warehouse, new_files, periods)

    with session_defaults(spark, WIDE_ROWS):
        run_concurrently(spark, load_pending_files, FILE_LOADS)
    if new_files.count:
        warehouse.append(PROCESSED_FILES_TABLE, new_files.rows)
    return new_files.rows


def read_processed_files(warehouse: Warehouse) -> DataFrame:
    """Return every processed file with its ``period``, ``run_no`` and target table row count (``rows_stored``)."""
    stored_dfs = (
        warehouse.read(table).select(F.lit(table).alias("table_name"), "file_name")
        for table in FILE_TABLES
        if warehouse.has_table(table)
    )
    return (
        union_by_name([warehouse.read(PROCESSED_FILES_TABLE), *stored_dfs])
        .groupBy(*_FILE_KEY)
        .agg(
            F.min("run_no").alias("run_no"),
            F.count_if(F.col("run_no").isNull()).alias("rows_stored"),
        )
        .dropna(subset="run_no")
        .select(*_FILE_KEY, file_period().alias("period"), "run_no", "rows_stored")
    )


def _list_landed_files(landing: Landing, tables: Collection[str]) -> DataFrame:
    """List each landed file with its target table. Its arrival time is the latest ``exported_at`` of its rows."""
    dfs = [
        create_small_df(
            landing.spark,
            "table_name string, file_name string, arrived_at timestamp_ntz",
        )
    ]
    for loads in group_by_source(
        load for load in FILE_LOADS if landing.has_table(load.source)
    ):
        files_df = (
            landing.table(loads[0].source)
            .groupBy("file_name")
            .agg(F.max("exported_at").alias("arrived_at"))
        )
        dfs.append(
            files_df.withColumn(
                "table_name", F.coalesce(*(load.table_name() for load in loads))
            )
        )
    return union_by_name(dfs).filter(F.col("table_name").isin(list(tables)))


def _load(
    load: LoadSpec,
    landing: Landing,
    warehouse: Warehouse,
    new_files: Lookup,
    periods: Periods,
) -> None:
    filtered_landing = landing if None in periods else replace(landing, periods=periods)
    source_df = new_files.join(
        filtered_landing.table(load.source).withColumn("table_name", load.table_name()),
        "left_semi",
    )
    with prepare(
        load, landing, warehouse, source=source_df.drop("table_name")
    ) as batch:
        batch.store(
            partial(
                warehouse.append_missing, keys=INPUT_ORDER, among=in_periods(periods)
            )
        )
    if load is exports.OUTBOUND:
        exports.export_shipments(
            warehouse.read(load.tables[0]).filter(in_periods(periods)),
            warehouse,
            periods,
        )
