"""Batch jobs that process staged uploads in the landing zone."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sellerlake.functions.file_names import file_stem
from sellerlake.operators.rows import create_small_df, union_by_name
from sellerlake.sinks.line_files import write_line_files
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.staged import loader, records
from sellerlake.staged.catalog import REQUIRED, Catalog, CatalogTable

ADS_TABLE = "Shopee_Ads_Fee"
PARCEL_TABLE = "Parcel_Scan"
REPAIRS_TABLE = "Staged_Date_Repairs"
REJECTS_TABLE = "Staged_Date_Rejects"
VIOLATIONS_TABLE = "Staged_Violations"
UNROUTED_TABLE = "Staged_Unrouted_Uploads"

_COLUMN_LIST = "table_name string, position bigint, column_name string, column_type string, required boolean"


def read_staged(landing: Landing) -> tuple[DataFrame, Catalog]:
    """Read the staged uploads and the catalog used to load them."""
    return landing.table("staged_files"), Catalog.read(landing.table("table_catalog"))


def staged_file_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each upload to its table, allowing up to ten bad records each, and return the load statuses.

    Files are not deduplicated: a file sent twice counts as two uploads and is stored twice.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader.load_uploads(*read_staged(Landing(spark, landing_dir)), warehouse)
    return warehouse.read(loader.LOG_TABLE).select(
        "upload_id",
        "file_name",
        "table_name",
        "status",
        "records",
        "dropped",
        "bad",
        "loaded",
    )


def staged_file_replace(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load uploads so that a corrected or resent file replaces its earlier rows.

    Return the latest loaded upload for each file name, with its row count in the target table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    uploads_df, catalog = read_staged(Landing(spark, landing_dir))
    loader.load_uploads(uploads_df, catalog, warehouse, replace=True)
    loaded_df = warehouse.read(loader.LOG_TABLE).filter(F.col("status") == "loaded")
    lineage_dfs = loader.read_stored_lineage(
        warehouse, loader.get_referenced_tables(loaded_df, catalog)
    )
    return (
        union_by_name([loaded_df, *lineage_dfs])
        .groupBy("file_name", "table_name")
        .agg(
            F.max_by("upload_id", F.struct(*loader.UPLOAD_ORDER)).alias("upload_id"),
            F.count_if(F.col("status").isNull()).alias("row_count"),
            (F.count("status") - 1).alias("replaced_uploads"),
        )
    )


def shopee_ads_fee_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load advertising fee uploads, repairing day-first dates, and return the table."""
    landing = Landing(spark, landing_dir)
    fees_df = _load_table(ADS_TABLE, landing, Warehouse(spark, warehouse_dir))
    return fees_df.selectExpr(
        "upload_id",
        "row_no AS line_no",
        "account_id",
        "date",
        "ads_credit_type",
        "amount",
        "remark",
    )


def nested_record_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load parcel scans and return the table with its nested structs flattened."""
    scans_df = _load_table(
        PARCEL_TABLE, Landing(spark, landing_dir), Warehouse(spark, warehouse_dir)
    )
    return scans_df.selectExpr(
        "upload_id",
        "row_no AS line_no",
        "scan_id",
        "date",
        "parcel.package_id",
        "parcel.weight",
        "parcel.size.length",
        "parcel.size.width",
    )


def staged_date_repair(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite each upload with ISO dates and without malformed lines, and return each line's outcome.

    Usable lines are written under ``exports/repaired``, partitioned by file stem (report and month)
    and then by upload. The rest go to ``Staged_Date_Rejects``. ``Staged_Date_Repairs`` stores every
    line with its upload's file name and account.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    repaired_df = records.repair_dates(
        records.split_records(Landing(spark, landing_dir).table("staged_files"))
    )
    columns = ["upload_id", "line_no", "outcome", "date"]
    line = records.repaired_line().alias("line")
    warehouse.overwrite(
        REPAIRS_TABLE, repaired_df.select(*columns, "file_name", "account_id", line)
    )
    lines_df = warehouse.read(REPAIRS_TABLE)
    warehouse.overwrite(
        REJECTS_TABLE, lines_df.filter(~records.is_usable()).drop("date")
    )
    usable_df = lines_df.filter(records.is_usable()).withColumn("file", file_stem())
    write_line_files(
        usable_df, warehouse.export_folder("repaired"), ["file", "upload_id"], "line_no"
    )
    return lines_df.select(*columns)


def staged_record_quarantine(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every schema violation so that senders can fix their files."""
    uploads_df, catalog = read_staged(Landing(spark, landing_dir))
    loadable_df = catalog.route(uploads_df).filter(catalog.is_loadable())
    validated_df = records.validate_records(
        records.repair_dates(records.split_records(loadable_df)), catalog
    )
    violations_df = validated_df.select(
        "upload_id", "line_no", F.inline_outer("violations"), "table_name", "line"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite(VIOLATIONS_TABLE, violations_df.dropna(subset="problem"))
    return warehouse.read(VIOLATIONS_TABLE).select(
        "upload_id", "line_no", "column_name", "table_name", "problem", "line"
    )


def warehouse_table_setup(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the target tables for the staged uploads and list their columns as created.

    Uploads that match no table are written to ``Staged_Unrouted_Uploads``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    uploads_df, catalog = read_staged(Landing(spark, landing_dir))
    routed_df = catalog.route(uploads_df.drop("content"))
    warehouse.overwrite(
        UNROUTED_TABLE,
        routed_df.filter(F.col("table_name").isNull()).drop("table_name"),
    )
    upload_counts_df = routed_df.groupBy("table_name").agg(
        F.count("*").alias("uploads")
    )
    columns = []
    for table in loader.get_referenced_tables(upload_counts_df, catalog):
        loader.create_table(warehouse, table)
        if not table.problem:
            columns += _describe_created_columns(
                table, warehouse.read(table.name).schema
            )
    return create_small_df(spark, _COLUMN_LIST, columns).join(
        upload_counts_df, "table_name"
    )


def _load_table(name: str, landing: Landing, warehouse: Warehouse) -> DataFrame:
    uploads_df, catalog = read_staged(landing)
    table = catalog.table(name)
    loader.create_table(warehouse, table)
    loader.load_uploads(
        catalog.uploads_of(name, uploads_df), Catalog([table]), warehouse
    )
    return warehouse.read(name)


def _describe_created_columns(
    table: CatalogTable, stored_schema: StructType
) -> Iterator[tuple]:
    for position, spec in enumerate(table.columns):
        field = reduce(
            _get_child_field,
            spec.name.split("."),
            StructField(table.name, stored_schema),
        )
        type_name = (
            "struct"
            if isinstance(field.dataType, StructType)
            else field.dataType.simpleString()
        )
        yield table.name, position, spec.name, type_name, spec.mode == REQUIRED


def _get_child_field(record: StructField, name: str) -> StructField:
    """Look up a struct field by name, case-insensitively as Spark does."""
    for field in record.dataType:
        if field.name.lower() == name.lower():
            return field
    raise LookupError(f"The stored {record.name} lacks the declared column {name}")
