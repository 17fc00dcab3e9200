"""Streaming ingestion of staged JSON uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.file_names import file_period
from sellerlake.operators.rows import union_by_name
from sellerlake.sources.landing import Landing
from sellerlake.staged import loader
from sellerlake.staged.catalog import Catalog
from sellerlake.streaming.runner import StreamJob


def staged_arrivals(catalog: Catalog) -> StreamJob:
    """Build the job that loads uploads as they arrive. The loader's log makes it idempotent."""
    return StreamJob(
        "staged_arrivals",
        {"staged_files": ["*"]},
        lambda uploads: uploads,
        lambda warehouse, uploads, batch_id: loader.load_uploads(
            uploads, catalog, warehouse
        ),
    )


def stream_staged_arrivals(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream uploads into their tables, and count uploads and stored rows per table and period."""
    catalog = Catalog.read(Landing(spark, landing_dir).table("table_catalog"))
    warehouse = staged_arrivals(catalog).replay(spark, landing_dir, warehouse_dir)
    status = F.col("status")
    processed_uploads = warehouse.read(loader.LOG_TABLE).filter(
        status.isin("loaded", "refused")
    )
    lineage_dfs = loader.read_stored_lineage(
        warehouse, loader.get_referenced_tables(processed_uploads, catalog)
    )
    return (
        union_by_name(
            [processed_uploads.withColumn("period", file_period()), *lineage_dfs]
        )
        .groupBy("table_name", "period")
        .agg(
            F.count_if(status == "loaded").alias("loaded_uploads"),
            F.count_if(status == "refused").alias("refused_uploads"),
            F.count_if(status.isNull()).alias("row_count"),
        )
    )
