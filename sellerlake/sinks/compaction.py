"""Compaction of the small files that repeated appends leave in a table's period partitions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sellerlake import storage
from sellerlake.session import run_concurrently
from sellerlake.sinks.warehouse import Periods, Warehouse, in_periods

TARGET_BYTES = 128 * 1024 * 1024

FileCounts = dict[dt.date | None, int]


def compact(
    warehouse: Warehouse,
    tables: Collection[str],
    periods: Periods | None = None,
    target_bytes: int = TARGET_BYTES,
) -> dict[str, FileCounts]:
    """Compact partitions with small files and return their new file counts, by table and period.

    Compacted rows are first written to a staging folder and validated against the table. The staged
    copy is kept until the overwrite completes, so an interrupted run can be retried: the retry first
    restores any missing rows. Retry before reloading any of the affected periods.
    """

    def compact_table(table: str) -> FileCounts:
        _recover_interrupted_compaction(warehouse, table)
        file_counts: FileCounts = {}
        # Compacted files compress better, so another pass may reduce the file count further.
        while target_counts := _plan_compaction(
            warehouse.read(table), periods, target_bytes
        ):
            _rewrite_partitions(warehouse, table, target_counts)
            file_counts |= target_counts
        return file_counts

    return dict(zip(tables, run_concurrently(warehouse.spark, compact_table, tables)))


def _plan_compaction(
    df: DataFrame, periods: Periods | None, target_bytes: int
) -> FileCounts:
    """Return the target file count for each period that has at least twice that many files."""
    filtered_df = df if periods is None else df.filter(in_periods(periods))
    files_df = filtered_df.select(
        "period", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    stats = files_df.groupBy("period").agg(F.count("*"), F.sum("file_size")).collect()
    return {
        period: target
        for period, count, size in stats
        if count >= 2 * (target := math.ceil(size / target_bytes))
    }


def _rewrite_partitions(
    warehouse: Warehouse, table: str, target_counts: FileCounts
) -> None:
    spark = warehouse.spark
    source_metrics = Observation()
    source_df = warehouse.read(table).filter(in_periods(target_counts))
    with storage.folder_until_success(
        spark, f"{warehouse.folder}/compaction/{table}"
    ) as folder:
        compacted_df = _repartition_for_output(source_df, target_counts).observe(
            source_metrics, *_checksums()
        )
        staged_df = storage.materialize_to_parquet(
            compacted_df, f"{folder}/rows", "period"
        )
        if staged_df.agg(*_checksums()).first().asDict() != source_metrics.get:
            raise RuntimeError(
                f"The merged files in {folder} differ from {table}, which is unchanged"
            )
        storage.make_folder(spark, f"{folder}/checked")
        warehouse.overwrite(table, _repartition_for_output(staged_df, target_counts))
        storage.make_folder(spark, f"{folder}/finished")


def _recover_interrupted_compaction(warehouse: Warehouse, table: str) -> None:
    """Restore missing rows from the staged copy if a previous run failed during the overwrite."""
    spark = warehouse.spark
    for marker in storage.glob_paths(
        spark, f"{warehouse.folder}/compaction/{table}/*/checked"
    ):
        folder = marker.removesuffix("/checked")
        if not storage.has_files(spark, f"{folder}/finished"):
            staged_df = spark.read.parquet(f"{folder}/rows").withColumn(
                "period", F.col("period").cast("date")
            )
            warehouse.create(table, staged_df.schema)
            warehouse.append(
                table, storage.checkpoint(staged_df.exceptAll(warehouse.read(table)))
            )
            storage.make_folder(spark, f"{folder}/finished")


def _repartition_for_output(df: DataFrame, target_counts: FileCounts) -> DataFrame:
    """Repartition ``df`` into one partition per output file."""
    offsets = itertools.accumulate(target_counts.values(), initial=0)
    partition_ids = (
        F.when(
            F.col("period").eqNullSafe(period),
            offset + F.pmod(F.xxhash64(F.struct("*")), F.lit(count)),
        )
        for (period, count), offset in zip(target_counts.items(), offsets)
    )
    assigned_df = df.withColumn("_file", F.coalesce(*partition_ids).cast("int"))
    return assigned_df.repartitionById(sum(target_counts.values()), "_file").drop(
        "_file"
    )


def _checksums() -> tuple[Column, Column]:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    return F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")
