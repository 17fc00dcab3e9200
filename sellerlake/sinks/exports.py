"""Newline-delimited JSON exports, partitioned by period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import create_small_df
from sellerlake.sinks.warehouse import Periods, period_folder
from sellerlake.storage import checkpoint, glob_paths, qualify_path

# JSON lines repeat every field name, so even the fastest compression level shrinks them severalfold.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Gzip files are not splittable (one task reads each file), so cap their size.
LINES_PER_GZIP_FILE = 100_000


def export_periods(
    rows: DataFrame,
    folder: str,
    order: Sequence[Column | str] = (),
    replaced: Periods = (),
    split_by: Sequence[str] = (),
    compressed: bool = False,
) -> DataFrame:
    """Write ``rows`` as JSON lines, including null fields, and return a DataFrame of the full export.

    Overwrites the periods present in ``rows`` and those in ``replaced``, even if they have no new
    rows. Other periods are unchanged. ``order`` sorts each period across its files, which are written
    in parallel and ordered by file name. ``split_by`` lists subpartition columns, which must hold
    low-cardinality strings that need no path escaping. ``compressed`` enables gzip.
    """
    spark = rows.sparkSession
    partition_cols = ["period", *split_by]
    observation = Observation()
    options = {**_GZIP, "maxRecordsPerFile": LINES_PER_GZIP_FILE} if compressed else {}
    if order:
        rows = rows.repartitionByRange("period", *order).sortWithinPartitions(
            *partition_cols, *order
        )
    (
        rows.observe(
            observation, F.collect_set(F.struct(*partition_cols)).alias("partitions")
        )
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", ignoreNullFields=False, **options)
        .partitionBy(*partition_cols)
        .json(folder)
    )
    folder = qualify_path(spark, folder)
    written_paths = set()
    for period, *split_values in observation.get["partitions"]:
        written_paths.add(
            "/".join(
                [
                    period_folder(folder, period),
                    *map("{}={}".format, split_by, split_values),
                ]
            )
        )
    for period in {
        *replaced,
        *(partition[0] for partition in observation.get["partitions"]),
    }:
        for stale_path in (
            set(
                glob_paths(
                    spark, period_folder(folder, period) + "/*=*" * len(split_by)
                )
            )
            - written_paths
        ):
            create_small_df(spark, "line string").write.mode("overwrite").text(
                stale_path
            )
    return spark.read.schema(rows.schema).json(folder, mode="FAILFAST")


def with_position(export_df: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based line number within each period, to an export read from files.

    Lines are numbered within each file split and offset by the line count of the preceding splits,
    which avoids shuffling them. The only window function runs over one row per split.
    """
    split_keys = ["_file", "_offset"]
    lines_df = checkpoint(
        export_df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_offset"),
            F.monotonically_increasing_id().alias("_line"),
        )
    )
    # Part numbers can exceed five digits, so sort by path length first.
    cumulative_window = Window.partitionBy("period").orderBy(
        F.length("_file"), *split_keys
    )
    offsets_df = (
        lines_df.groupBy("period", *split_keys)
        .agg(F.count("*").alias("lines"), F.max("_line").alias("last"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("_shift"),
        )
    )
    position = (F.col("_line") + F.col("_shift")).alias("position")
    return (
        Lookup(offsets_df, split_keys)
        .join(lines_df)
        .select(*export_df.columns, position)
    )
