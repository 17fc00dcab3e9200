"""Partitioned text exports for large numbers of small files, one folder per file."""

from __future__ import annotations

import itertools
import os
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.joins import Lookup
from sellerlake.session import estimate_partitions
from sellerlake.storage import make_folder, qualify_path

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_NAME = "part-00000.txt"


def write_line_files(
    df: DataFrame, folder: str, keys: Sequence[str], order_by: str
) -> None:
    """Overwrite each key's partition with its ``line`` values, sorted by ``order_by``.

    Other partitions are unchanged. For string or integer keys, the layout matches
    ``partitionBy(*keys).text(folder)``. On a mounted file system, Spark's writer may spawn several
    processes per file and commits partitions sequentially, so each task instead writes temporary
    files and renames them once complete. Falls back to Spark's writer for other storage and for
    partitions that contain other part files. ``df`` may be evaluated twice, so materialize it first.
    """
    spark = df.sparkSession
    num_partitions = estimate_partitions(df)
    folder = qualify_path(spark, folder)

    def repartition_and_sort(lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys, order_by)
            .select(*keys, "line")
        )

    if folder.startswith("file:"):
        make_folder(spark, folder)
        write_files = partial(_write_partition_files, folder.removeprefix("file:"))
        encoded_df = repartition_and_sort(df).withColumn(
            "line", F.col("line").cast("binary")
        )
        skipped_df = encoded_df.mapInArrow(write_files, df.select(*keys).schema)
        skipped_keys = Lookup(
            skipped_df.select(F.struct(*keys).alias("_folder")), ["_folder"]
        )
        if not skipped_keys.count:
            return
        df = skipped_keys.join(df.withColumn("_folder", F.struct(*keys)), "left_semi")
    repartition_and_sort(df).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*keys).text(folder)


def _write_partition_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per run of equal keys. Skip and yield keys whose folder contains other part files."""
    for key, runs in itertools.groupby(
        _split_batches_by_key(batches), lambda run: run.slice(0, 1).drop_columns("line")
    ):
        partition_path = Path(
            root, *itertools.starmap(_partition_folder_name, key.to_pylist()[0].items())
        )
        partition_path.mkdir(parents=True, exist_ok=True)
        if any(
            name != PART_NAME and not name.startswith(".")
            for name in os.listdir(partition_path)
        ):
            yield key
            continue
        temp_path = partition_path / f".{uuid.uuid4().hex}"
        with temp_path.open("wb") as file:
            file.writelines(
                line + b"\n" for run in runs for line in run["line"].to_pylist()
            )
        temp_path.replace(partition_path / PART_NAME)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of consecutive rows with the same key."""
    for batch in batches:
        start = 0
        for _, run in itertools.groupby(
            zip(*batch.drop_columns("line").to_pydict().values())
        ):
            length = sum(1 for _ in run)
            yield batch.slice(start, length)
            start += length


def _partition_folder_name(column: str, value: str | int | None) -> str:
    """Return the escaped Hive-style partition folder name that Spark's readers expect."""
    text = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
    return f"{column}=" + re.sub(
        r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        text,
    )
