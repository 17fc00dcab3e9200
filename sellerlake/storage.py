"""Helpers for keeping intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate results.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="sellerlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = new_folder(spark, purpose)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def folder_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under ``parent`` and delete it only if the block succeeds."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    make_folder(spark, folder)
    yield folder
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist, on any Hadoop-compatible file system."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob matches any file or folder, on any Hadoop-compatible file system."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def has_unfinished_write(spark: SparkSession, folder: str) -> bool:
    """Return whether an interrupted write left task output in ``folder``, which the next write would commit."""
    return has_files(spark, f"{folder}/_temporary")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve a possibly relative path to a fully qualified URI."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, folder: str, *partition_by: str
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back.

    Unlike a checkpoint, the result supports column and partition pruning, and its size is measured
    rather than estimated, so estimation errors do not compound across loop iterations.
    """
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions in the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
