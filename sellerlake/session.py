"""Spark session setup and helpers for running several Spark actions from one application."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8
# Target input size per task: compressed file bytes, or rows when the row count is known.
TASK_BYTES = 32 * 1024 * 1024
TASK_ROWS = 2_000_000

# Tuning only: job results do not depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time to build a wide report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Whole-stage codegen fuses a wide report's parsers into one method that is too large for the JVM to compile.
WIDE_ROWS = {"spark.sql.codegen.maxFields": "20"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("sellerlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession, *, file_bytes: int = 0, rows: int = 0) -> int:
    """Return the partition count for the given data size.

    The minimum is ``spark.sql.shuffle.partitions`` if set, otherwise one partition per core.
    Adaptive query execution coalesces partitions by byte size, so pass this count to a shuffle
    when the next stage is expensive relative to its input, as in parsing or a many-to-many join.
    """
    min_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(
        min_partitions, math.ceil(file_bytes / TASK_BYTES), math.ceil(rows / TASK_ROWS)
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from its file listing. Sources of unknown size count as 0."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        leaf.relation().sizeInBytes()
        for leaf in relations
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < sys.maxsize)


def estimate_partitions(rows: DataFrame) -> int:
    """Return the :func:`parallelism` for the total input file size of ``rows``."""
    return parallelism(rows.sparkSession, file_bytes=estimate_input_bytes(rows))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that jobs on small tables share the cluster.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
