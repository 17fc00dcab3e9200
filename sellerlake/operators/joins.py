"""Skew-resistant equi-joins and an as-of join: task size is independent of any single key's row count."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from sellerlake.functions.dates import epoch_seconds
from sellerlake.functions.quoting import quote_name
from sellerlake.operators.rows import all_not_null, union_by_name
from sellerlake.session import parallelism
from sellerlake.storage import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
# Maximum rows per key on each side before salting. Joining a block pair yields about a million rows.
BLOCK_ROWS = 1000


class Lookup:
    """A lookup table that is computed once, with size metrics collected during checkpointing.

    A small table is broadcast to avoid shuffling the other side. Otherwise the other side's
    skewed keys are salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        sizes = (
            _estimate_value_bytes(F.col(quote_name(field.name)), field.dataType)
            for field in rows.schema
        )
        metrics = Observation()
        self.rows = checkpoint(
            rows.observe(
                metrics,
                F.count("*").alias("rows"),
                F.sum(sum(sizes, 32)).alias("bytes"),
            )
        )
        self.keys = list(keys)
        self.count: int = metrics.get["rows"]
        self.is_small = (metrics.get["bytes"] or 0) <= BROADCAST_BYTES

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``."""
        if how == "left_anti" and not self.count:
            return rows
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting skewed keys to distribute them across tasks.

    Each side of a skewed key is split into blocks, and every left/right block pair gets its own
    salted join key. Spark's adaptive skew join is not sufficient: it cannot split the right side
    of a left join, and it detects skew by input size, whereas here it is the output that grows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Rows are assigned to blocks by content
    hash so that task retries are deterministic. Add a row number to distribute duplicate rows.
    """
    keys = list(keys)
    right = right.filter(all_not_null(keys))
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()
    # Use sort-merge for both joins: the inputs are not known to be small enough to broadcast.
    unsalted_join = left.join(right.hint("merge"), keys, how)
    skewed_keys, num_partitions = _find_skewed_keys(left, right, keys)
    if not skewed_keys.count:
        return unsalted_join

    blocks = skewed_keys.rows.hint("broadcast" if skewed_keys.is_small else "merge")
    salted_left = _salt_and_replicate(
        left, blocks, keys, "_left", "_right"
    ).repartition(num_partitions, "_salted_key")
    salted_right = _salt_and_replicate(
        right, blocks, keys, "_right", "_left"
    ).repartition(num_partitions, "_salted_key")
    salted_right = salted_right.drop(*keys, "_left_blocks", "_right_blocks")
    joined = salted_left.join(
        salted_right.withColumn("_matched", F.lit(True)).hint("merge"),
        "_salted_key",
        how,
    )
    if how == "left":
        # A key with multiple right blocks always has matches, so drop unmatched rows caused by empty blocks.
        joined = joined.filter(
            F.col("_matched").isNotNull() | (F.col("_right_blocks") == 1)
        )
    return joined.select(*map(quote_name, unsalted_join.columns))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: dt.timedelta,
) -> DataFrame:
    """Left join each row to the latest right row for its key at or before its time, within ``tolerance``.

    ``right`` must be unique by key and timestamp. Timestamps are bucketed into intervals of length
    ``tolerance`` and only distinct timestamps are probed, so a window partition covers two buckets
    with at most one row per second per side, regardless of key skew.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    time_bucket = F.floor(F.col("_second") / max(tolerance_seconds, 1))
    value_columns = [name for name in right.columns if name != key]
    candidates = right.filter(all_not_null([key, right_time])).select(
        key,
        epoch_seconds(F.col(right_time)).alias("_second"),
        F.struct(*value_columns).alias("_match"),
    )
    probes = (
        left.filter(all_not_null([key, left_time])).select(key, left_time).distinct()
    )
    probes = probes.withColumn("_second", epoch_seconds(F.col(left_time)))
    timeline = union_by_name(
        [
            candidates.withColumn(
                "_span", F.explode(F.array(time_bucket, time_bucket + 1))
            ),
            probes.withColumn("_span", time_bucket),
        ]
    )
    lookback_window = (
        Window.partitionBy(key, "_span")
        .orderBy("_second", F.col("_match").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lag_seconds = F.col("_second") - epoch_seconds(F.col("_match")[right_time])
    matches = (
        timeline.withColumn(
            "_match", F.last("_match", ignorenulls=True).over(lookback_window)
        )
        .filter(F.col(left_time).isNotNull() & (lag_seconds <= tolerance_seconds))
        .select(key, left_time, "_match.*")
    )
    return Lookup(matches, [key, left_time]).join(left, "left")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's broadcast size in bytes, erring on the high side."""
    if isinstance(kind, (StringType, BinaryType)):
        num_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        num_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, IntegerType):
        num_bytes = F.array_size(value).cast("long") * 8
    elif isinstance(kind, ArrayType):
        num_bytes = F.aggregate(
            value,
            F.expr("0L"),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        num_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        num_bytes += _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    else:
        num_bytes = F.lit(0)
    return F.coalesce(num_bytes, F.expr("0L")) + 24


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[Lookup, int]:
    """Return the skewed keys with their block counts per side, and the partition count for the join."""

    def block_count(side: str) -> Column:
        return F.greatest(F.ceil(F.col(f"{side}_rows") / BLOCK_ROWS), F.lit(1)).alias(
            f"{side}_blocks"
        )

    is_left = F.col("_is_left")
    metrics = Observation()
    estimated_rows = (F.col("_left_rows") + 1.0) * (F.col("_right_rows") + 1.0) - 1
    counts = (
        union_by_name(
            df.select(*keys, F.lit(flag).alias("_is_left"))
            for df, flag in ((left, True), (right, False))
        )
        .groupBy(*keys)
        .agg(
            F.count_if(is_left).alias("_left_rows"),
            F.count_if(~is_left).alias("_right_rows"),
        )
        .observe(metrics, F.sum(estimated_rows).alias("rows"))
        .filter(F.greatest("_left_rows", "_right_rows") > BLOCK_ROWS)
    )
    skewed = Lookup(
        counts.select(
            F.struct(*keys).alias("_key"), block_count("_left"), block_count("_right")
        ),
        ["_key"],
    )
    return skewed, parallelism(
        left.sparkSession, rows=int(metrics.get["rows"]) if skewed.count else 0
    )


def _salt_and_replicate(
    rows: DataFrame, skewed_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row into one block on its own side and replicate it for every block on the other side."""
    row_hash = F.xxhash64(*map(quote_name, rows.columns))
    # Struct equality is null-safe for fields, so skewed null keys are salted like any other key.
    salted = (
        rows.join(skewed_keys, F.struct(*keys) == F.col("_key"), "left")
        .fillna(1, ["_left_blocks", "_right_blocks"])
        .withColumn(f"{own}_block", F.pmod(row_hash, F.col(f"{own}_blocks")))
        .withColumn(
            f"{other}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)),
        )
    )
    # Cast every field to nullable: a nullability mismatch between the sides would cause an extra shuffle.
    key_columns = [*keys, "_left_block", "_right_block"]
    salted_key = F.struct(*key_columns).cast(
        salted.select(*key_columns).schema.toNullable()
    )
    return salted.withColumn("_salted_key", salted_key).drop(
        "_key", "_left_block", "_right_block"
    )
