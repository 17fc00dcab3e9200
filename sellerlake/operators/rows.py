"""DataFrame helpers for filtering, unions and selecting one row per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sellerlake.functions.quoting import quote_name

# Sort keys for input order and export order.
INPUT_ORDER = ("file_name", "row_no")
EXPORT_ORDER = ("exported_at", "file_name", "row_no")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, which avoids Python workers on the executors."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def repartition_small_scan(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition a scan by ``order`` if it has too few input splits for the available cores.

    Exports are highly compressed, so a single split can be slow to parse. Inputs with enough
    partitions to utilize the cluster are returned unchanged, without a shuffle.
    """
    if df.rdd.getNumPartitions() * 2 > df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartitionByRange(*order)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{quote_name(name)} IS NOT NULL" for name in columns))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without evaluating the parsing expressions twice.

    Predicate pushdown moves a regular filter below the projection by inlining the parsing expressions.
    Exploding an array that is non-null only for matching rows is equivalent and is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row of each group by ``order``, along with group-level ``aggregates``.

    Uses an aggregation rather than a window, so each task shuffles only one row per group.
    """
    return _select_row_per_group(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order)), aggregates
    )


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row of each group by ``order``. See :func:`first_per_group`."""
    return _select_row_per_group(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order)), aggregates
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.expr(
        f"struct({', '.join(quote_name(name) for name in df.columns if name not in keys)})"
    )


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(row_selector.alias("_picked"), *aggregates)
    return aggregated.select("*", "_picked.*").drop("_picked")
