"""Row numbers and running totals for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sellerlake.operators.joins import Lookup
from sellerlake.session import parallelism
from sellerlake.storage import checkpoint

# Maximum group size to sort in a single task.
WINDOW_ROWS = 50_000


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute a running total of each measure, partitioned by ``keys`` and sorted by ``order``.

    For a measure named ``n``, column ``n`` is the cumulative sum through the current row and ``n_total``
    is the group total. A constant measure of 1 therefore gives the row number and group size.
    ``order`` must have no ties within a group, and keys and measures must not be null.

    Small groups use a window function. Skewed groups are range-partitioned, and each partition
    is offset by the sum of the preceding partitions.
    """
    if not keys:
        all_rows = Lookup(rows.withColumn("_all", F.lit(0)), ["_all"])
        return _range_partitioned_running_totals(
            all_rows.rows, all_rows.count, ["_all"], order, measures
        ).drop("_all")
    skewed_counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > WINDOW_ROWS)
    )
    metrics = Observation()
    skewed_keys = Lookup(
        skewed_counts.observe(metrics, F.sum("_rows").alias("rows")).drop("_rows"), keys
    )
    if not skewed_keys.count:
        return _windowed_running_totals(rows, keys, order, measures)
    unskewed_df = _windowed_running_totals(
        skewed_keys.join(rows, "left_anti").select(*rows.columns), keys, order, measures
    )
    skewed_df = _range_partitioned_running_totals(
        skewed_keys.join(rows, "left_semi"), metrics.get["rows"], keys, order, measures
    )
    return unskewed_df.unionByName(skewed_df)


def _windowed_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *(
            F.sum(measure).over(cumulative_window).alias(name)
            for name, measure in measures.items()
        ),
        *(
            F.sum(measure).over(full_window).alias(f"{name}_total")
            for name, measure in measures.items()
        ),
    )


def _range_partitioned_running_totals(
    rows: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep partition IDs stable for downstream steps.
    num_partitions = parallelism(rows.sparkSession, rows=row_count)
    partitioned = checkpoint(
        rows.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    # Aggregate to at most one row per group and partition.
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(m).alias(f"_{n}") for n, m in measures.items())
    )
    offsets = _windowed_running_totals(
        subtotals, keys, ["_slice"], {n: F.col(f"_{n}") for n in measures}
    ).select(
        *partition_keys,
        *(
            (F.col(name) - F.col(f"_{name}")).alias(f"_{name}_before")
            for name in measures
        ),
        *(f"{name}_total" for name in measures),
    )
    colocated = partitioned.repartitionById(num_partitions, "_slice")
    local_totals = _windowed_running_totals(
        colocated, partition_keys, order, measures
    ).drop(*(f"{n}_total" for n in measures))
    return (
        Lookup(offsets, partition_keys)
        .join(local_totals)
        .select(
            *rows.columns,
            *(
                (F.col(name) + F.col(f"_{name}_before")).alias(name)
                for name in measures
            ),
            *(f"{name}_total" for name in measures),
        )
    )
