"""The monthly run: transform, stage and load every monthly table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.rows import create_small_df, union_by_name
from sellerlake.plans import dimensions, lazada, shopee, tiktok
from sellerlake.plans.loader import (
    TABLE_PERIOD_SCHEMA,
    LoadBatch,
    LoadSpec,
    group_by_source,
    get_landed_periods,
    prepare,
)
from sellerlake.reports.verdicts import MAX_BAD_ROWS
from sellerlake.session import (
    WIDE_ROWS,
    run_concurrently,
    estimate_input_bytes,
    session_defaults,
)
from sellerlake.sinks.exports import export_periods
from sellerlake.sinks.warehouse import Periods, Warehouse, in_periods
from sellerlake.sources.landing import Landing

logger = logging.getLogger(__name__)

# Schedule the largest loads first, so that smaller ones can use spare capacity while they run.
MONTHLY_LOADS = (
    shopee.ORDERS,
    lazada.ORDERS,
    tiktok.ORDERS,
    shopee.CHAT_DETAILS,
    tiktok.RETURNS,
    shopee.RETURNS,
    lazada.RETURNS,
    shopee.PRODUCTS,
    lazada.PRODUCTS,
    lazada.KEY_METRICS,
    lazada.CHATS,
    shopee.CHAT_METRICS,
    shopee.KEY_METRICS,
    shopee.SALES_OVERVIEW,
    shopee.TRAFFIC,
    tiktok.KEY_METRICS,
    dimensions.PRODUCTS,
)
MONTHLY_TABLES = tuple(table for load in MONTHLY_LOADS for table in load.tables)
# JSON is about 40x the size of the landed data, so staging files are gzipped above this input size.
PLAIN_STAGE_BYTES = 256 * 1024


def monthly_load_run(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    tables: Collection[str] = MONTHLY_TABLES,
    periods: Collection[dt.date] | None = None,
    staging_dir: str | None = None,
    replace: bool = False,
    max_bad_rows: int = MAX_BAD_ROWS,
) -> DataFrame:
    """Validate and stage each monthly table's rows as JSON Lines, then load the valid rows into the warehouse.

    Opens the landing zone and the warehouse, then delegates to :func:`load_months`.
    """
    landing = Landing(spark, landing_dir, periods)
    warehouse = Warehouse(spark, warehouse_dir)
    return load_months(landing, warehouse, tables, staging_dir, replace, max_bad_rows)


def load_months(
    landing: Landing,
    warehouse: Warehouse,
    tables: Collection[str] = MONTHLY_TABLES,
    staging_dir: str | None = None,
    replace: bool = False,
    max_bad_rows: int = MAX_BAD_ROWS,
) -> DataFrame:
    """Load the landing zone's periods into ``tables``. Each row is written to staging, then to the warehouse.

    Rows are appended, so reloading a month creates duplicates. With ``replace``, the periods are
    overwritten in both the target and quarantine tables. A file with more than ``max_bad_rows`` bad
    rows is rejected. If a table or one of its required exports fails, the table keeps its existing
    rows and is reported as failed while the other tables continue. Only periods staged by this run
    are loaded.

    Returns one row per table and period with a source file: ``status`` (``loaded``, ``empty`` or
    ``failed``) and ``rows_loaded``, the table's row count for the period after the load. A table that
    fails without any known file is reported with a null period.
    """
    if unknown_tables := set(tables).difference(MONTHLY_TABLES):
        raise ValueError(f"Not monthly tables: {sorted(unknown_tables)}")
    run = _MonthlyRun(
        landing,
        warehouse,
        tables,
        staging_dir or warehouse.export_folder("staging"),
        replace,
    )
    loads = [
        load.allowing(max_bad_rows) for load in MONTHLY_LOADS if run.tables_of(load)
    ]
    with session_defaults(landing.spark, WIDE_ROWS):
        run_concurrently(landing.spark, run.load_source, group_by_source(loads))
    return run.summary()


@dataclass(frozen=True)
class _MonthlyRun:
    """State of one monthly run. Tracks each table's landed periods and which tables loaded successfully."""

    landing: Landing
    warehouse: Warehouse
    tables: Collection[str]
    staging: str
    replace: bool
    delivered: dict[str, Periods] = field(default_factory=dict)
    loaded: list[str] = field(default_factory=list)

    def tables_of(self, load: LoadSpec) -> list[str]:
        """Return the load's target tables that are selected for this run."""
        return [table for table in load.tables if table in self.tables]

    def load_source(self, loads: Sequence[LoadSpec]) -> None:
        """Run the loads that share one landing table."""
        with _continue_on_error(f"read {loads[0].source}"):
            self.delivered.update(get_landed_periods(loads, self.landing))
            run_concurrently(self.landing.spark, self._load, loads)

    def summary(self) -> DataFrame:
        """Return the status and warehouse row count for each table and period that had a source file."""
        expected = [
            (table, period)
            for table in self.tables
            for period in self._reported_periods(table)
        ]
        stored_dfs = (
            self.warehouse.read(table)
            .filter(in_periods(self._reported_periods(table)))
            .select(
                F.lit(table).alias("table_name"),
                "period",
                F.lit(True).alias("is_stored"),
            )
            for table in self.loaded
        )
        status = (
            F.when(~F.col("table_name").isin(self.loaded), "failed")
            .when(F.count_if("is_stored") > 0, "loaded")
            .otherwise("empty")
        )
        expected_df = create_small_df(
            self.landing.spark, TABLE_PERIOD_SCHEMA, expected
        ).withColumn("is_stored", F.lit(False))
        grouped = union_by_name([expected_df, *stored_dfs]).groupBy(
            "table_name", "period"
        )
        return grouped.agg(
            status.alias("status"), F.count_if("is_stored").alias("rows_loaded")
        )

    def _load(self, load: LoadSpec) -> None:
        periods = set(self.landing.periods or ()).union(
            *(self.delivered[table] for table in load.tables)
        )
        options = {
            "replaced": periods if self.replace else None,
            "stage": partial(self._stage, load, periods),
        }
        with _continue_on_error(f"prepare {load.tables[0]}"), prepare(
            load, self.landing, self.warehouse, **options
        ) as batch:
            load.side_outputs(batch)
            run_concurrently(
                self.landing.spark, partial(self._store, batch), self.tables_of(load)
            )

    def _stage(
        self, load: LoadSpec, periods: Periods, validated_df: DataFrame
    ) -> DataFrame:
        """Overwrite ``periods`` in staging, partitioned by ``verdict`` so that scans for bad rows skip valid ones."""
        tagged_df = validated_df.withColumns(
            {
                "table": load.target(),
                "verdict": F.coalesce("reject_reason", F.lit("good")),
            }
        )
        folder = f"{self.staging}/{load.tables[0]}"
        is_large = estimate_input_bytes(validated_df) > PLAIN_STAGE_BYTES
        staged_df = export_periods(
            tagged_df.drop("reject_reason"),
            folder,
            replaced=periods,
            split_by=["table", "verdict"],
            compressed=is_large,
        )
        reason = F.nullif("verdict", F.lit("good"))
        return (
            staged_df.filter(in_periods(periods))
            .withColumn("reject_reason", reason)
            .select(*validated_df.columns)
        )

    def _store(self, batch: LoadBatch, table: str) -> None:
        with _continue_on_error(f"store {table}"):
            for name, df in batch.outputs(table).items():
                batch.write(name, df)
            self.loaded.append(table)

    def _reported_periods(self, table: str) -> Periods:
        periods = set(self.delivered.get(table, ())) - {None}
        return periods if periods or table in self.loaded else [None]


@contextmanager
def _continue_on_error(step: str) -> Iterator[None]:
    """Log and suppress exceptions so the run continues. The summary reports every table that failed to load."""
    try:
        yield
    except Exception:
        logger.exception("Could not %s", step)
