"""Resumable backfill of the order tables that is safe to interrupt at any point."""

from __future__ import annotations

import datetime as dt
import itertools
import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.rows import create_small_df, union_by_name
from sellerlake.plans import lazada, shopee, tiktok
from sellerlake.plans.loader import (
    TABLE_PERIOD_SCHEMA,
    LoadSpec,
    get_landed_periods,
    prepare,
)
from sellerlake.session import WIDE_ROWS, run_concurrently, session_defaults
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing

logger = logging.getLogger(__name__)

ORDER_LOADS = (shopee.ORDERS, lazada.ORDERS, tiktok.ORDERS)
PROGRESS_TABLE = "Backfill_Progress"
MONTHS_PER_STEP = 6


class Backfill:
    """Tracks and loads each table's landed periods that are not yet marked complete.

    A period is marked complete only after it is written, and each write overwrites the period.
    Reruns are therefore idempotent: partial output from an interrupted run is replaced.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        specs: Sequence[LoadSpec] = ORDER_LOADS,
    ) -> None:
        self.landing = landing
        self.warehouse = warehouse
        self.loads = specs
        self._pending: dict[str, set[dt.date]] = {}
        for landed_periods in run_concurrently(
            landing.spark, lambda spec: get_landed_periods([spec], landing), specs
        ):
            self._pending |= {
                table: periods - {None} for table, periods in landed_periods.items()
            }
        if warehouse.has_table(PROGRESS_TABLE):
            self._tick_off(warehouse.read(PROGRESS_TABLE).collect())

    @property
    def periods(self) -> list[dt.date]:
        """The periods still pending for at least one table, oldest first."""
        return sorted(set().union(*self._pending.values()))

    def run(
        self, max_periods: int | None = None, months_per_step: int = MONTHS_PER_STEP
    ) -> None:
        """Load the oldest ``max_periods`` pending periods, saving progress after every step."""
        spark = self.landing.spark
        for step in itertools.batched(self.periods[:max_periods], months_per_step):
            with session_defaults(spark, WIDE_ROWS):
                run_concurrently(spark, partial(self._replace, step=step), self.loads)
            completed = [
                (table, period)
                for period in step
                for table, pending in self._pending.items()
                if period in pending
            ]
            self.warehouse.append(
                PROGRESS_TABLE,
                create_small_df(spark, TABLE_PERIOD_SCHEMA, completed).coalesce(1),
            )
            self._tick_off(completed)
            logger.info("Backfilled %s to %s", step[0], step[-1])

    def _replace(self, spec: LoadSpec, step: Collection[dt.date]) -> None:
        periods = [
            period
            for period in step
            if any(period in self._pending[table] for table in spec.tables)
        ]
        if periods:
            with prepare(
                spec,
                replace(self.landing, periods=periods),
                self.warehouse,
                replaced=periods,
            ) as batch:
                batch.store()

    def _tick_off(self, completed: Iterable[tuple[str, dt.date]]) -> None:
        for table, period in completed:
            self._pending.get(table, set()).discard(period)


def order_backfill_resume(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the four order tables in two runs and return a summary per table and period.

    The first run stops halfway. The second resumes using only the persisted progress.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    initial_backfill = Backfill(landing, warehouse)
    initial_backfill.run(max_periods=len(initial_backfill.periods) // 2)
    Backfill(landing, warehouse).run()
    return order_table_summary(warehouse)


def order_table_summary(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows, distinct orders and units per order table and period."""
    empty_df = create_small_df(
        warehouse.spark, f"{TABLE_PERIOD_SCHEMA}, order_id string, quantity bigint"
    )
    order_line_dfs = [
        warehouse.read(table).select(
            F.lit(table).alias("table_name"), "period", "order_id", "quantity"
        )
        for spec in ORDER_LOADS
        for table in spec.tables
        if warehouse.has_table(table)
    ]
    return (
        union_by_name([empty_df, *order_line_dfs])
        .groupBy("table_name", "period")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
        )
    )
