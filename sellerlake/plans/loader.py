"""Shared report loading steps: validate, apply the bad-row threshold, quarantine and write."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import TypedDict, Unpack

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.file_names import file_period, file_report, is_report
from sellerlake.operators.rows import union_by_name
from sellerlake.reports.verdicts import (
    BAD_ROW,
    MAX_BAD_ROWS,
    ValidationResult,
    apply_bad_row_threshold,
)
from sellerlake.session import WIDE_ROWS, run_concurrently, session_defaults
from sellerlake.sinks.warehouse import Periods, Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.storage import scratch_folder, materialize_to_parquet

logger = logging.getLogger(__name__)

# Lineage columns of each stored row. Only rows from staged JSON files have an upload_id.
LINEAGE = ("file_name", "row_no", "account_id", "upload_id", "period")
TABLE_PERIOD_SCHEMA = "table_name string, period date"


class LoadOptions(TypedDict, total=False):
    """Options accepted by every report load.

    Attributes:
        periods: The months to load. Defaults to all months in the landing zone.
        replace: Whether to overwrite the existing rows for those months instead of appending.
    """

    periods: Collection[dt.date] | None
    replace: bool


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one report from a landing table into the warehouse.

    Attributes:
        tables: The target table, or several tables that share the report's schema.
        source: The landing table.
        check: Parses and validates the landing table, returning typed rows with a ``reject_reason``.
        max_bad_rows: The maximum number of bad rows per file; None never rejects a whole file.
        twin: With several target tables, routes each row to one of them based on its ``file_name``.
        reports: The load's report names in ``sheet_rows``, if they differ from its table names.
        extend: Enriches the valid rows with data from other landing tables.
        side_outputs: Writes the reports or exports that must succeed before any row is stored.
        warning: A column, a value, and the message used to log how many written rows have that value.
    """

    tables: Sequence[str]
    source: str
    check: Callable[[DataFrame], DataFrame]
    max_bad_rows: int | None = MAX_BAD_ROWS
    twin: Callable[[], Column] = file_report
    reports: Sequence[str] = ()
    extend: Callable[[DataFrame, Landing], DataFrame] | None = None
    side_outputs: Callable[[LoadBatch], None] = lambda batch: None
    warning: tuple[str, str | None, str] = ("", None, "")

    def allowing(self, max_bad_rows: int) -> LoadSpec:
        """Return a copy with a new bad-row threshold, or this spec if its threshold is disabled."""
        return (
            self
            if self.max_bad_rows is None
            else replace(self, max_bad_rows=max_bad_rows)
        )

    def target(self) -> Column:
        """Return the target table name for rows that belong to this load."""
        return self.twin() if len(self.tables) > 1 else F.lit(self.tables[0])

    def table_name(self) -> Column:
        """Return the target table name for a source file, or null if it belongs to another load."""
        if self.source == "sheet_rows":
            return F.when(is_report(self.reports or self.tables), self.target())
        return self.target()


@dataclass(frozen=True)
class LoadBatch:
    """The validated rows of one load run. They overwrite the ``replaced`` periods if set, and are appended otherwise."""

    load: LoadSpec
    landing: Landing
    warehouse: Warehouse
    source: DataFrame
    rows: ValidationResult
    replaced: Periods | None

    def outputs(self, table: str) -> dict[str, DataFrame]:
        """Return a table's rejected rows and its accepted rows with lineage, keyed by output table name."""
        is_target = self.load.target() == table
        accepted_df = (
            self.rows.accepted.filter(is_target)
            .drop("report")
            .withColumn("upload_id", F.lit(None).cast("long"))
        )
        # Rebalance the rejected rows to avoid writing one small file per task.
        return {
            quarantine_table_name(table): self.rows.rejected.filter(is_target).hint(
                "rebalance", "period"
            ),
            table: accepted_df,
        }

    def write(self, table: str, df: DataFrame) -> None:
        """Append to a table or overwrite the batch's periods, logging how many rows match the warning condition."""
        (column, value, message), observation = self.load.warning, Observation()
        if column in df.columns:
            df = df.observe(
                observation, F.count_if(F.col(column).eqNullSafe(value)).alias("rows")
            )
        if self.replaced is None:
            self.warehouse.append(table, df)
        else:
            self.warehouse.replace_periods(table, df, self.replaced)
        if column in df.columns and observation.get["rows"]:
            logger.warning(f"%s: {message}", table, observation.get["rows"])

    def store(self, write_fn: Callable[[str, DataFrame], None] | None = None) -> None:
        """Write the side outputs, then write all target and quarantine tables concurrently."""
        self.load.side_outputs(self)
        outputs = [
            output
            for table in self.load.tables
            for output in self.outputs(table).items()
        ]
        run_concurrently(
            self.landing.spark,
            lambda output: (write_fn or self.write)(*output),
            outputs,
        )


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected from ``table`` and their reject reasons."""
    return f"{table}_Quarantine"


def group_by_source(loads: Iterable[LoadSpec]) -> list[list[LoadSpec]]:
    """Group loads by their source landing table."""
    groups: dict[str, list[LoadSpec]] = {}
    for load in loads:
        groups.setdefault(load.source, []).append(load)
    return list(groups.values())


def get_landed_periods(
    loads: Sequence[LoadSpec], landing: Landing
) -> dict[str, set[dt.date | None]]:
    """Return the periods with landed files for each target table. All ``loads`` must share one source."""
    files_df = landing.table(loads[0].source).select("file_name").distinct()
    table_col = F.explode(
        F.array_compact(F.array(*(load.table_name() for load in loads)))
    )
    periods_by_table = {table: set() for load in loads for table in load.tables}
    for table, period in files_df.select(table_col, file_period()).distinct().collect():
        periods_by_table[table].add(period)
    return periods_by_table


def get_periods_to_replace(load: LoadSpec, landing: Landing) -> Periods:
    """Return the selected periods, even those without files, or all landed periods if there is no selection."""
    return (
        set().union(*get_landed_periods([load], landing).values())
        if landing.periods is None
        else landing.periods
    )


@contextmanager
def prepare(
    load: LoadSpec,
    landing: Landing,
    warehouse: Warehouse,
    *,
    source: DataFrame | None = None,
    replaced: Periods | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[LoadBatch]:
    """Parse a load's source once, and accept or reject each file before any of its rows are stored.

    ``source`` overrides the landing table. ``stage`` writes the validated rows and reads them
    back; by default they are materialized in a scratch folder until the context exits.
    """
    source = landing.table(load.source) if source is None else source
    observation = Observation()
    with scratch_folder(landing.spark, "checked") as folder:
        with session_defaults(landing.spark, WIDE_ROWS):
            validated_df = load.check(source)
            if load.max_bad_rows is not None:
                validated_df = validated_df.observe(
                    observation,
                    F.count_if(F.col("reject_reason") == BAD_ROW).alias("bad_rows"),
                )
            if stage:
                validated_df = stage(_enrich_valid_rows(validated_df, load, landing))
            else:
                validated_df = _enrich_valid_rows(
                    materialize_to_parquet(validated_df, f"{folder}/rows"),
                    load,
                    landing,
                )
        may_reject_files = (
            load.max_bad_rows is not None
            and observation.get["bad_rows"] > load.max_bad_rows
        )
        result = apply_bad_row_threshold(
            validated_df, load.max_bad_rows if may_reject_files else None
        )
        yield LoadBatch(load, landing, warehouse, source, result, replaced)


def _enrich_valid_rows(df: DataFrame, load: LoadSpec, landing: Landing) -> DataFrame:
    is_valid = F.col("reject_reason").isNull()
    return (
        union_by_name([load.extend(df.filter(is_valid), landing), df.filter(~is_valid)])
        if load.extend
        else df
    )


def read_target_tables(
    load: LoadSpec, warehouse: Warehouse, leading_columns: Sequence[str]
) -> DataFrame:
    """Read and union a load's target tables, selecting ``leading_columns`` and then all other non-lineage columns."""
    df = union_by_name(
        warehouse.read(name).withColumn("table_name", F.lit(name))
        for name in load.tables
    )
    excluded = {"table_name", *LINEAGE, *leading_columns}
    return df.select(
        *leading_columns,
        *(name for name in map(str.lower, df.columns) if name not in excluded),
    )


def run_load(
    load: LoadSpec,
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    leading_columns: Sequence[str] = ("file_name", "row_no", "period"),
    **options: Unpack[LoadOptions],
) -> DataFrame:
    """Load the selected periods from the landing zone and return the contents of the target tables."""
    if unknown_options := options.keys() - LoadOptions.__optional_keys__:
        raise TypeError(f"Unknown options: {sorted(unknown_options)}")
    landing = Landing(spark, landing_dir, options.get("periods"))
    warehouse = Warehouse(spark, warehouse_dir)
    periods_to_replace = (
        get_periods_to_replace(load, landing) if options.get("replace") else None
    )
    with prepare(load, landing, warehouse, replaced=periods_to_replace) as batch:
        batch.store()
    return read_target_tables(load, warehouse, leading_columns)
