"""Parquet tables in one database of the Spark catalog."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlake import storage
from sellerlake.functions.quoting import quote_name, quote_text
from sellerlake.operators.joins import Lookup
from sellerlake.operators.rows import union_by_name

Periods = Collection[dt.date | None]

# A table is partitioned by the first of these columns present in its schema.
PARTITION_TYPES = {"slot": "int", "event_day": "date", "period": "date"}


class Warehouse:
    """A collection of tables stored under one root folder.

    If ``folder`` is omitted, a new warehouse is created in the cluster's shared folder. The database
    name is derived from the folder path, so jobs that use the same folder see the same tables.
    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(
            spark, folder or storage.new_folder(spark, "warehouse")
        )
        self.database = (
            f"sellerlake_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_text(self.folder)}"
        )

    def sql_name(self, table: str) -> str:
        """Return the database-qualified table name for use in SQL."""
        return f"{self.database}.{quote_name(table)}"

    def export_folder(self, name: str) -> str:
        """Return the path of a JSON export under the warehouse folder."""
        return f"{self.folder}/exports/{name}"

    def create(self, table: str, schema: StructType) -> None:
        """Create a table if it does not exist. An existing table is never altered or truncated."""
        if not self.has_table(table):
            self._register(table, schema)

    def has_table(self, table: str) -> bool:
        """Return whether a table exists.

        A table written by an earlier session is re-registered in the catalog from its files, so the
        warehouse also works without a persistent metastore.
        """
        if self.spark.catalog.tableExists(self.sql_name(table)):
            return True
        location = f"{self.folder}/{table}"
        if not storage.has_files(self.spark, f"{location}/{{*.parquet,*=*/*.parquet}}"):
            return False
        existing_df = self.spark.read.parquet(location)
        if partition_col := _find_partition_column(existing_df.columns):
            existing_df = existing_df.withColumn(
                partition_col, F.col(partition_col).cast(PARTITION_TYPES[partition_col])
            )
        self._register(table, existing_df.schema)
        self._find_partitions(table)
        return True

    def read(self, table: str) -> DataFrame:
        """Refresh a table and return its current contents."""
        if not self.has_table(table):
            raise LookupError(f"There is no table {table} in {self.folder}")
        self.spark.catalog.refreshTable(self.sql_name(table))
        return self.spark.table(self.sql_name(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._insert(table, df, overwrite=False)

    def append_missing(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        among: Column | None = None,
    ) -> None:
        """Append rows whose key is not yet in the table. This can resume an interrupted append.

        ``among`` filters the existing rows to check, usually to the partitions of ``df``.
        """
        if storage.has_unfinished_write(self.spark, f"{self.folder}/{table}"):
            self.append(table, df.limit(0))
            self._find_partitions(table)
        if self.has_table(table):
            existing_df = (
                self.read(table) if among is None else self.read(table).filter(among)
            )
            df = Lookup(existing_df.select(*keys), keys).join(df, "left_anti")
        self.append(table, df)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._insert(table, df, overwrite=True)

    def replace_periods(self, table: str, df: DataFrame, periods: Periods) -> None:
        """Overwrite ``periods`` with ``df``, truncating any that get no rows. Other periods are unchanged."""
        self.create(table, df.schema)
        existing_periods = {
            p
            for p in periods
            if storage.has_files(self.spark, period_folder(f"{self.folder}/{table}", p))
        }
        observation = Observation()
        self.overwrite(
            table,
            df.observe(observation, F.collect_set(F.struct("period")).alias("periods")),
        )
        for period in existing_periods.difference(
            period for (period,) in observation.get["periods"]
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self.sql_name(table)} "
                f"PARTITION (period = {quote_text(str(period)) if period else 'NULL'}) "
                "SELECT * FROM {nothing}",
                nothing=self._aligned(table, df).drop("period").limit(0),
            )

    def replace_rows(self, table: str, df: DataFrame, replaced: Lookup) -> None:
        """Delete the existing rows whose key is in ``replaced``, and insert ``df``.

        Only periods containing a matching key are rewritten. ``df`` must not read the table lazily.
        """
        self.create(table, df.schema)
        existing_df = self.read(table)
        affected_periods = collect_periods(replaced.join(existing_df, "left_semi"))
        is_affected = in_periods(affected_periods)
        if affected_periods:
            retained_df = replaced.join(existing_df.filter(is_affected), "left_anti")
            merged_df = storage.checkpoint(
                union_by_name(
                    [retained_df, self._aligned(table, df.filter(is_affected))]
                )
            )
            self.replace_periods(table, merged_df, affected_periods)
        self.append(table, df.filter(~is_affected))

    def _register(self, table: str, schema: StructType) -> None:
        partition_col = _find_partition_column(schema.names)
        location = f"{self.folder}/{table}"
        storage.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({schema.toNullable().toDDL()}) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            + (f"PARTITIONED BY ({partition_col}) " if partition_col else "")
            + f"LOCATION {quote_text(location)}"
        )

    def _find_partitions(self, table: str) -> None:
        if _find_partition_column(self.spark.table(self.sql_name(table)).columns):
            self.spark.catalog.recoverPartitions(self.sql_name(table))

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        self.create(table, df.schema)
        self._aligned(table, df).write.insertInto(self.sql_name(table), overwrite)

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table's column order, since inserts resolve columns by position."""
        table_cols = [
            name.lower() for name in self.spark.table(self.sql_name(table)).columns
        ]
        input_cols = {name.lower() for name in df.columns}
        if unknown_cols := input_cols.difference(table_cols):
            raise ValueError(f"Table {table} has no columns {sorted(unknown_cols)}")
        return df.selectExpr(
            *(
                (
                    quote_name(name)
                    if name in input_cols
                    else f"NULL AS {quote_name(name)}"
                )
                for name in table_cols
            )
        )


def in_periods(periods: Periods) -> Column:
    """Build a predicate that checks whether ``period`` is in ``periods``. None matches a null period."""
    period = F.col("period")
    is_listed = period.isNotNull() & period.isin([month for month in periods if month])
    return is_listed | period.isNull() if None in periods else is_listed


def period_folder(folder: str, period: dt.date | None) -> str:
    """Return the Hive-style partition path for a period."""
    return f"{folder}/period={period or '__HIVE_DEFAULT_PARTITION__'}"


def collect_periods(df: DataFrame) -> set[dt.date | None]:
    """Collect the distinct periods in ``df``. There is at most one per calendar month."""
    return {row.period for row in df.select("period").distinct().collect()}


def _find_partition_column(columns: Collection[str]) -> str | None:
    return next((name for name in PARTITION_TYPES if name in columns), None)
