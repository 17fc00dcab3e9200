"""Keyed tables for streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.rows import last_per_group
from sellerlake.sinks.warehouse import Warehouse

# Compaction fan-in: a partition at each level covers this many times more batches than one at the level below.
FOLD_BATCHES = 8


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that exposes the row from the latest batch for each key.

    Parquet cannot be updated in place, so changed rows are written to ``<name>_Versions`` and ``name``
    is a view of the current rows. A row that fails the ``exists`` predicate is a tombstone for its key.

    Partitions use tiered compaction, with one level per digit of the batch count in base
    ``FOLD_BATCHES``. Most batches write only their own rows; when a digit rolls over, the batch also
    merges all lower-level partitions into its own. A batch only overwrites a partition that has
    already been compacted, so writes are crash-safe, and 100,000 batches use fewer than 40 partitions.
    """

    name: str
    keys: Sequence[str]
    exists: str = "true"

    @property
    def versions(self) -> str:
        """The name of the backing table that stores row versions."""
        return f"{self.name}_Versions"

    def upsert(self, warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must be unique by key. Batch IDs must be consecutive, starting at 0."""
        counter, first_slot = batch_id + 1, 0
        while counter % FOLD_BATCHES == 0:
            counter = counter // FOLD_BATCHES
            first_slot = first_slot + FOLD_BATCHES
        versions_df = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if first_slot and warehouse.has_table(self.versions):
            lower_levels_df = (
                warehouse.read(self.versions)
                .filter(F.col("slot") < first_slot)
                .drop("slot")
            )
            versions_df = last_per_group(
                versions_df.unionByName(lower_levels_df), self.keys, ["batch_id"]
            )
        warehouse.overwrite(
            self.versions,
            versions_df.withColumn("slot", F.lit(first_slot + counter % FOLD_BATCHES)),
        )
        self._create_view(warehouse)

    def versions_before(self, warehouse: Warehouse, batch_id: int) -> DataFrame:
        """Return versions written before ``batch_id``, so a retried batch ignores its own earlier attempt."""
        return (
            warehouse.read(self.versions)
            .filter(F.col("batch_id") < batch_id)
            .drop("slot")
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``versions_df``, excluding deleted keys."""
        return (
            last_per_group(versions_df, self.keys, ["batch_id"])
            .drop("batch_id")
            .filter(self.exists)
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the table's current rows."""
        self._create_view(warehouse)
        return warehouse.read(self.name)

    def _create_view(self, warehouse: Warehouse) -> None:
        columns = warehouse.read(self.versions).columns
        keys = ", ".join(self.keys)
        values = ", ".join(
            name for name in columns if name not in (*self.keys, "batch_id", "slot")
        )
        warehouse.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {warehouse.sql_name(self.name)} AS
            WITH picked AS (
                SELECT {keys}, max_by(struct({values}), batch_id) AS newest
                FROM {warehouse.sql_name(self.versions)} GROUP BY {keys})
            SELECT * FROM (SELECT {keys}, newest.* FROM picked) WHERE {self.exists}
            """)
