"""Start, restart and replay streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlake.session import parallelism, estimate_input_bytes, session_defaults
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import SCHEMAS, Landing
from sellerlake.storage import has_files

MAX_BYTES_PER_BATCH = 64 * 1024**3
REPLAY_DELIVERIES = 3
STATE_GROWTH = 4

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query from landing tables into the warehouse.

    Attributes:
        name: Job name, also used for its checkpoint folder.
        sources: The columns to read from each landing table.
        transform: Builds the query from one stream per source.
        store: Writes an output micro-batch given its batch ID. Must be idempotent.
        output_mode: ``append`` or ``update``.
    """

    name: str
    sources: Mapping[str, Sequence[str]]
    transform: Callable[..., DataFrame]
    store: Callable[[Warehouse, DataFrame, int], None]
    output_mode: str = "append"

    def start(
        self,
        landing: Landing,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. Landing tables must be folders of Parquet files.

        With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps polling. Otherwise, it
        processes all available data and stops.
        """
        spark = landing.spark
        streams = [
            spark.readStream.schema(SCHEMAS[table])
            .options(
                recursiveFileLookup=True,
                maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
                maxFileAge="36500d",
            )
            .parquet(landing.location(table))
            .select(*columns)
            for table, columns in self.sources.items()
        ]
        # The number of state partitions is fixed on first start, so leave headroom for state growth.
        input_bytes = sum(
            estimate_input_bytes(landing.table(table)) for table in self.sources
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                parallelism(spark, file_bytes=STATE_GROWTH * input_bytes)
            )
        }
        with session_defaults(spark, _STATE_STORE_CONF | shuffle_conf):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .option(
                    "checkpointLocation", f"{warehouse.folder}/progress/{self.name}"
                )
                .foreachBatch(
                    lambda batch_df, batch_id: self.store(warehouse, batch_df, batch_id)
                )
                .trigger(
                    **(
                        {"processingTime": trigger_interval}
                        if trigger_interval
                        else {"availableNow": True}
                    )
                )
                .start()
            )

    def replay(
        self, spark: SparkSession, landing_dir: str, warehouse_dir: str | None
    ) -> Warehouse:
        """Replay complete landing tables through the streaming job.

        Rows are hash-partitioned, unmodified, into a few deliveries regardless of event time. The job
        stops after each delivery and restarts from its checkpoint for the next. Deliveries written
        by an earlier replay into the same warehouse are not rewritten.
        """
        landing = Landing(spark, landing_dir)
        warehouse = Warehouse(spark, warehouse_dir)
        inbox = Landing(spark, f"{warehouse.folder}/inbox/{self.name}")
        for delivery in range(REPLAY_DELIVERIES):
            for table, columns in self.sources.items():
                source_df = landing.table(table)
                key_columns = [
                    name
                    for name in ("upload_id", "file_name", "row_no")
                    if name in source_df.columns
                ]
                delivery_df = source_df.filter(
                    F.pmod(F.xxhash64(*key_columns), F.lit(REPLAY_DELIVERIES))
                    == delivery
                )
                folder = f"{inbox.location(table)}/delivery-{delivery}"
                if not has_files(spark, f"{folder}/_SUCCESS"):
                    delivery_df.select(*columns).write.mode("overwrite").parquet(folder)
            self.start(inbox, warehouse).awaitTermination()
        return warehouse
