"""Streaming file sources and exactly-once micro-batch commits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import clone_session, get_shuffle_partitions
from tillhouse.sources.parquet import create_empty_df
from tillhouse.sources.scratch import temporary_scratch
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import Table

QUERY_ID_PROPERTY = "sql.streaming.queryId"
# State is never evicted, so store it on executor disks rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class Feed:
    """Configuration for one streaming query over a folder of incoming Parquet files.

    Attributes:
        checkpoint: Checkpoint location on shared storage. Reuse it to resume the query.
        every: Trigger interval, such as "5 minutes". By default the query processes all available
            files and stops, which suits scheduled runs.
        files_per_batch: Maximum files per micro-batch. The rest are deferred to later batches.
        state_partitions: Number of state store partitions for a new query, capped at the
            session's shuffle partitions. Every batch writes files for each partition.
    """

    folder: str
    checkpoint: str
    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the folder as a stream, in a cloned session with the streaming settings applied."""
        shuffle_partitions = get_shuffle_partitions(spark)
        partition_conf = {
            "spark.sql.shuffle.partitions": min(
                self.state_partitions or shuffle_partitions, shuffle_partitions
            )
        }
        reader = clone_session(
            spark, ROCKSDB_STATE_SETTINGS | partition_conf
        ).readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def so_far(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the currently available files as a batch DataFrame."""
        return spark.read.schema(table.schema).parquet(
            self.folder, recursiveFileLookup=True
        )


def publish_batches(
    stream_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    target: Table,
    batch_handler: Callable[[Draft, DataFrame], object],
) -> StreamingQuery:
    """Start a stream that applies `batch_handler` to each micro-batch of new or updated rows.

    Spark replays batches it has not recorded as complete. The batch ID is committed as metadata on
    `target` together with the handler's changes, which makes replays idempotent.

    The handler must consume the entire batch, because evaluating it updates the state store.
    """
    spark = warehouse.spark

    def apply_batch_once(
        draft: Draft, df: DataFrame, batch_id_key: str, batch_id: int
    ) -> None:
        if batch_id > draft.mark(target, batch_id_key, -1):
            batch_handler(draft, df)
            draft.set_mark(target, batch_id_key, batch_id)
        else:
            df.write.format("noop").mode("append").save()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query runs in its own session with adaptive query execution disabled. The
        # union rebinds the batch to the warehouse's session.
        df = create_empty_df(spark, batch_df.schema).unionByName(batch_df)
        batch_id_key = (
            f"stream {spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)}"
        )
        with temporary_scratch(spark):
            warehouse.apply(apply_batch_once, df, batch_id_key, batch_id)

    trigger = {"processingTime": feed.every} if feed.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", feed.checkpoint).start()
