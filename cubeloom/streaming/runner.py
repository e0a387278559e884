"""Helpers for starting streaming queries and awaiting their termination."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from cubeloom.session import (
    CONCURRENT_WRITER_SETTINGS,
    is_single_machine,
    session_defaults,
)
from cubeloom.sources.extracts import stream_extract
from cubeloom.sources.scratch import new_scratch_path
from cubeloom.sources.tables import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and deduplication settings for a streaming query.

    By default the query processes all available files in one micro-batch and stops.
    ``files_per_batch`` limits the batch size. With an ``interval`` such as ``"1 minute"``, the
    query keeps polling until stopped.

    Update IDs are kept in state indefinitely for deduplication. If duplicates are known to arrive
    within a bounded delay, such as ``"30 days"``, set ``redelivered_within`` to evict older IDs.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    redelivered_within: str | None = None


class StreamJob:
    """A streaming job with its source directory, target directory and trigger configuration."""

    def __init__(
        self, spark: SparkSession, source: str, target: str | None, pace: Pace | None
    ):
        self.spark = spark
        self._source = str(source)
        self.target = target or new_scratch_path(spark, "stream")
        self._pace = pace or Pace()

    def path(self, table: str) -> str:
        """Return the path of a table under the job's target directory."""
        return f"{self.target}/{table}"

    def read(self, extract: str) -> DataFrame:
        """Read an extract as a streaming DataFrame."""
        return stream_extract(
            self.spark, self._source, extract, self._pace.files_per_batch
        )

    def once_each(self, updates_df: DataFrame) -> DataFrame:
        """Deduplicate updates by ``update_id``.

        The optional watermark uses processing time, so new updates are never dropped as late.
        """
        watermark_delay = self._pace.redelivered_within
        if watermark_delay is None:
            return updates_df.dropDuplicates(["update_id"])
        return (
            updates_df.withColumn("arrived_at", current_timestamp())
            .withWatermark("arrived_at", watermark_delay)
            .dropDuplicatesWithinWatermark(["update_id"])
            .drop("arrived_at")
        )

    def append(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Append a stream to a table with exactly-once semantics, and return the table."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        # On every micro-batch, the file sink reads config from this session, not the query's clone.
        with session_defaults(
            self.spark, CONCURRENT_WRITER_SETTINGS if partition_cols else {}
        ):
            self.run(name, writer.partitionBy(*partition_cols))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def upsert(self, name: str, aggregated_df: DataFrame, keys: list[str]) -> DataFrame:
        """Upsert the results of a streaming aggregation into a table, and return the table.

        Each micro-batch writes full aggregates for the changed keys rather than increments, so
        replaying a batch after a failure is idempotent.
        """
        table = KeyedTable(self.spark, self.path(name), aggregated_df.schema, keys)
        writer = aggregated_df.writeStream.outputMode("update")
        self.run(name, writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)))
        return table.read()

    def run(self, name: str, writer: DataStreamWriter) -> None:
        """Run a streaming query with the named checkpoint, blocking until it terminates or fails."""
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.option("checkpointLocation", self.path(f"_checkpoints/{name}"))
        with _use_state_store_defaults(self.spark):
            query = writer.trigger(**trigger).start()
        try:
            while not query.awaitTermination(1):
                pass
        finally:
            query.stop()


def _use_state_store_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults for state store settings that are not set on the session.

    A query copies the session config on startup, so it can be restored immediately afterwards.
    """
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_single_machine(spark):
        # Each shuffle partition opens its own RocksDB instance, and Spark defaults to 200 partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return session_defaults(spark, defaults)
