"""Checkpoint and output locations for a stream, with exactly-once micro-batch commits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard.session import settings
from tallyard.sinks.store import Store

# Default streaming configuration. Values set on the session take precedence.
_DEFAULTS = {
    # State grows with key cardinality, so store it off-heap and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for a watermark to advance, so no-data micro-batches have nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamTarget:
    """The output directory of one stream. Restarting on the same path resumes from the last batch.

    With a trigger ``interval`` such as "1 minute", the query keeps running; otherwise it processes
    the available data and stops. ``state_partitions`` is fixed on the first run, and defaults to
    the session's number of shuffle partitions.
    """

    path: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream's offsets and state."""
        return f"{self.path}/checkpoint"

    def store(self, spark: SparkSession) -> Store:
        """Return the output store as of the last committed batch."""
        return Store(spark, f"{self.path}/tables")

    def start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        process_batch: Callable[[Store, DataFrame], object],
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch`` on each micro-batch and commits its changes."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = self.store(batch_df.sparkSession)
            transaction_id = f"batch-{batch_id}"
            if store.has_applied(transaction_id):
                # This batch was committed before a crash, but must rerun to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                with store.transaction(transaction_id):
                    process_batch(store, batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(commit_batch)
        )
        # A query clones the session on startup, so the settings can be restored afterwards.
        with settings(stream_df.sparkSession, self._settings(stream_df.sparkSession)):
            return writer.start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        conf = {key: spark.conf.get(key, default) for key, default in _DEFAULTS.items()}
        if self.state_partitions is not None:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return conf
