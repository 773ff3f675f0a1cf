"""Exactly-once upserts from a stream into a stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridtally.session import session_settings
from gridtally.sources.upserts import UpsertTable

# Late data must not be dropped, so state is never evicted. Default to RocksDB to keep state on disk rather
# than on the heap. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingUpsert:
    """A streaming query that transforms each micro-batch and upserts the result into a table.

    The checkpoint is stored in the table's directory so the two stay in sync. After a crash, Spark replays the
    last micro-batch with the same batch ID, and the table applies each ID only once.

    Set ``cache_batches`` for a stateful stream whose ``to_rows`` may read a batch more than once.
    """

    stream: DataFrame
    table: UpsertTable
    to_rows: Callable[[DataFrame], DataFrame]
    cache_batches: bool = False

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start or restart the query, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", (self.table.location / "_checkpoint").path)
            .foreachBatch(self._apply)
            .trigger(**trigger_options)
        )
        # A query copies the session config at startup, so the settings are only needed during this call.
        spark = self.stream.sparkSession
        with session_settings(
            spark,
            {
                key: spark.conf.get(key, default)
                for key, default in _STATE_SETTINGS.items()
            },
        ):
            return writer.start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if batch_name in self.table.applied_batches():
            # This batch was already applied, but Spark only commits the query's state if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if self.cache_batches:
            batch_df.persist()
        try:
            self.table.upsert(self.to_rows(batch_df), batch_name)
        finally:
            batch_df.unpersist()
