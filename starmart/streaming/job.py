"""A streaming DataFrame paired with its ``foreachBatch`` sink."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.session import get_bucket_count, defaulting

# State is never evicted, so use RocksDB (off-heap, on disk) unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of ``rows`` to ``store_batch``; ``read`` returns the output so far.

    On restart, Spark replays the unfinished batch with the same batch id, and table writes are
    idempotent per batch id. A job's tables are therefore tied to its checkpoint folder: to start
    from scratch, use both new tables and a new checkpoint folder.
    """

    rows: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, checkpoint_folder: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", str(checkpoint_folder))
            .foreachBatch(self.store_batch)
        )
        spark = self.rows.sparkSession
        settings = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_bucket_count(spark)),
        }
        # A streaming query copies the session config when it starts.
        with _query_start_lock, defaulting(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, checkpoint_folder: str) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self.start(checkpoint_folder, availableNow=True).awaitTermination()
        return self.read()
