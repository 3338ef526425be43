"""File stream sources and a job runner with exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postalmill.session import STATE_STORE_SETTINGS
from postalmill.sources.folders import Folder
from postalmill.sources.tables import IdempotencyKey

MAX_BATCH_BYTES = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder or glob, in micro-batches of bounded size."""
    return spark.readStream.load(
        path, "parquet", schema, maxBytesPerTrigger=max_batch_bytes
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches.

    On restart, Spark replays the unfinished batch with the same rows. It has the same
    `IdempotencyKey`, so tables skip writes already committed and no row is lost or duplicated.

    Starting a job selects the RocksDB state store, unless the session already configures a store.
    """

    rows: DataFrame
    store: Callable[[DataFrame, IdempotencyKey], None]

    def start(self, checkpoint: Folder, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._writer(checkpoint).trigger(processingTime=every).start()

    def catch_up(self, checkpoint: Folder) -> None:
        """Process all available data, then stop."""
        self._writer(checkpoint).trigger(availableNow=True).start().awaitTermination()

    def _writer(self, checkpoint: Folder) -> DataStreamWriter:
        sc = self.rows.sparkSession.sparkContext
        conf = self.rows.sparkSession.conf
        for name, value in STATE_STORE_SETTINGS.items():
            conf.set(name, conf.get(name, value))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID and the batch ID sequence both persist for the life of the checkpoint.
            query_id = sc.getLocalProperty("sql.streaming.queryId")
            self.store(batch_df, IdempotencyKey(f"stream {query_id}", batch_id))

        return self.rows.writeStream.foreachBatch(process_batch).options(
            checkpointLocation=checkpoint.path
        )
