"""Base class for streaming jobs: output directory, checkpointing and micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.runtime import cached

REFRESH_INTERVAL = "5 minutes"


class StreamJob(ABC):
    """A streaming job that maintains the tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the input to `apply` from the streams, using stateless filters and projections."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, *streams: DataFrame, interval: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (``availableNow`` if None)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the `result`."""
        self.start(*streams, interval=None).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not batch_df.isEmpty():
                self.apply(batch_df)
