"""Base class for streaming jobs, with shared source setup and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.stored_table import WriterProgress
from tallyhouse.sources.tables import SCHEMAS

FILES_PER_BATCH = 256


class StreamJob(ABC):
    """Incrementally updates target tables from a stream of ``source`` table rows.

    The target tables record the stream's batch IDs, so they must stay in sync with its checkpoint.
    Both are stored under the same ``root``.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream, where they can be pushed down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, progress: WriterProgress) -> None:
        """Apply a prepared micro-batch to the target tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def watch(
        self, input_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream a Parquet directory or a single Parquet file using the declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        # Spark can stream a single file only through a glob pattern.
        path = str(input_path)
        if SharedPath(self.spark, path).is_file():
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        With a trigger ``interval`` such as ``"5 minutes"``, the query keeps running. Without one,
        it processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.apply(df, WriterProgress("stream", batch_id))
            )
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
