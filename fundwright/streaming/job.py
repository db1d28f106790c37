"""Base classes for streaming jobs, providing an output folder, a checkpoint and idempotent writes.

No job sets a watermark. The sources have no bound on lateness, and a watermark would drop
late-arriving data.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fundwright.sources.tables import KeyedTable


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under `root`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering `every` interval (`"1 minute"`) or availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._sink(self.transform(stream))
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return `result()`."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def _sink(self, df: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""


class AppendJob(StreamJob):
    """Appends rows with `schema` to the `table` folder exactly once, using Spark's file sink."""

    table: str
    schema: str

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{self.table}")

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        writer = df.to(StructType.fromDDL(self.schema)).writeStream
        return writer.format("parquet").option("path", f"{self.root}/{self.table}")


class UpsertJob(StreamJob):
    """Upserts a streaming aggregate into `table` by `keys`.

    Updated rows contain full totals rather than deltas, so replaying a write is idempotent.
    """

    output_mode = "update"
    table: str
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._table = KeyedTable(
            spark, f"{self.root}/{self.table}", self.schema, self.keys
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(
            lambda updates_df, _: self._table.upsert(updates_df)
        )


class ForeachBatchJob(StreamJob):
    """Passes each micro-batch to `write`, for jobs that keep several tables in sync."""

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch. An interrupted batch is replayed with the same label on restart.

        Stateful queries must fully evaluate even a replayed batch, as that commits the state store.
        """

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(
            lambda batch, batch_id: self.write(batch, f"micro-batch-{batch_id}")
        )
