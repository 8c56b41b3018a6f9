"""Streaming sinks other than topics. Like topics, they implement ``writer(stream_df)``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stridewatch.sources.scratch import scratch_scope, stage
from stridewatch.sources.tables import MergeOnReadTable


class Sink(Protocol):
    """Interface for streaming sinks."""

    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter: ...


class Publisher(Protocol):
    """Interface for sinks that accept one micro-batch at a time, such as topics and the console."""

    def publish(self, batch_df: DataFrame, batch_id: int, /) -> None: ...


@dataclass(frozen=True)
class FolderSink:
    """Appends each row exactly once to a Parquet folder."""

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(*self.partition_by)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all committed batches."""
        return spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each batch's ID, row count and first rows, and optionally persists all rows to a table.

    Spark's built-in console sink collects the entire batch to print twenty rows, which runs out of
    memory on a large backlog. This sink collects only the rows it prints.
    """

    rows_shown: int = 20
    keep_in: MergeOnReadTable | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.publish)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized_df = (
                self.keep_in.write(batch_df, batch_id)
                if self.keep_in
                else stage(batch_df)
            )
            print(f"Batch: {batch_id} ({materialized_df.count()} rows)")
            materialized_df.show(self.rows_shown)
