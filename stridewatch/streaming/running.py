"""Helpers for starting streaming queries, and base classes for jobs that update tables incrementally."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stridewatch.session import default_settings
from stridewatch.sources.scratch import scratch_scope
from stridewatch.sources.sinks import FolderSink, Sink
from stridewatch.sources.tables import AppendOnlyFolder, MergeOnReadTable
from stridewatch.sources.topics import Source

# State can outgrow the heap, so use the RocksDB state store unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Trigger:
    """Trigger settings: process available data and stop, or run a batch every ``interval`` until stopped."""

    until_caught_up: bool = False
    interval: str = "0 seconds"


LIVE = Trigger()
CATCH_UP = Trigger(until_caught_up=True)


def start(
    stream: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Start writing a stream to a sink, resuming from the checkpoint if it exists."""
    writer = sink.writer(stream).option("checkpointLocation", checkpoint)
    if trigger.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger.interval)
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        return writer.start()


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column. The timestamp is checkpointed, so it is stable across batch replays."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate over ``batch_time`` that is true only in the batch where a group first appears."""
    return F.min("batch_time") == F.max("batch_time")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, with no time limit. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not overload a single task.
    """
    aggregated = (
        with_batch_time(stream)
        .groupBy(*stream.columns)
        .agg(is_new_group().alias("_is_new"))
    )
    return aggregated.where("_is_new").drop("_is_new")


class StreamJob(ABC):
    """Base class for resumable jobs. The output and checkpoint share a folder, as they must stay in sync."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def prepare(self, *inputs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to write or process from the inputs passed to ``start``."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the writer for the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, *inputs: Source | DataFrame, trigger: Trigger = LIVE
    ) -> StreamingQuery:
        """Start or resume the job. Sources are read as streams; DataFrames are used as is."""
        input_dfs = (
            source if isinstance(source, DataFrame) else source.read_stream(self.spark)
            for source in inputs
        )
        return start(self.prepare(*input_dfs), self, self.checkpoint, trigger)

    def catch_up(self, *inputs: Source | DataFrame) -> DataFrame:
        """Process all currently available source data and return the result."""
        self.start(*inputs, trigger=CATCH_UP).awaitTermination()
        return self.read()


class AppendJob(StreamJob):
    """A job that appends its prepared rows to the Parquet folder ``rows`` with exactly-once semantics."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, *partition_by: str
    ):
        super().__init__(spark, folder)
        self.output = FolderSink(f"{folder}/rows", schema, partition_by)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.output.writer(stream)

    def read(self) -> DataFrame:
        return self.output.read(self.spark)


class TableJob(StreamJob):
    """A job that merges its prepared rows into tables using ``foreachBatch``."""

    output_mode = "append"

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the tables. Implementations must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def apply_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch, batch_id)

        return stream.writeStream.outputMode(self.output_mode).foreachBatch(
            apply_with_cleanup
        )

    def _table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        **layout: str,
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, f"{self.folder}/{name}", schema, merge, **layout
        )

    def _output(self, name: str, schema: str) -> AppendOnlyFolder:
        return AppendOnlyFolder(f"{self.folder}/{name}", schema)
