"""Topics backed by Kafka or a Parquet folder, with a common interface.

Reads return the ``schemas.TOPIC_RECORD`` columns. Writes expect ``key`` and ``value`` columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from stridewatch import schemas
from stridewatch.functions.times import date_literal, from_zoned
from stridewatch.sources.files import Folder
from stridewatch.sources.tables import AppendOnlyFolder

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


class ParquetSource:
    """A Parquet file or folder with an explicit schema, readable as a batch or a stream."""

    def __init__(
        self, path: str, schema: StructType, options: Mapping[str, str] | None = None
    ):
        self.path = path
        self.schema = schema
        self.options = dict(options or {})

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.schema(self.schema).options(**self.options).parquet(self.path)
        return df.select(*self.schema.names)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read as a stream, starting with the existing files."""
        path, folder = self.path, Folder(spark, self.path)
        reader = spark.readStream.schema(self.schema)
        if folder.is_file():
            # The streaming file source requires a folder or a glob, so wrap a single file in a glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        elif not folder.find(f"{{{','.join(self.schema.names)}}}=*"):
            # Partitions on columns outside the schema (e.g. in an archive) may appear after the stream starts.
            reader = reader.option("recursiveFileLookup", "true")
        return reader.options(**self.options).parquet(path).select(*self.schema.names)


class FolderTopic(ParquetSource):
    """A topic stored as Parquet files.

    There is no broker to assign offsets, so each write task acts as a partition, with offsets that
    increase across publishes but are not contiguous. Messages that already have a ``record_offset``
    keep it and go to partition 0. Concurrent writers are not supported.
    """

    def __init__(self, path: str, options: Mapping[str, str] | None = None):
        super().__init__(path, schemas.TOPIC_RECORD, options)
        self._files = AppendOnlyFolder(path, schemas.TOPIC_RECORD)

    def read_covering(self, spark: SparkSession, first: date, last: date) -> DataFrame:
        """Read a superset of the records in a date range. Archives are pruned by their ``record_date``."""
        schema_with_date = StructType(
            [*self.schema, StructField("record_date", DateType())]
        )
        record_date = F.col("record_date")
        date_filter = record_date.isNull() | record_date.between(
            date_literal(first), date_literal(last)
        )
        return (
            ParquetSource(self.path, schema_with_date, self.options)
            .read(spark)
            .where(date_filter)
            .drop("record_date")
        )

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Append messages. Publishing a streaming micro-batch is idempotent."""
        self._files.append(self._as_records(messages_df), batch_id)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once delivery."""
        return messages_df.writeStream.foreachBatch(self.publish)

    def _as_records(self, messages_df: DataFrame) -> DataFrame:
        if "record_offset" in messages_df.columns:
            partition = F.lit(0)
            offset = F.col("record_offset")
        else:
            base_offset = self._files.next_number(messages_df.sparkSession) << _ROW_BITS
            partition = F.spark_partition_id()
            offset = base_offset + F.monotonically_increasing_id() % 2**_ROW_BITS
        return messages_df.select(
            offset.cast("long").alias("record_offset"),
            partition.cast("long").alias("partition_no"),
            from_zoned(F.current_timestamp()).alias("record_time"),
            F.col("key").cast("binary").alias("record_key"),
            F.col("value").cast("binary").alias("record_value"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_records(
            spark.read.format("kafka").options(**self._reading()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read as a stream, starting from the earliest retained offset."""
        return self._as_records(
            spark.readStream.format("kafka").options(**self._reading()).load()
        )

    def read_covering(self, spark: SparkSession, first: date, last: date) -> DataFrame:
        """Read the whole topic regardless of the date range, as producer timestamps may be out of order."""
        return self.read(spark)

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Append messages. Kafka does not deduplicate retried micro-batches."""
        writer = messages_df.select("key", "value").write.format("kafka")
        writer.options(**self._writing()).mode("append").save()

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once delivery: retried tasks resend their messages."""
        writer = messages_df.select("key", "value").writeStream.format("kafka")
        return writer.options(**self._writing())

    def _reading(self) -> dict[str, str]:
        return self._connector_options(subscribe=self.name, startingOffsets="earliest")

    def _writing(self) -> dict[str, str]:
        return self._connector_options(topic=self.name)

    def _connector_options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @staticmethod
    def _as_records(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("offset").alias("record_offset"),
            F.col("partition").cast("long").alias("partition_no"),
            from_zoned(F.col("timestamp")).alias("record_time"),
            F.col("key").alias("record_key"),
            F.col("value").alias("record_value"),
        )


Topic = FolderTopic | KafkaTopic
Source = ParquetSource | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a folder path.

    Spark source options can be passed as a query string: ``?maxOffsetsPerTrigger=500000&minPartitions=400``.
    """
    location, options = _split_options(address)
    if not location.startswith("kafka://"):
        return FolderTopic(location, options)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {location}")
    return KafkaTopic(servers, name, options)


def open_steps(address: str) -> ParquetSource:
    """Open a folder of step events. Accepts source options in the same form as ``open_topic``."""
    location, options = _split_options(address)
    return ParquetSource(location, schemas.STEP, options)


def _split_options(address: str) -> tuple[str, dict[str, str]]:
    location, _, query_string = address.partition("?")
    return location, dict(parse_qsl(query_string))
