"""Durable archive of raw topics, for replay beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.topics import FolderTopic
from stridewatch.streaming.running import CATCH_UP, AppendJob


class TopicArchive(AppendJob):
    """Archives each record of a topic exactly once and unmodified, partitioned by month.

    Records arrive in time order, so Parquet statistics on ``record_date`` allow pruning by day within a month.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{schemas.TOPIC_RECORD.toDDL()}, record_date date, record_month date"
        super().__init__(spark, folder, schema, "record_month")

    def prepare(self, records_df: DataFrame) -> DataFrame:
        record_date = F.col("record_time").cast("date")
        return records_df.withColumns(
            {"record_date": record_date, "record_month": F.trunc(record_date, "month")}
        )

    def as_topic(self) -> FolderTopic:
        """Return the archive as a topic that any job can read."""
        return FolderTopic(self.output.path)

    def manifest(self) -> DataFrame:
        """Summarize record counts, payload sizes and offset ranges by partition and date."""
        return (
            self.read()
            .groupBy("partition_no", "record_date")
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.col("record_value").isNull()).alias("null_values"),
                F.sum(F.zeroifnull(F.octet_length("record_value"))).alias(
                    "value_bytes"
                ),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
            )
        )


@query
def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the change and risk topics concurrently and return their combined manifest."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark)
    sources = {"change_topic": dataset.change_topic, "risk_topic": dataset.risk_topic}
    archives = {name: TopicArchive(spark, f"{folder}/{name}") for name in sources}
    streaming_queries = [
        archives[name].start(source, trigger=CATCH_UP)
        for name, source in sources.items()
    ]
    for streaming_query in streaming_queries:
        streaming_query.awaitTermination()
    change_manifest_df, risk_manifest_df = (
        archive.manifest().select(F.lit(name).alias("topic"), "*")
        for name, archive in archives.items()
    )
    return change_manifest_df.union(risk_manifest_df)
