"""The risk feed: each score joined to its customer's birth year, for the risk graph.

This is a plain inner join with no validation or deduplication, so a customer with two profile
writes produces each score twice. ``streaming.feed`` runs the same join as a streaming query.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import to_keyed_json
from stridewatch.functions.times import date_literal
from stridewatch.operators.joins import lookup_join
from stridewatch.records.customers import birth_year_text, profile_writes
from stridewatch.records.risks import risk_events
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.tables import DatePartitionedTable
from stridewatch.sources.topics import Topic


def feed_rows(
    risk_records: DataFrame, change_records: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Join each risk event to every profile write for the same customer.

    ``passthrough_cols`` lists additional risk record columns to include in the output.
    """
    profiles = profile_writes(change_records).select(
        F.col("email").alias("customer"), birth_year_text()
    )
    return (
        lookup_join(risk_events(risk_records), profiles, "customer")
        .withColumn("email", F.col("customer"))
        .select(*passthrough_cols, *schemas.FEED_ROW.names)
    )


class StoredFeed:
    """The feed as a table partitioned by ``feed_date``, the date of the risk record."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = DatePartitionedTable(
            spark, folder, f"feed_date date, {schemas.FEED_ROW.toDDL()}", "feed_date"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def backfill(
        self,
        risk_topic: Topic,
        change_topic: Topic,
        first_date: date = date.min,
        last_date: date = date.max,
    ) -> None:
        """Rebuild the partitions in an inclusive date range (all by default), leaving the others unchanged."""
        risk_records = (
            risk_topic.read_covering(self._spark, first_date, last_date)
            .withColumn("feed_date", F.col("record_time").cast("date"))
            .where(
                F.col("feed_date").between(
                    date_literal(first_date), date_literal(last_date)
                )
            )
        )
        feed_df = feed_rows(risk_records, change_topic.read(self._spark), "feed_date")
        self._table.replace(feed_df, first_date, last_date)


@query
def join_risk_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each risk score to the birth year from every profile write for its customer."""
    data = Dataset(spark, data_dir)
    return feed_rows(data.risk_records(), data.change_records())


@query
def risk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed messages in batch, with the customer as the key and the joined row as the JSON value."""
    return to_keyed_json(join_risk_customer(spark, data_dir), "customer")


@query
def risk_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed from both stored topics into a date-partitioned table."""
    data = Dataset(spark, data_dir)
    feed = StoredFeed(spark, create_scratch_folder(spark))
    feed.backfill(data.risk_topic, data.change_topic)
    return feed.read()
