"""Consumes the published feed and aggregates it for the risk graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import evaluate_once, parse_json_fields
from stridewatch.functions.text import as_number
from stridewatch.records.changes import payload
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.topics import FolderTopic
from stridewatch.streaming.feed import start_feed
from stridewatch.streaming.running import (
    CATCH_UP,
    TableJob,
    is_new_group,
    with_batch_time,
)

CELL_KEY = ("birth_year", "score")


class RiskGraph(TableJob):
    """Counts the feed's data points and distinct customers per birth year and score.

    Only four-digit birth years and numeric scores can be plotted; other messages are skipped.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "birth_year int, score double, points long, customers long"
        self._cells = self._table("cells", schema, _merge_cells)

    def prepare(self, feed_records: DataFrame) -> DataFrame:
        """For each cell updated by a batch, emit its running point count and a row per new customer."""
        year = F.when(
            F.col("birthYear").rlike(r"\A[0-9]{4}\z"),
            F.col("birthYear").try_cast("int"),
        )
        return (
            feed_records.select(parse_json_fields(payload(), schemas.FEED_ROW))
            .select(
                "customer",
                evaluate_once(birth_year=year, score=as_number(F.col("score"))),
            )
            .dropna(subset=CELL_KEY)
            .transform(with_batch_time)
            .groupingSets([CELL_KEY, [*CELL_KEY, "customer"]], *CELL_KEY, "customer")
            .agg(F.count("*").alias("points"), is_new_group().alias("is_new"))
            .withColumn(
                "customers",
                (F.col("is_new") & F.col("customer").isNotNull()).cast("long"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._cells.write(_merge_cells(batch), batch_id)

    def read(self) -> DataFrame:
        return self._cells.read()


def _merge_cells(rows: DataFrame) -> DataFrame:
    """Merge rows per cell: take the max of ``points`` (a running total) and sum ``customers`` (deltas)."""
    return rows.groupBy(*CELL_KEY).agg(
        F.max("points").alias("points"), F.sum("customers").alias("customers")
    )


@query
def stream_risk_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, consume it, and return the point counts per birth year and score."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark)
    feed_topic = FolderTopic(f"{folder}/feed")
    feed_query = start_feed(
        spark,
        dataset.risk_topic,
        dataset.change_topic,
        feed_topic,
        f"{folder}/state",
        CATCH_UP,
    )
    feed_query.awaitTermination()
    return RiskGraph(spark, f"{folder}/graph").catch_up(feed_topic)
