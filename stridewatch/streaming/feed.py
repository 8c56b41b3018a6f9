"""The main job: joins the risk score and customer streams and publishes the result for the risk graph.

There is no watermark. A score is buffered until its customer arrives, and a new customer record joins
all earlier scores, so state for both sides is retained indefinitely. See ``bounded_feed`` and
``enrichment`` for joins that retain less state.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import to_keyed_json
from stridewatch.functions.times import moment
from stridewatch.operators.joins import repeat_rows, skew_join
from stridewatch.plans.decoding import decode_key_value
from stridewatch.records.customers import birth_year_text, profile_writes
from stridewatch.records.risks import risk_events
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.sinks import Publisher
from stridewatch.sources.tables import AppendOnlyFolder
from stridewatch.sources.topics import FolderTopic, Topic
from stridewatch.streaming.running import CATCH_UP, LIVE, TableJob, Trigger, start


class LiveFeed(TableJob):
    """Emits one row per (risk event, profile write) pair of a customer, regardless of arrival order.

    Pairs with the same score and birth year are identical, so the state holds only per-customer counts
    of each score and birth year. Counts are pre-aggregated before the shuffle, and the pairs are
    distributed across all tasks after the join. This handles a hot key on either topic at any time,
    whereas Spark's built-in stream-stream join would process all rows for that key in one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        emit: Callable[[DataFrame, int], None],
    ):
        super().__init__(spark, checkpoint)
        self.checkpoint = checkpoint
        self._emit = emit
        schema = "customer string, is_score boolean, value string, copies long"
        self._tallies = self._table("tallies", schema, _merge_counts, key="customer")

    def prepare(self, risk_records: DataFrame, change_records: DataFrame) -> DataFrame:
        scores = risk_events(risk_records).select("customer", F.lit(True), "score")
        years = profile_writes(change_records).select(
            "email", F.lit(False), birth_year_text()
        )
        return (
            scores.union(years)
            .toDF("customer", "is_score", "value")
            .dropna(subset="customer")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_counts = self._tallies.write(
            _merge_counts(batch.withColumn("copies", F.lit(1))), batch_id
        )
        opposite_side_keys = new_counts.select(
            "customer", (~F.col("is_score")).alias("is_score")
        )
        existing_counts = self._tallies.read(
            before=batch_id, matching=opposite_side_keys
        )
        counts = new_counts.withColumn("is_new", F.lit(True)).unionByName(
            existing_counts.withColumn("is_new", F.lit(False))
        )
        scores, years = (
            counts.where(predicate).select(
                "customer", F.struct("value", "copies", "is_new").alias(name)
            )
            for name, predicate in (("scores", "is_score"), ("years", "NOT is_score"))
        )
        pairs = skew_join(scores, years, "customer").where(
            "scores.is_new OR years.is_new"
        )
        pair_counts = pairs.select(
            "customer",
            F.col("scores.value").alias("score"),
            F.col("customer").alias("email"),
            F.col("years.value").alias("birthYear"),
            (F.col("scores.copies") * F.col("years.copies")).alias("copies"),
        )
        self._emit(repeat_rows(pair_counts, "copies"), batch_id)

    def read(self) -> DataFrame:
        """Return the join state: per-customer counts of each score and birth year."""
        return self._tallies.read()


def _merge_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("customer", "is_score", "value").agg(
        F.sum("copies").alias("copies")
    )


def start_feed(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    sink: Publisher,
    checkpoint: str,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Publish each joined row as JSON, keyed by customer."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.publish(to_keyed_json(batch, "customer"), batch_id)

    return LiveFeed(spark, checkpoint, publish).start(
        risk_topic, change_topic, trigger=trigger
    )


def replay_with_restarts(
    spark: SparkSession,
    input_batches: Sequence[tuple[DataFrame, DataFrame]],
    folder: str,
) -> DataFrame:
    """Simulate checkpoint recovery by stopping the join after each batch of risk and change records.

    Every run restarts from the same checkpoint and appends to the same output. The returned rows
    are tagged with the number of the run that emitted them.
    """
    topics = FolderTopic(f"{folder}/risks"), FolderTopic(f"{folder}/changes")
    output = AppendOnlyFolder(
        f"{folder}/rows", f"run_no int, {schemas.FEED_ROW.toDDL()}"
    )

    def append(run_no: int, batch: DataFrame, batch_id: int) -> None:
        output.append(batch.withColumn("run_no", F.lit(run_no)), batch_id)

    for run_no, input_batch in enumerate(input_batches, 1):
        for records, topic in zip(input_batch, topics):
            records.write.mode("append").parquet(topic.path)
        LiveFeed(spark, f"{folder}/state", partial(append, run_no)).catch_up(*topics)
    return output.read(spark)


@query
def stream_risk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job until it has caught up, and return the messages it published."""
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
    return decode_key_value(feed_topic.read(spark))


@query
def stream_risk_feed_restart(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[datetime] = (datetime(2024, 3, 1), datetime(2024, 5, 1)),
) -> DataFrame:
    """Return the join output when the job is restarted at each ``record_time`` cutoff in ``stops``."""
    dataset = Dataset(spark, data_dir)
    run_index = sum(
        ((F.col("record_time") >= moment(cutoff)).cast("int") for cutoff in stops),
        F.lit(0),
    )
    input_batches = [
        (
            dataset.risk_records().where(run_index == i),
            dataset.change_records().where(run_index == i),
        )
        for i in range(len(stops) + 1)
    ]
    return replay_with_restarts(spark, input_batches, create_scratch_folder(spark))


@query
def stream_join_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join output after a change feed outage, where all scores arrive before any customer."""
    dataset = Dataset(spark, data_dir)
    risks = dataset.risk_records()
    changes = dataset.change_records()
    always_false = F.lit(False)
    input_batches = [
        (risks, changes.where(always_false)),
        (risks.where(always_false), changes),
    ]
    return replay_with_restarts(spark, input_batches, create_scratch_folder(spark))


@query
def sink_keyed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the risk stream's scores, keyed by customer, and return the topic's messages."""
    folder = create_scratch_folder(spark)
    topic = FolderTopic(f"{folder}/scores")
    events = risk_events(Dataset(spark, data_dir).risk_topic.read_stream(spark))
    messages = to_keyed_json(events.select("customer", "score"), "customer")
    start(messages, topic, f"{folder}/checkpoint", CATCH_UP).awaitTermination()
    return decode_key_value(topic.read(spark))
