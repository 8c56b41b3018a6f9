"""Cleaned tables built from the risk stream: validated events, deduplicated events and latest scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.payloads import is_json_object
from stridewatch.operators.latest import get_top_n_per_key
from stridewatch.records.changes import payload
from stridewatch.records.risks import (
    READING_COLUMNS,
    READING_DDL,
    rejection_reason,
    deduplicate_events,
    parse_risk_events,
    get_valid_events,
)
from stridewatch.schemas import (
    LOG_ORDER,
    LOG_POSITION_DDL,
    RAW_BYTES,
    RECORD_ID,
    TOPIC_RECORD,
)
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.streaming.running import AppendJob, TableJob, deduplicate_stream


class RiskIngest(AppendJob):
    """Loads valid risk records into a typed table and quarantines the rest with a reason and raw bytes.

    Both are partitions of the same sink, so a single commit writes each record to exactly one of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{TOPIC_RECORD.toDDL()}, status string, {READING_DDL}, shelf string"
        super().__init__(spark, folder, schema, "shelf")

    def prepare(self, risk_records: DataFrame) -> DataFrame:
        status = F.when(~is_json_object(payload(), "customer"), "unreadable").otherwise(
            rejection_reason()
        )
        is_invalid = F.col("status") != "valid"
        return (
            parse_risk_events(risk_records)
            .withColumn("status", F.coalesce(status, F.lit("valid")))
            .withColumns({name: F.when(is_invalid, F.col(name)) for name in RAW_BYTES})
            .withColumn("shelf", F.when(is_invalid, "quarantine").otherwise("table"))
        )

    def table(self) -> DataFrame:
        return (
            self.read()
            .where(F.col("shelf") == "table")
            .select(*LOG_ORDER, *READING_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        return self.read().where(F.col("shelf") == "quarantine").drop("shelf")


class DistinctEvents(TableJob):
    """Appends the first occurrence of each valid event. Deduplication state is retained indefinitely."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = self._output("events", READING_DDL)

    def prepare(self, risk_records: DataFrame) -> DataFrame:
        return deduplicate_stream(
            get_valid_events(risk_records).select(*READING_COLUMNS)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._events.append(batch, batch_id)

    def read(self) -> DataFrame:
        return self._events.read(self.spark)


class LatestRisk(TableJob):
    """Maintains each customer's two latest readings, ordered by event time rather than arrival time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._newest = self._table(
            "readings", f"{READING_DDL}, {LOG_POSITION_DDL}", _get_latest_two_readings
        )

    def prepare(self, risk_records: DataFrame) -> DataFrame:
        return get_valid_events(risk_records)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._newest.write(_get_latest_two_readings(batch), batch_id)

    def read(self) -> DataFrame:
        has_previous = F.count("*") == 2
        return (
            self._newest.read()
            .groupBy("customer")
            .agg(
                F.max("risk_time").alias("risk_time"),
                F.max_by("score", "risk_time").alias("score"),
                F.when(has_previous, F.min("risk_time")).alias("previous_time"),
                F.when(has_previous, F.min_by("score", "risk_time")).alias(
                    "previous_score"
                ),
            )
        )


def _get_latest_two_readings(events: DataFrame) -> DataFrame:
    return get_top_n_per_key(
        deduplicate_events(events), ["customer"], [F.desc("risk_time")], 2
    )


@query
def ingest_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested risk record, valid or quarantined, with its validation status."""
    ingested = RiskIngest(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).risk_topic
    )
    return ingested.select(*RECORD_ID, "status", "customer", "score", "risk_time")


@query
def stream_risk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid risk events, dropping duplicates resent by the producer."""
    return DistinctEvents(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).risk_topic
    )


@query
def stream_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest and previous scores."""
    return LatestRisk(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).risk_topic
    )
