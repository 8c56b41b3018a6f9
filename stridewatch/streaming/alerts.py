"""Alerting jobs for the risk stream. Records are expected to arrive in log order.

Per-customer state is stored in tables, so each micro-batch is plain SQL and hot keys are parallelized
like any other work. Delivery is exactly-once to the output folder and at-least-once to an optional topic.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.payloads import to_keyed_json
from stridewatch.functions.times import epoch_micros
from stridewatch.operators.joins import skew_join
from stridewatch.operators.sequences import Sequences
from stridewatch.records.risks import (
    READING_COLUMNS,
    READING_DDL,
    rejection_reason,
    parse_risk_events,
    get_valid_events,
)
from stridewatch.schemas import LOG_ORDER, LOG_POSITION_DDL, RECORD_ID
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage
from stridewatch.sources.topics import Topic
from stridewatch.streaming.running import TableJob


class _AlertJob(TableJob):
    def __init__(
        self, spark: SparkSession, folder: str, schema: str, topic: Topic | None
    ):
        super().__init__(spark, folder)
        self._alerts = self._output("alerts", schema)
        self._topic = topic

    def read(self) -> DataFrame:
        return self._alerts.read(self.spark)

    def _raise(self, alerts_df: DataFrame, batch_id: int) -> None:
        if self._topic is not None:
            alerts_df = stage(alerts_df)
            self._topic.publish(to_keyed_json(alerts_df, "customer"), batch_id)
        self._alerts.append(alerts_df, batch_id)


class JumpAlerts(_AlertJob):
    """Alerts when a customer's score differs from their previous score by at least ``threshold``.

    Only events newer than all of the customer's previous events are evaluated, which excludes duplicates,
    rescored events and late arrivals. When a partition lags, an event may be skipped solely because a later
    record in the log was read first. These events are written to the ``overtaken`` folder; the affected
    customers may have missing or false alerts around that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = 10,
        topic: Topic | None = None,
    ):
        previous_ddl = "previous_time timestamp_ntz, previous_score double"
        super().__init__(
            spark,
            folder,
            f"{READING_DDL}, {previous_ddl}, alerted_at timestamp_ntz",
            topic,
        )
        self._points = threshold
        latest_event_ddl = "newest struct<risk_time timestamp_ntz, earliness array<long>, score double>"
        max_position_ddl = f"reached struct<{LOG_POSITION_DDL}>"
        self._newest = self._table(
            "newest",
            f"customer string, {latest_event_ddl}, {max_position_ddl}",
            _get_latest_per_customer,
            key="customer",
        )
        self._overtaken = self._output(
            "overtaken", f"{LOG_POSITION_DDL}, {READING_DDL}"
        )

    def overtaken_events(self) -> DataFrame:
        return self._overtaken.read(self.spark)

    def prepare(self, risk_records_df: DataFrame) -> DataFrame:
        return get_valid_events(risk_records_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The max of this struct is the last accepted event: latest event time, then earliest log position.
        log_position = [epoch_micros(F.col("record_time")), *RECORD_ID]
        tiebreaker = F.array(*map(F.bitwise_not, log_position)).alias("earliness")
        sortable_event = F.struct("risk_time", tiebreaker, "score")

        events_df = stage(batch_df)
        updates_df = _get_latest_per_customer(
            events_df.withColumns(
                {"newest": sortable_event, "reached": F.struct(*LOG_ORDER)}
            )
        )
        customers_df = self._newest.write(updates_df, batch_id).select("customer")
        state_df = self._newest.read(before=batch_id, matching=customers_df)
        is_out_of_order = (F.struct(*LOG_ORDER) < F.col("reached")) & (
            F.col("risk_time") <= F.col("newest.risk_time")
        )
        self._overtaken.append(
            skew_join(events_df, state_df, "customer").where(is_out_of_order), batch_id
        )

        ordered_events = Sequences.of(events_df, ["customer"], LOG_ORDER)
        ordered_events = ordered_events.running(
            maxima={"in_batch": sortable_event}, inclusive=False
        ).rows()
        alerts_df = (
            skew_join(ordered_events, state_df, "customer", how="left")
            .withColumn("previous", F.greatest("newest", "in_batch"))
            .where(F.col("risk_time") > F.col("previous.risk_time"))
            .where(F.abs(F.col("score") - F.col("previous.score")) >= self._points)
            .select(
                *READING_COLUMNS,
                F.col("previous.risk_time").alias("previous_time"),
                F.col("previous.score").alias("previous_score"),
                F.col("record_time").alias("alerted_at"),
            )
        )
        self._raise(alerts_df, batch_id)


def _get_latest_per_customer(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer").agg(
        F.max("newest").alias("newest"), F.max("reached").alias("reached")
    )


class SilenceAlerts(_AlertJob):
    """Alerts once when no valid event has arrived for a customer for longer than ``timeout``.

    The current time is the maximum ``record_time`` across all records, so replays are deterministic
    and one customer's record can trigger an alert for another.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(days=14),
        topic: Topic | None = None,
    ):
        schema = "customer string, last_seen_at timestamp_ntz, alert_at timestamp_ntz"
        super().__init__(spark, folder, schema, topic)
        self._silence = timeout
        self._clock = self._table("clock", "now long", _get_latest_time)
        self._seen = self._table(
            "seen",
            "customer string, last_seen_at timestamp_ntz",
            _merge_last_seen,
            key="customer",
        )
        # The last-seen state sorted by deadline, in epoch microseconds to enable Parquet data skipping.
        self._deadlines = self._table(
            "deadlines", "customer string, deadline long", _merge_deadlines
        )

    def prepare(self, risk_records_df: DataFrame) -> DataFrame:
        """Select each record's customer and timestamp, with a null customer for invalid events."""
        customer = F.when(rejection_reason().isNull(), F.col("customer")).alias(
            "customer"
        )
        return parse_risk_events(risk_records_df).select(customer, "record_time")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # No gap within a window can exceed the timeout, so only its first and last events matter.
        window_start = F.window(
            "record_time", f"{self._silence.total_seconds():f} seconds"
        ).start
        activity_df = stage(
            batch_df.withColumn("slot", window_start)
            .groupBy("customer", "slot")
            .agg(
                F.min("record_time").alias("seen_at"),
                F.max("record_time").alias("last_seen_at"),
            )
            .drop("slot")
        )
        self._clock.write(
            activity_df.agg(F.max(epoch_micros(F.col("last_seen_at"))).alias("now")),
            batch_id,
        )
        previous_time = self._time_before(batch_id)
        current_time = self._time_before(batch_id + 1)
        activity_df = activity_df.where(F.col("customer").isNotNull())
        alert_at = F.col("last_seen_at") + self._silence
        last_seen_df = self._seen.write(_merge_last_seen(activity_df), batch_id)
        self._deadlines.write(
            _merge_deadlines(
                last_seen_df.withColumn("deadline", epoch_micros(alert_at))
            ),
            batch_id,
        )

        due_df = self._deadlines.read(
            before=batch_id,
            where=F.col("deadline").between(previous_time, current_time),
        )
        candidates_df = last_seen_df.select("customer").union(due_df.select("customer"))
        pending_df = self._seen.read(before=batch_id, matching=candidates_df).where(
            epoch_micros(alert_at) >= previous_time
        )
        next_seen = F.lead("seen_at").over(
            Window.partitionBy("customer").orderBy("last_seen_at")
        )
        timed_out_df = (
            activity_df.unionByName(
                pending_df.withColumn("seen_at", F.col("last_seen_at"))
            )
            .withColumn("next_seen_at", next_seen)
            .where(
                F.coalesce(epoch_micros(F.col("next_seen_at")), F.lit(current_time))
                > epoch_micros(alert_at)
            )
        )
        self._raise(
            timed_out_df.select("customer", "last_seen_at", alert_at.alias("alert_at")),
            batch_id,
        )

    def _time_before(self, batch_id: int) -> int:
        return (
            self._clock.read(before=batch_id)
            .agg(F.coalesce(F.max("now"), F.lit(-(2**63))))
            .first()[0]
        )


def _merge_deadlines(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("customer")
        .agg(F.max("deadline").alias("deadline"))
        .sortWithinPartitions("deadline")
    )


def _get_latest_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("now").alias("now"))


def _merge_last_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer").agg(F.max("last_seen_at").alias("last_seen_at"))


@query
def stream_risk_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for customers whose score changed by ten or more points."""
    return JumpAlerts(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).risk_topic
    )


@query
def stream_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for customers who went more than 14 days without a score."""
    return SilenceAlerts(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).risk_topic
    )
