"""Score statistics over event-time windows.

Windows are never finalized. Each batch merges its partial aggregates into the affected windows, so
the table updates immediately and stays correct no matter how late an event arrives.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.records.customers import birth_decade, birth_years
from stridewatch.records.risks import READING_COLUMNS, READING_DDL, get_valid_events
from stridewatch.schemas import LOG_POSITION_DDL
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage
from stridewatch.streaming.running import TableJob, deduplicate_stream

_STATISTICS_DDL = "events long, score_sum double, min_score double, max_score double"


class HourlyRisk(TableJob):
    """Aggregates deduplicated on-time events by hour. Late records are counted and sent to a side output.

    An event is late if it reached the broker more than ``allowed_lateness`` after its event time. Unlike
    a watermark, this depends only on the record itself, not on batch boundaries or other events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._allowance = allowed_lateness
        self._timely = self._table(
            "timely", f"{READING_DDL}, day date", key="customer", day="day"
        )
        self._late = self._output("late", f"{LOG_POSITION_DDL}, {READING_DDL}")
        self._hours = self._table(
            "hours",
            f"window_start timestamp_ntz, is_late boolean, {_STATISTICS_DDL}",
            _merge_hours,
        )

    def prepare(self, risk_records: DataFrame) -> DataFrame:
        is_late = F.col("record_time") > F.col("risk_time") + self._allowance
        return get_valid_events(risk_records).withColumn("is_late", is_late)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = stage(batch)
        late_events = batch.where("is_late")
        self._late.append(late_events, batch_id)
        # On-time events are within the allowed lateness, so deduplication scans only that date range.
        day = F.col("risk_time").cast("date").alias("day")
        on_time_events = batch.where(~F.col("is_late")).select(*READING_COLUMNS, day)
        on_time_events = self._timely.write_unseen(on_time_events, batch_id, "day")
        events = on_time_events.select(
            *READING_COLUMNS, F.lit(False).alias("is_late")
        ).unionByName(
            late_events.select(*READING_COLUMNS, F.lit(True).alias("is_late"))
        )
        windowed_events = events.withColumn(
            "window_start", F.window("risk_time", "1 hour").start
        )
        self._hours.write(
            _merge_hours(_with_initial_statistics(windowed_events)), batch_id
        )

    def read(self) -> DataFrame:
        def get_on_time_stat(name: str) -> Column:
            return F.max(F.when(~F.col("is_late"), F.col(name)))

        return (
            self._hours.read()
            .groupBy("window_start")
            .agg(
                F.zeroifnull(get_on_time_stat("events")).alias("events"),
                (get_on_time_stat("score_sum") / get_on_time_stat("events")).alias(
                    "mean_score"
                ),
                get_on_time_stat("min_score").alias("min_score"),
                get_on_time_stat("max_score").alias("max_score"),
                F.sum(F.when(F.col("is_late"), F.col("events")).otherwise(0)).alias(
                    "late_records"
                ),
            )
        )

    def late_records(self) -> DataFrame:
        return self._late.read(self.spark)


class DecadeWindows(TableJob):
    """Aggregates deduplicated events by birth decade over seven-day windows that slide by one day.

    ``customers`` is a static table with ``customer`` and ``birth_year`` columns.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._decades: DataFrame | None = None
        self._windows = self._table(
            "windows",
            f"window_start timestamp_ntz, birth_decade int, {_STATISTICS_DDL}",
            _merge_decades,
        )

    def prepare(self, risk_records: DataFrame, customers: DataFrame) -> DataFrame:
        self._decades = stage(customers.select("customer", birth_decade()))
        return deduplicate_stream(
            get_valid_events(risk_records).select(*READING_COLUMNS)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by customer and day so a hot key does not skew the join or the window expansion.
        events = batch.withColumn("day", F.window("risk_time", "1 day").start)
        daily_stats = _merge(
            _with_initial_statistics(events), keys=("customer", "day")
        ).join(self._decades, "customer")
        windowed_stats = daily_stats.withColumn(
            "window_start", F.window("day", "7 days", "1 day").start
        )
        self._windows.write(_merge_decades(windowed_stats), batch_id)

    def read(self) -> DataFrame:
        mean_score = (F.col("score_sum") / F.col("events")).alias("mean_score")
        return self._windows.read().select(
            "window_start", "birth_decade", "events", mean_score, "max_score"
        )


def _with_initial_statistics(events: DataFrame) -> DataFrame:
    score = F.col("score")
    return events.withColumns(
        {"events": F.lit(1), "score_sum": score, "min_score": score, "max_score": score}
    )


def _merge(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.sum("score_sum").alias("score_sum"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )


_merge_hours = partial(_merge, keys=("window_start", "is_late"))
_merge_decades = partial(_merge, keys=("window_start", "birth_decade"))


@query
def stream_risk_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly score statistics, excluding events that arrived more than a day late."""
    return HourlyRisk(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).risk_topic
    )


@query
def stream_risk_sliding_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score statistics per birth decade over seven-day sliding windows."""
    dataset = Dataset(spark, data_dir)
    job = DecadeWindows(spark, create_scratch_folder(spark))
    return job.catch_up(dataset.risk_topic, birth_years(dataset.change_records()))
