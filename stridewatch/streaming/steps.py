"""Materialized views of the step stream. Late steps are always accepted, and duplicates are dropped.

Both jobs store the deduplicated steps in a table. Each batch reads only the affected customers from it,
starting at the date of each customer's earliest new step.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.times import date_literal
from stridewatch.operators.joins import lookup_join, skew_join
from stridewatch.operators.latest import get_latest_per_key
from stridewatch.operators.periods import merge_spans
from stridewatch.operators.sequences import Sequences
from stridewatch.records.steps import (
    ASSESSMENT_KEY,
    FIRST_SCORED_TEST,
    MAX_PAUSE,
    STEPS_PER_TEST,
    blocks,
    filter_valid_steps,
)
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage
from stridewatch.streaming.running import TableJob

_BLOCKS_DDL = """
    customer string, assessment_no long, step_count int,
    started_at timestamp_ntz, last_step_at timestamp_ntz, revision long
"""
_ATTEMPTS_DDL = """
    customer string, started_at timestamp_ntz, ended_at timestamp_ntz, step_count long,
    last_day date, revision long
"""

_merge_attempts = partial(
    merge_spans, key="customer", amount="step_count", max_pause=MAX_PAUSE
)


class _StepJob(TableJob):
    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._steps = self._table(
            "steps", f"{schemas.STEP.toDDL()}, day date", key="customer", day="day"
        )

    def prepare(self, step_events: DataFrame) -> DataFrame:
        return filter_valid_steps(step_events).withColumn(
            "day", F.col("ts").cast("date")
        )


class LiveAssessments(_StepJob):
    """Maintains each customer's 30-step blocks, including the one in progress.

    A new step shifts the sequence numbers of the customer's later steps. Only those are renumbered,
    so for in-order data the cost is proportional to the number of new steps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._blocks = self._table("blocks", _BLOCKS_DDL, _merge_blocks, key="customer")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_steps = self._steps.write_unseen(batch, batch_id, "day")
        numbered_steps = (
            self._renumbered(new_steps, batch_id)
            if batch_id
            else _with_step_numbers(new_steps)
        )
        self._blocks.write(
            blocks(numbered_steps, F.lit(batch_id).cast("long").alias("revision")),
            batch_id,
        )

    def read(self) -> DataFrame:
        status = (
            F.when(F.col("step_count") < STEPS_PER_TEST, "open")
            .when(F.col("assessment_no") < FIRST_SCORED_TEST, "completed")
            .otherwise("scorable")
        )
        return self._blocks.read().drop("revision").withColumn("status", status)

    def _renumbered(self, new_steps: DataFrame, batch_id: int) -> DataFrame:
        """Return the new steps and any stored steps they may shift, with updated step numbers."""
        earliest_new_ts = stage(
            new_steps.groupBy("customer").agg(F.min("ts").alias("resumed_at"))
        )
        recent_steps = self._steps.read(
            before=batch_id, where=self._steps.near(new_steps)
        )
        affected_steps = stage(
            lookup_join(recent_steps, earliest_new_ts, "customer")
            .where(F.col("ts") >= F.col("resumed_at"))
            .drop("resumed_at")
        )
        existing_counts = (
            self._blocks.read(
                before=batch_id, matching=earliest_new_ts.select("customer")
            )
            .groupBy("customer")
            .agg(F.sum("step_count").alias("stored"))
        )
        step_offsets = existing_counts.join(
            affected_steps.groupBy("customer").count(), "customer", "left"
        ).select("customer", (F.col("stored") - F.zeroifnull("count")).alias("unmoved"))
        numbered_steps = _with_step_numbers(new_steps.unionByName(affected_steps))
        return skew_join(
            numbered_steps, step_offsets, "customer", how="left"
        ).withColumn("step_no", F.col("step_no") + F.zeroifnull("unmoved"))


def _with_step_numbers(distinct_steps: DataFrame) -> DataFrame:
    return (
        Sequences.of(distinct_steps, ["customer"], ["ts", "step_id"])
        .numbered("step_no")
        .rows()
    )


def _merge_blocks(rows: DataFrame) -> DataFrame:
    """Return the latest revision of each block, with the earliest ``started_at`` across revisions.

    A revision may cover only the end of a block, and new steps can only move its start earlier.
    """
    return get_latest_per_key(
        rows, ASSESSMENT_KEY, ["revision"], started_at=F.min("started_at")
    )


class StepAttempts(_StepJob):
    """Sessionizes each customer's steps into attempts, splitting on gaps longer than a minute.

    Each batch merges its new steps with overlapping or adjacent stored attempts, so restarts and late
    steps never split an attempt. An attempt merged into another gets a tombstone with ``step_count`` 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._attempts = self._table(
            "attempts",
            _ATTEMPTS_DDL,
            _get_latest_revisions,
            key="customer",
            day="last_day",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_steps = self._steps.write_unseen(batch, batch_id, "day")
        spans = new_steps.selectExpr(
            "customer", "ts AS started_at", "ts AS ended_at", "1L AS step_count"
        )
        upserts = self._united(spans, batch_id) if batch_id else _merge_attempts(spans)
        metadata_cols = {
            "last_day": F.col("ended_at").cast("date"),
            "revision": F.lit(batch_id).cast("long"),
        }
        self._attempts.write(upserts.withColumns(metadata_cols), batch_id)

    def read(self) -> DataFrame:
        outcome = (
            F.when(F.col("step_count") < STEPS_PER_TEST, "abandoned")
            .when(F.col("step_count") == STEPS_PER_TEST, "complete")
            .otherwise("overrun")
        )
        attempts = (
            self._attempts.read().where("step_count > 0").drop("last_day", "revision")
        )
        return attempts.withColumn("outcome", outcome)

    def _united(self, spans: DataFrame, batch_id: int) -> DataFrame:
        time_bounds = spans.groupBy("customer").agg(
            F.min("started_at").alias("first"), F.max("ended_at").alias("last")
        )
        day_before = F.greatest(
            F.date_sub(F.col("first").cast("date"), 1), date_literal(date.min)
        )
        # ended_at never decreases between revisions, so this filter cannot exclude a newer revision.
        day_filter = self._attempts.near(time_bounds.withColumn("last_day", day_before))
        existing_attempts = self._attempts.read(
            before=batch_id, where=day_filter, matching=time_bounds.select("customer")
        )
        is_within_gap = (F.col("ended_at") >= F.col("first") - MAX_PAUSE) & (
            F.col("started_at") <= F.col("last") + MAX_PAUSE
        )
        candidates = lookup_join(
            existing_attempts.where("step_count > 0"), time_bounds, "customer"
        )
        affected_attempts = stage(candidates.where(is_within_gap).select(spans.columns))
        tombstones = affected_attempts.withColumn("step_count", F.lit(0))
        revisions = _merge_attempts(spans.unionByName(affected_attempts)).unionByName(
            tombstones
        )
        return get_latest_per_key(revisions, ["customer", "started_at"], ["step_count"])


def _get_latest_revisions(attempts: DataFrame) -> DataFrame:
    return get_latest_per_key(attempts, ["customer", "started_at"], ["revision"])


@query
def stream_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's assessments from the step stream, including the one in progress."""
    return LiveAssessments(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).step_source
    )


@query
def stream_step_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the step stream into attempts, each labeled abandoned, complete or overrun."""
    return StepAttempts(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).step_source
    )
