"""Group step events into balance tests and extract gait features.

Each customer's distinct steps are ordered by time and id, then split into consecutive blocks of 30. A
complete block is an *assessment*. It is *unbroken* if its duration is positive and no pause exceeds a minute.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.functions.payloads import evaluate_once
from stridewatch.functions.times import MICROS_PER_SECOND, MICROSECOND, epoch_micros
from stridewatch.operators.sequences import Sequences

STEPS_PER_TEST = 30
FIRST_SCORED_TEST = 4
MAX_PAUSE = timedelta(seconds=60)

INTERVALS_PER_TEST = STEPS_PER_TEST - 1
ASSESSMENT_KEY = ("customer", "assessment_no")


def filter_valid_steps(step_events: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer and timestamp, including duplicates."""
    return step_events.where(F.col("customer").isNotNull() & F.col("ts").isNotNull())


def number_steps(step_events: DataFrame) -> DataFrame:
    """Deduplicate each customer's steps and assign a zero-based ``step_no``."""
    return Sequences.number_distinct(
        filter_valid_steps(step_events), "customer", "ts", "step_id", "step_no"
    )


def blocks(
    steps: DataFrame, *aggregates: Column, size: int = STEPS_PER_TEST
) -> DataFrame:
    """Aggregate numbered steps by customer and ``assessment_no``, including any incomplete final block.

    ``step_count`` is the one-based position of the last step within its block.
    """
    return steps.groupBy(
        "customer", F.expr(f"step_no div {size} + 1").alias("assessment_no")
    ).agg(
        (F.max(F.pmod("step_no", size)) + 1).cast("int").alias("step_count"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_step_at"),
        *aggregates,
    )


def assessments(step_events: DataFrame, size: int = STEPS_PER_TEST) -> DataFrame:
    """Return one row per complete block of ``size`` steps, with ``started_at`` and ``finished_at``."""
    return _filter_complete_blocks(blocks(number_steps(step_events), size=size), size)


def build_timed_assessments(step_events: DataFrame) -> DataFrame:
    """Build assessments with ``duration_s``, an ``unbroken`` flag and step ``intervals`` in microseconds."""
    steps = number_steps(step_events).withColumns(
        {
            "place": F.pmod("step_no", STEPS_PER_TEST),
            "micros": epoch_micros(F.col("ts")),
        }
    )
    # One fixed-width aggregate per step position avoids the second sort that ``collect_list`` would need.
    step_time_exprs = (
        f"max(micros) FILTER (WHERE place = {position})"
        for position in range(STEPS_PER_TEST)
    )
    step_times = F.expr(f"array({', '.join(step_time_exprs)}) AS times")
    starts = F.slice("times", 1, INTERVALS_PER_TEST)
    ends = F.slice("times", 2, INTERVALS_PER_TEST)
    timing_cols = evaluate_once(
        intervals=F.zip_with(starts, ends, lambda start, end: end - start),
        duration_s=(F.array_max("times") - F.array_min("times")) / MICROS_PER_SECOND,
    )
    is_unbroken = (F.col("duration_s") > 0) & (
        F.array_max("intervals") <= MAX_PAUSE // MICROSECOND
    )
    return (
        _filter_complete_blocks(blocks(steps, step_times), STEPS_PER_TEST)
        .select(*ASSESSMENT_KEY, "finished_at", timing_cols)
        .withColumn("unbroken", is_unbroken)
    )


def median_interval() -> Column:
    """Return the median step interval of a timed assessment, in microseconds."""
    return F.sort_array("intervals")[INTERVALS_PER_TEST // 2]


def extract_gait_features(step_events: DataFrame) -> DataFrame:
    """Compute pace, variability, asymmetry and slowdown features for each unbroken assessment.

    ``variation`` is the coefficient of variation of the step intervals. ``asymmetry`` compares the
    time spent on alternate feet and ``slowdown`` compares the second half with the first, both as a
    fraction of the duration. Intervals are summed in whole microseconds, so the sums are exact.
    """
    half_length = INTERVALS_PER_TEST // 2
    duration_micros = F.col("micros")
    mean = duration_micros / INTERVALS_PER_TEST
    sum_of_squares = _array_sum(
        F.transform("intervals", lambda interval: F.pow(interval - mean, 2))
    )
    paired_intervals = F.slice("intervals", 1, 2 * half_length)
    asymmetry_micros = _array_sum(
        F.transform(
            paired_intervals, lambda interval, i: interval * (1 - 2 * F.pmod(i, 2))
        )
    )
    slowdown_micros = _array_sum(
        F.slice("intervals", -half_length, half_length)
    ) - _array_sum(F.slice("intervals", 1, half_length))
    return (
        build_timed_assessments(step_events)
        .where("unbroken")
        .withColumn("micros", _array_sum(F.col("intervals")))
        .select(
            *ASSESSMENT_KEY,
            "duration_s",
            (median_interval() / MICROS_PER_SECOND).alias("median_interval_s"),
            (F.array_max("intervals") / MICROS_PER_SECOND).alias("longest_interval_s"),
            (F.sqrt(sum_of_squares / (INTERVALS_PER_TEST - 1)) / mean).alias(
                "variation"
            ),
            (F.abs(asymmetry_micros) / duration_micros).alias("asymmetry"),
            (slowdown_micros / duration_micros).alias("slowdown"),
        )
    )


def _filter_complete_blocks(all_blocks: DataFrame, size: int) -> DataFrame:
    complete_blocks = all_blocks.where(F.col("step_count") == size).drop("step_count")
    return complete_blocks.withColumnRenamed("last_step_at", "finished_at")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
