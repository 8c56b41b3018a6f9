"""Time series analysis of scores, per customer and across all customers. Inputs are readings."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.times import MICROS_PER_DAY, epoch_micros, week_start
from stridewatch.operators.panel import fit_period_effects
from stridewatch.operators.periods import with_trailing_aggregates
from stridewatch.operators.sequences import Sequences
from stridewatch.records.risks import READING_COLUMNS, readings
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

BAND_THRESHOLDS = (-5.0, 0.0, 5.0, 10.0)


def compare_to_baseline(
    readings_df: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compare each reading with the same customer's readings in the preceding ``lookback`` window."""
    baseline_mean = F.try_divide("trailing_sum", "trailing_count")
    return with_trailing_aggregates(
        readings_df, "customer", "risk_time", "score", lookback
    ).select(
        *READING_COLUMNS,
        F.col("trailing_count").alias("baseline_readings"),
        baseline_mean.alias("baseline_mean"),
        F.col("trailing_max").alias("baseline_max"),
        (F.col("score") - baseline_mean).alias("deviation"),
    )


def fit_customer_trends(
    readings_df: DataFrame,
    min_readings: int = 4,
    min_span: timedelta = timedelta(days=7),
) -> DataFrame:
    """Fit a least-squares trend for each customer with at least ``min_readings`` spanning ``min_span``."""
    slope = F.regr_slope("score", "day")
    return (
        readings_df.withColumn("day", epoch_micros(F.col("risk_time")) / MICROS_PER_DAY)
        .groupBy("customer")
        .agg(
            F.count("*").alias("readings"),
            F.min("risk_time").alias("first_risk_time"),
            F.max("risk_time").alias("last_risk_time"),
            (30 * slope).alias("change_per_30_days"),
            (F.avg("score") + slope * (F.max("day") - F.avg("day"))).alias(
                "fitted_last_score"
            ),
        )
        .where(F.col("readings") >= min_readings)
        .where(F.col("last_risk_time") - F.col("first_risk_time") >= min_span)
    )


def find_streaks(readings_df: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find maximal runs of strictly rising or falling scores. A turning point belongs to both runs."""
    score = F.col("score")
    prev_score = F.col("previous.score")
    direction = F.signum(score - prev_score)
    prev_direction = F.signum(prev_score - F.col("earlier.score"))
    is_rising = F.col("move") > 0
    return (
        _build_score_sequences(readings_df)
        .neighbours(F.struct("risk_time", "score"), "previous", "earlier")
        .running(
            maxima={
                "start": F.when(
                    ~direction.eqNullSafe(prev_direction), F.col("previous")
                )
            }
        )
        .rows()
        .where(direction != 0)
        .groupBy(
            "customer",
            F.col("start.risk_time").alias("started_at"),
            F.col("start.score").alias("first_score"),
            direction.alias("move"),
        )
        .agg(
            F.max("risk_time").alias("ended_at"),
            (F.count("*") + 1).alias("readings"),
            F.max_by("score", "risk_time").alias("last_score"),
        )
        .where(F.col("readings") >= min_readings)
        .select(
            "customer",
            "started_at",
            "ended_at",
            F.when(is_rising, "rising").otherwise("falling").alias("direction"),
            "readings",
            "first_score",
            "last_score",
        )
    )


def forecast_band_transitions(
    readings_df: DataFrame,
    thresholds: Sequence[float] = BAND_THRESHOLDS,
    horizon: int = 12,
) -> DataFrame:
    """Compute Markov transition probabilities between score bands for 1 to ``horizon`` assessments ahead.

    A score's band is the number of ``thresholds`` it meets. A band with no observed exits is absorbing.
    """

    def bucketize(score_col: str) -> Column:
        return sum(
            (F.col(score_col) >= threshold).cast("int") for threshold in thresholds
        )

    transitions_df = (
        _build_score_sequences(readings_df)
        .neighbours(F.col("score"), "previous")
        .rows()
        .where(F.col("previous").isNotNull())
        .groupBy(bucketize("previous"), bucketize("score"))
        .count()
    )
    transition_counts = np.zeros((len(thresholds) + 1,) * 2)
    for from_band, to_band, count in transitions_df.collect():
        transition_counts[from_band, to_band] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    probabilities = np.array(
        [np.linalg.matrix_power(transition_matrix, n + 1) for n in range(horizon)]
    )
    horizon_index, from_band, to_band = np.indices(
        probabilities.shape, dtype=np.int32
    ).reshape(3, -1)
    index_cols = {
        "tests_ahead": horizon_index + 1,
        "from_band": from_band,
        "to_band": to_band,
    }
    return readings_df.sparkSession.createDataFrame(
        pa.table({**index_cols, "chance": probabilities.ravel()})
    )


def compute_weekly_levels(readings_df: DataFrame) -> DataFrame:
    """Compute each week's mean score, both raw and adjusted for customer fixed effects."""
    weekly_df = readings_df.withColumn("risk_week", week_start(F.col("risk_time")))
    levels_df = fit_period_effects(weekly_df, "customer", "risk_week", "score")
    return levels_df.toDF("risk_week", "readings", "mean_score", "adjusted_score")


def _build_score_sequences(readings_df: DataFrame) -> Sequences:
    return Sequences.of(stage(readings_df), ["customer"], ["risk_time"])


@query
def risk_rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each score with the same customer's scores over the preceding 30 days."""
    return compare_to_baseline(readings(Dataset(spark, data_dir).risk_records()))


@query
def risk_trend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of change of each customer's score."""
    return fit_customer_trends(readings(Dataset(spark, data_dir).risk_records()))


@query
def risk_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive assessments in which a customer's score kept rising or falling."""
    return find_streaks(readings(Dataset(spark, data_dir).risk_records()))


@query
def risk_band_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition probabilities between score bands over the next twelve assessments."""
    return forecast_band_transitions(readings(Dataset(spark, data_dir).risk_records()))


@query
def adjusted_weekly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly risk level, adjusted for the mix of customers assessed each week."""
    return compute_weekly_levels(readings(Dataset(spark, data_dir).risk_records()))
