"""Predictions based on each customer's reading history. Each model is trained on data before a cutoff."""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.times import days_between, moment
from stridewatch.operators.percentiles import exact_percentiles
from stridewatch.operators.regression import fit_huber
from stridewatch.operators.sequences import Sequences
from stridewatch.records.risks import readings
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

LAG_COLUMNS = ("last_score", "second_last", "third_last")
# Tukey's fences: a value more than this many interquartile ranges beyond a quartile is an extreme outlier.
OUTLIER_IQR_MULTIPLIER = 3
# Huber loss threshold: residuals larger than this are treated as outliers.
OUTLIER_POINTS = 5.0
LAPSE_PERIOD = timedelta(days=30)
# Assumed gap before a customer's first reading, so that cadence is defined for a single reading.
PRIOR_GAP_DAYS = 10
# L2 penalty on the two cadence features. It is fixed, so its effect shrinks as the training set grows.
CADENCE_PENALTY = 10.0
# The penalty applies to all coefficients. Scaling recency to minutes leaves it effectively unregularized.
MINUTES_PER_DAY = 1440


def forecast_scores(readings_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each score at or after the cutoff from the customer's previous three scores.

    Huber loss and clipped lag features limit an outlier's effect on the fit and the next three forecasts.
    """
    examples_df = stage(
        Sequences.of(stage(readings_df), ["customer"], ["risk_time"])
        .neighbours(F.col("score"), *LAG_COLUMNS)
        .rows()
        .dropna(subset=LAG_COLUMNS)
    )
    is_training = F.col("risk_time") < moment(cutoff)
    lower, upper = map(F.lit, _compute_outlier_bounds(examples_df.where(is_training)))
    clipped_lags = {
        f"fenced_{name}": F.greatest(lower, F.least(upper, F.col(name)))
        for name in LAG_COLUMNS
    }
    examples_df = examples_df.withColumns(clipped_lags)
    model = fit_huber(
        examples_df.where(is_training), list(clipped_lags), "score", OUTLIER_POINTS
    )
    return examples_df.where(~is_training).select(
        "customer",
        "risk_time",
        F.col("score").alias("actual_score"),
        "last_score",
        model.prediction().alias("predicted_score"),
    )


def _compute_outlier_bounds(readings_df: DataFrame) -> tuple[float, float]:
    """Return the lower and upper Tukey fences for the scores, or infinite bounds if the IQR is zero."""
    q1, q3 = exact_percentiles(
        readings_df, [], "score", {"low": 0.25, "high": 0.75}
    ).first()
    if q1 == q3:
        return -math.inf, math.inf
    return q1 - OUTLIER_IQR_MULTIPLIER * (q3 - q1), q3 + OUTLIER_IQR_MULTIPLIER * (
        q3 - q1
    )


def predict_lapses(
    readings_df: DataFrame, training_cutoff: datetime, cutoff: datetime
) -> DataFrame:
    """Predict the probability that a customer scored in the 30 days before the cutoff is not in the next 30.

    A logistic regression is trained on the customers active at ``training_cutoff``. Its features are
    recency (time since the last score), the customer's usual cadence and the ratio of the two.
    ``lapsed`` is the outcome observed in the available readings.
    """
    if training_cutoff + LAPSE_PERIOD > cutoff:
        raise ValueError("The training outcomes must be known by the cutoff.")
    active_df = stage(_build_lapse_features(readings_df, training_cutoff, cutoff))
    is_training = F.col("cutoff") == moment(training_cutoff)
    num_examples, num_lapses = (
        active_df.where(is_training).agg(F.count("*"), F.count_if("lapsed")).first()
    )
    if num_lapses in (0, num_examples):
        probability = F.lit((num_lapses + 1) / (num_examples + 2))
    else:
        recency = F.col("days_since_last")
        features = [
            recency * MINUTES_PER_DAY,
            F.log("usual_gap"),
            F.log1p(recency / F.col("usual_gap")),
        ]
        active_df = active_df.withColumns(
            {
                "features": array_to_vector(F.array(*features)),
                "label": F.col("lapsed").cast("int"),
            }
        )
        lr = LogisticRegression(
            regParam=CADENCE_PENALTY / num_examples, standardization=False, tol=1e-10
        )
        active_df = lr.fit(active_df.where(is_training)).transform(active_df)
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return active_df.where(~is_training).select(
        "customer", "days_since_last", "lapsed", probability.alias("lapse_chance")
    )


def _build_lapse_features(readings_df: DataFrame, *cutoffs: datetime) -> DataFrame:
    """Build point-in-time features and the lapse label for the customers active at each cutoff."""
    cutoff = F.col("cutoff")
    risk_time = F.col("risk_time")
    observed_time = F.when(risk_time < cutoff, risk_time)
    history_days = days_between(F.min(observed_time), F.max(observed_time))
    return (
        readings_df.withColumn("cutoff", F.explode(F.array(*map(moment, cutoffs))))
        .where(risk_time < cutoff + LAPSE_PERIOD)
        .groupBy("cutoff", "customer")
        .agg(
            days_between(F.max(observed_time), cutoff).alias("days_since_last"),
            (
                (history_days + PRIOR_GAP_DAYS) / F.nullifzero(F.count(observed_time))
            ).alias("usual_gap"),
            (F.max(risk_time) < cutoff).alias("lapsed"),
            (F.max(observed_time) >= cutoff - LAPSE_PERIOD).alias("is_active"),
        )
        .where("is_active")
    )


@query
def next_score_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Return each score at or after the cutoff with its forecast from the customer's earlier scores."""
    return forecast_scores(readings(Dataset(spark, data_dir).risk_records()), cutoff)


@query
def customer_lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = datetime(2024, 5, 1),
    cutoff: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Predict which recently scored customers are likely to stop taking assessments."""
    return predict_lapses(
        readings(Dataset(spark, data_dir).risk_records()), training_cutoff, cutoff
    )
