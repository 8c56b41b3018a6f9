"""Estimate risk scores from step timings.

The application's scoring formula is not published, so a model is trained on the scores it produced.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.payloads import to_keyed_json
from stridewatch.functions.times import (
    MICROS_PER_SECOND,
    MICROSECOND,
    format_iso_timestamp,
    moment,
)
from stridewatch.operators.regression import LinearModel, fit_huber
from stridewatch.operators.sequences import Sequences
from stridewatch.plans.assessments import with_published_score
from stridewatch.records.risks import readings
from stridewatch.records.steps import (
    ASSESSMENT_KEY,
    FIRST_SCORED_TEST,
    MAX_PAUSE,
    median_interval,
    build_timed_assessments,
)
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage
from stridewatch.sources.topics import Topic

# Durations in seconds of an assessment and the previous three, most recent first.
DURATION_FEATURES = tuple(f"seconds_{lag}_back" for lag in range(FIRST_SCORED_TEST))
# Huber loss threshold: published scores with a larger residual are treated as outliers.
OUTLIER_POINTS = 3.0


def estimate_scores(assessments_df: DataFrame, model_path: str) -> DataFrame:
    """Score eligible assessments to the nearest 0.5 with a saved model, imputing pauses as a median step."""
    max_pause_micros = MAX_PAUSE // MICROSECOND
    duration_micros = F.aggregate(
        "intervals",
        F.lit(0).cast("long"),
        lambda acc, interval: acc
        + F.when(interval > max_pause_micros, F.col("usual")).otherwise(interval),
    )
    with_median_df = assessments_df.withColumn(
        "usual", F.least(median_interval(), F.lit(max_pause_micros))
    )
    prediction = LinearModel.load(with_median_df.sparkSession, model_path).prediction()
    return _with_lagged_durations(
        with_median_df, duration_micros / MICROS_PER_SECOND
    ).select(
        *ASSESSMENT_KEY,
        F.col("finished_at").alias("risk_time"),
        (F.floor(prediction * 2 + 0.5) / 2).alias("score"),
    )


def publish_scores(scores_df: DataFrame, topic: Topic) -> DataFrame:
    """Publish scores as risk events flagged as estimates, and return the scores."""
    scores_df = stage(scores_df)
    events_df = scores_df.select(
        "customer",
        "score",
        format_iso_timestamp(F.col("risk_time")).alias("riskDate"),
        F.lit(True).alias("estimated"),
    )
    topic.publish(to_keyed_json(events_df, "customer"))
    return scores_df


def build_score_examples(
    assessments_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Return assessments that end a run of four uninterrupted ones, with ``actual_score`` where available."""
    examples_df = _with_lagged_durations(
        assessments_df, F.when(F.col("unbroken"), F.col("duration_s"))
    )
    return with_published_score(examples_df, readings_df).withColumnRenamed(
        "score", "actual_score"
    )


def train_score_model(examples_df: DataFrame, model_path: str) -> None:
    """Fit a Huber regression of published scores on the four durations, and save it to a new folder."""
    labelled_df = examples_df.where(F.col("actual_score").isNotNull())
    model = fit_huber(labelled_df, DURATION_FEATURES, "actual_score", OUTLIER_POINTS)
    model.save(examples_df.sparkSession, model_path)


def predict_scores(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Score examples with a saved model."""
    prediction = LinearModel.load(examples_df.sparkSession, model_path).prediction()
    return examples_df.select(
        *ASSESSMENT_KEY, "actual_score", prediction.alias("predicted_score")
    )


def _with_lagged_durations(assessments_df: DataFrame, duration_s: Column) -> DataFrame:
    """Return each assessment's duration and the customer's previous three, dropping rows missing any."""
    durations_df = stage(
        assessments_df.select(
            *ASSESSMENT_KEY, "finished_at", duration_s.alias(DURATION_FEATURES[0])
        )
    )
    sequences = Sequences.of(durations_df, ["customer"], ["assessment_no"])
    return (
        sequences.neighbours(F.col(DURATION_FEATURES[0]), *DURATION_FEATURES[1:])
        .rows()
        .dropna(subset=DURATION_FEATURES)
    )


@query
def learn_score_from_assessments(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Train a model on assessments before the cutoff and predict scores for those at or after it."""
    dataset = Dataset(spark, data_dir)
    assessments_df = build_timed_assessments(dataset.step_events())
    readings_df = readings(dataset.risk_records())
    examples_df = stage(build_score_examples(assessments_df, readings_df))
    is_training = F.col("finished_at") < moment(cutoff)
    model_path = f"{create_scratch_folder(spark)}/model"
    train_score_model(examples_df.where(is_training), model_path)
    return predict_scores(examples_df.where(~is_training), model_path)
