"""Balance assessment reports: completion, scoring eligibility and duration."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.numbers import floor_to_multiple
from stridewatch.operators.joins import as_of_join, lookup_join
from stridewatch.operators.percentiles import exact_percentiles
from stridewatch.records.customers import birth_years
from stridewatch.records.risks import readings
from stridewatch.records.steps import (
    ASSESSMENT_KEY,
    FIRST_SCORED_TEST,
    assessments,
    build_timed_assessments,
)
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

SCORING_DELAY = timedelta(seconds=60)
NORM_BAND_YEARS = 5


def scorable(
    assessments_df: DataFrame, first_scored: int = FIRST_SCORED_TEST
) -> DataFrame:
    """Return each customer's assessments from number ``first_scored`` onward, with that one's finish time."""
    eligible = stage(assessments_df.where(F.col("assessment_no") >= first_scored))
    eligibility_times = eligible.where(F.col("assessment_no") == first_scored).select(
        "customer", F.col("finished_at").alias("eligible_since")
    )
    return lookup_join(eligible, eligibility_times, "customer")


def with_published_score(assessments_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the customer's first reading within a minute after each assessment ends, or nulls if there is none."""
    assessments_df = stage(assessments_df)
    # Most scored customers upload no steps, so filter out their readings before the shuffle.
    scores = lookup_join(
        scores,
        assessments_df.select("customer").distinct(),
        "customer",
        how="left_semi",
    )
    is_on_time = F.col("risk_time") <= F.col("finished_at") + SCORING_DELAY
    matched = as_of_join(
        assessments_df, scores, "customer", "finished_at", ["risk_time"], forwards=True
    )
    return matched.withColumns(
        {name: F.when(is_on_time, F.col(name)) for name in ("risk_time", "score")}
    )


def reconcile_scores(assessments_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Classify each assessment by whether a score was due and whether one was published."""
    is_due = F.col("assessment_no") >= FIRST_SCORED_TEST
    has_score = F.col("risk_time").isNotNull()
    status = (
        F.when(is_due & has_score, "scored")
        .when(is_due, "missing")
        .when(has_score, "early")
        .otherwise("not_due")
    )
    return with_published_score(
        assessments_df.select(*ASSESSMENT_KEY, "finished_at"), scores
    ).select(
        *ASSESSMENT_KEY, "finished_at", status.alias("status"), "risk_time", "score"
    )


def compute_duration_norms(
    timed_assessments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute exact duration percentiles of uninterrupted assessments, by age band at assessment time."""
    age = F.year("finished_at") - F.col("birth_year")
    durations = stage(
        lookup_join(timed_assessments.where("unbroken"), customers, "customer").select(
            "customer",
            "duration_s",
            floor_to_multiple(age, NORM_BAND_YEARS).alias("age_band"),
        )
    )
    counts = durations.groupBy("age_band").agg(
        F.count("*").alias("assessments"),
        F.count_distinct("customer").alias("customers"),
    )
    percentiles = {"p10_s": 0.1, "p50_s": 0.5, "p90_s": 0.9}
    return counts.join(
        exact_percentiles(durations, ["age_band"], "duration_s", percentiles),
        "age_band",
    )


@query
def completed_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's steps into completed 30-step assessments."""
    return assessments(Dataset(spark, data_dir).step_events())


@query
def scorable_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessments eligible for a risk score: each customer's fourth and later."""
    return scorable(completed_assessments(spark, data_dir))


@query
def assessment_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a score was due and whether one was published for each assessment."""
    data = Dataset(spark, data_dir)
    return reconcile_scores(
        assessments(data.step_events()), readings(data.risk_records())
    )


@query
def assessment_duration_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration percentiles for 30-step assessments by five-year age band."""
    data = Dataset(spark, data_dir)
    return compute_duration_norms(
        build_timed_assessments(data.step_events()), birth_years(data.change_records())
    )
