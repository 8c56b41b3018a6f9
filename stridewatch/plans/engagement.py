"""Customer engagement reports across all three sources: overview, onboarding funnel and retention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.times import days_between, week_start
from stridewatch.records.customers import (
    birth_date,
    get_current_profiles,
    profile_writes,
)
from stridewatch.records.risks import readings, get_valid_events
from stridewatch.records.steps import FIRST_SCORED_TEST, STEPS_PER_TEST, number_steps
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage
from stridewatch.sources.tables import MergeOnReadTable

_OVERVIEW_SCHEMA = """
    customer string, has_profile boolean, customerName string, birth_year int,
    assessments long, last_assessed_at timestamp_ntz,
    readings long, mean_score double, latest_score double, last_risk_time timestamp_ntz
"""


def overview(
    step_events: DataFrame, risk_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Return one row per customer found in any source, summarizing their profile, assessments and scores."""
    profiles = get_current_profiles(change_records, "customerName").select(
        F.col("email").alias("customer"),
        F.lit(True).alias("has_profile"),
        "customerName",
        F.year(birth_date()).alias("birth_year"),
    )
    is_final_step = F.pmod("step_no", STEPS_PER_TEST) == STEPS_PER_TEST - 1
    assessment_stats = (
        number_steps(step_events)
        .groupBy("customer")
        .agg(
            F.count_if(is_final_step).alias("assessments"),
            F.max(F.when(is_final_step, F.col("ts"))).alias("last_assessed_at"),
        )
    )
    score_stats = (
        readings(risk_records)
        .groupBy("customer")
        .agg(
            F.count("*").alias("readings"),
            F.avg("score").alias("mean_score"),
            F.max_by("score", "risk_time").alias("latest_score"),
            F.max("risk_time").alias("last_risk_time"),
        )
    )
    return (
        profiles.join(assessment_stats, "customer", "full")
        .join(score_stats, "customer", "full")
        .fillna({"has_profile": False, "assessments": 0, "readings": 0})
    )


class Overview:
    """The published overview table. Readers see the previous version until the new one is fully written."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(spark, folder, _OVERVIEW_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def publish(
        self, step_events: DataFrame, risk_records: DataFrame, change_records: DataFrame
    ) -> None:
        """Recompute the overview and overwrite the entire table."""
        self._table.replace(overview(step_events, risk_records, change_records))


def compute_funnel(
    step_events: DataFrame, risk_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Count the customers reaching each onboarding stage up to the risk graph, by week of their first step."""

    def completion_time(assessment_no: int) -> Column:
        return F.max(
            F.when(F.col("step_no") == assessment_no * STEPS_PER_TEST - 1, F.col("ts"))
        )

    progress = (
        number_steps(step_events)
        .groupBy("customer")
        .agg(
            F.min("ts").alias("started_at"),
            completion_time(1).alias("tested_at"),
            completion_time(FIRST_SCORED_TEST).alias("eligible_at"),
        )
    )
    scores = (
        get_valid_events(risk_records)
        .groupBy("customer")
        .agg(F.max("risk_time").alias("scored_at"))
    )
    profiles = (
        profile_writes(change_records)
        .groupBy(F.col("email").alias("customer"))
        .agg(F.lit(True).alias("has_profile"))
    )
    is_scored = F.col("scored_at") >= F.col("eligible_at")
    return (
        progress.join(scores, "customer", "left")
        .join(profiles, "customer", "left")
        .groupBy(week_start(F.col("started_at")).alias("start_week"))
        .agg(
            F.count("*").alias("started"),
            F.count("tested_at").alias("completed_one"),
            F.count("eligible_at").alias("completed_four"),
            F.count_if(is_scored).alias("scored"),
            F.count_if(is_scored & F.col("has_profile")).alias("graphed"),
            F.avg(days_between(F.col("started_at"), F.col("eligible_at"))).alias(
                "mean_days_to_four"
            ),
        )
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort with a valid event, for each week since the cohort started."""
    weekly_active = stage(
        events.select("customer", week_start(F.col("risk_time")).alias("week"))
        .groupBy("customer")
        .agg(F.collect_set("week").alias("weeks"), F.min("week").alias("cohort_week"))
        .select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_customers"))
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    date_spine = (
        weekly_active.where(F.col("week") == F.col("cohort_week"))
        .withColumn("last_week", weekly_active.agg(F.max("week")).scalar())
        .select(
            "cohort_week",
            F.col("active_customers").alias("cohort_size"),
            F.posexplode(weeks).alias("weeks_since", "week"),
        )
    )
    return (
        date_spine.join(weekly_active, ["cohort_week", "week"], "left")
        .fillna({"active_customers": 0})
        .select("cohort_week", "weeks_since", "cohort_size", "active_customers")
        .withColumn("retained_share", F.col("active_customers") / F.col("cohort_size"))
    )


@query
def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview table for care staff: one row per customer with profile, assessments and scores."""
    data = Dataset(spark, data_dir)
    table = Overview(spark, create_scratch_folder(spark))
    table.publish(data.step_events(), data.risk_records(), data.change_records())
    return table.read()


@query
def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the onboarding funnel by weekly cohort, from first step to appearing on the risk graph."""
    data = Dataset(spark, data_dir)
    return compute_funnel(
        data.step_events(), data.risk_records(), data.change_records()
    )


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers are still being scored in each week after their first score."""
    return compute_retention(get_valid_events(Dataset(spark, data_dir).risk_records()))
