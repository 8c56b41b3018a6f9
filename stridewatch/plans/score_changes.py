"""Distinguish real changes in a customer's score from test-retest noise."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.operators.latest import get_top_n_per_key
from stridewatch.operators.percentiles import exact_percentiles
from stridewatch.operators.sequences import Sequences
from stridewatch.records.customers import birth_decade
from stridewatch.records.risks import readings, readings_with_birth_year
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage


def compute_retest_differences(
    readings_df: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Summarize absolute differences between consecutive scores at most ``max_gap`` apart, by birth decade.

    A customer's health rarely changes that quickly, so ``p95_difference`` approximates the minimum
    detectable change and can guide the threshold for jump alerts.
    """
    retests_df = stage(
        Sequences.of(stage(readings_df), ["customer"], ["risk_time"])
        .neighbours(F.struct("risk_time", "score"), "previous")
        .rows()
        .where(F.col("risk_time") <= F.col("previous.risk_time") + max_gap)
        .select(
            "customer",
            birth_decade(),
            F.abs(F.col("score") - F.col("previous.score")).alias("difference"),
        )
    )
    counts_df = retests_df.groupBy("birth_decade").agg(
        F.count("*").alias("retests"), F.count_distinct("customer").alias("customers")
    )
    quantiles = {"median_difference": 0.5, "p95_difference": 0.95}
    return counts_df.join(
        exact_percentiles(retests_df, ["birth_decade"], "difference", quantiles),
        "birth_decade",
    )


def detect_level_shifts(
    readings_df: DataFrame, min_readings: int = 4, min_r2: float = 0.5
) -> DataFrame:
    """Find customers with a sustained level shift in their scores, and the first reading at the new level.

    Among splits with at least ``min_readings`` on each side, the change point is the one that explains the
    most variance. It is reported if its R-squared is at least ``min_r2``, which excludes isolated outliers;
    if it fits better than a linear trend, which excludes gradual drift; and if the last two readings are
    closer to the new mean than to the old one, which excludes temporary shifts.
    """

    def sum_segments(stat: str) -> Column:
        return F.col(f"{stat}_before") + F.col(f"{stat}_after")

    def is_at_new_level(score_col: str) -> Column:
        return F.abs(F.col(score_col) - mean_after) < F.abs(
            F.col(score_col) - mean_before
        )

    n_before = F.col("readings_before")
    n_after = F.col("readings_after")
    n = sum_segments("readings")
    mean_before = F.try_divide("sum_before", n_before)
    mean_after = F.col("sum_after") / n_after
    ss_step = F.pow(mean_after - mean_before, 2) * n_before * n_after / n
    ss_linear = (
        F.pow(sum_segments("moment") - sum_segments("sum") * (n - 1) / 2, 2)
        * 12
        / (F.pow(n, 3) - n)
    )
    ss_total = sum_segments("squares") - F.pow(sum_segments("sum"), 2) / n

    score = F.col("score")
    terms = {
        "readings": F.lit(1),
        "sum": score,
        "squares": score * score,
        "moment": score * F.col("place"),
    }
    sequences = Sequences.of(
        stage(readings_df), ["customer"], ["risk_time"]
    ).neighbours(score, "previous")
    splits_df = (
        sequences.numbered("place")
        .running(
            sums={f"{name}_before": term for name, term in terms.items()},
            inclusive=False,
        )
        .running(
            sums={f"{name}_after": term for name, term in terms.items()},
            maxima={"last": F.struct("place", "score", "previous")},
            backwards=True,
        )
        .rows()
        .where(F.least(n_before, n_after) >= min_readings)
        # The tolerance and rounding keep floating-point error from counting as variance or breaking ties.
        .withColumn(
            "explained",
            F.when(
                ss_total > 1e-9 * sum_segments("squares"),
                F.round(ss_step / ss_total, 9),
            ),
        )
        .where(F.col("explained") >= min_r2)
    )
    best_split_df = get_top_n_per_key(
        splits_df, ["customer"], [F.desc("explained"), "risk_time"], 1
    )
    is_step = F.col("explained") > F.round(ss_linear / ss_total, 9)
    return best_split_df.where(
        is_step & is_at_new_level("last.score") & is_at_new_level("last.previous")
    ).select(
        "customer",
        F.col("risk_time").alias("shifted_at"),
        n_before,
        n_after,
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        "explained",
    )


@query
def score_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize score differences between consecutive assessments within a week, by birth decade."""
    dataset = Dataset(spark, data_dir)
    return compute_retest_differences(
        readings_with_birth_year(dataset.risk_records(), dataset.change_records())
    )


@query
def risk_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a sustained level shift in their score, and the time of the shift."""
    return detect_level_shifts(readings(Dataset(spark, data_dir).risk_records()))
