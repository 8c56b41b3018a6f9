"""Statistics for the risk-by-age graph.

Unlike the feed, these queries deduplicate readings and use only a customer's current, valid birth date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.numbers import floor_to_multiple
from stridewatch.operators.joins import skew_join
from stridewatch.operators.latest import get_latest_per_key, get_top_n_per_key
from stridewatch.operators.percentiles import exact_percentiles, compute_value_ranks
from stridewatch.operators.regression import fit_huber
from stridewatch.records.customers import birth_years
from stridewatch.records.risks import (
    readings,
    readings_with_birth_year,
    get_valid_events,
)
from stridewatch.schemas import LOG_ORDER
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

RECENT_READINGS = 3
BAND_PERCENTILES = (5, 25, 50, 75, 95)
# Accuracy for percentile_approx: the relative rank error is at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 1_000
TREND_PIVOT_AGE = 75
TREND_OUTLIER_POINTS = 5.0


def summarize_birth_years(readings_df: DataFrame) -> DataFrame:
    """Compute exact score statistics per birth year from readings with a ``birth_year`` column."""
    readings_df = stage(readings_df.select("birth_year", "customer", "score"))
    score_stats_df = readings_df.groupBy("birth_year").agg(
        F.count("*").alias("readings"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.stddev_samp("score").alias("sd_score"),
    )
    customer_stats_df = (
        readings_df.groupBy("birth_year", "customer")
        .agg(F.avg("score").alias("own_mean"))
        .groupBy("birth_year")
        .agg(
            F.count("*").alias("customers"),
            F.avg("own_mean").alias("mean_of_customers"),
        )
    )
    medians_df = exact_percentiles(
        readings_df, ["birth_year"], "score", {"median_score": 0.5}
    )
    return (
        score_stats_df.join(customer_stats_df, "birth_year")
        .join(medians_df, "birth_year")
        .select(
            "birth_year",
            "customers",
            *score_stats_df.columns[1:],
            "median_score",
            "mean_of_customers",
        )
    )


def summarize_age_bands(readings_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate readings by month and ten-year age band, with totals labelled ``all`` for each dimension."""
    monthly_df = readings_df.groupBy(
        "customer", F.trunc(F.col("risk_time").cast("date"), "month").alias("month")
    ).agg(F.count("*").alias("readings"), F.sum("score").alias("score_sum"))
    age = F.year("month") - F.col("birth_year")
    age_band = F.coalesce(floor_to_multiple(age, 10).cast("string"), F.lit("unknown"))
    return (
        monthly_df.join(customers_df, "customer", "left")
        .withColumns(
            {"risk_month": F.date_format("month", "yyyy-MM"), "age_band": age_band}
        )
        .cube("risk_month", "age_band")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("customer").alias("customers"),
            (F.sum("score_sum") / F.sum("readings")).alias("mean_score"),
        )
        .fillna("all")
    )


def compute_peer_percentiles(
    events_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Compute the mid-rank percentile of each customer's latest valid score, by birth year and overall."""
    latest_df = get_latest_per_key(events_df, ["customer"], ["risk_time", *LOG_ORDER])
    latest_df = stage(
        latest_df.join(customers_df, "customer").select(
            "customer", "birth_year", F.col("score").alias("latest_score")
        )
    )
    mid_rank = (F.col("below") + F.col("equal") / 2) / F.col("total")
    peer_ranks_df = compute_value_ranks(
        latest_df, ["birth_year"], "latest_score"
    ).select(
        "birth_year",
        "latest_score",
        F.col("total").alias("peers"),
        mid_rank.alias("peer_percentile"),
    )
    overall_ranks_df = compute_value_ranks(latest_df, [], "latest_score").select(
        "latest_score", mid_rank.alias("overall_percentile")
    )
    ranks_df = peer_ranks_df.join(overall_ranks_df, "latest_score")
    return skew_join(latest_df, ranks_df, "birth_year", "latest_score").select(
        *latest_df.columns, "peers", "peer_percentile", "overall_percentile"
    )


def rank_top_and_bottom_customers(
    readings_df: DataFrame, customers_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top and bottom ``n`` customers per birth year by the median of their last three scores."""
    recent_df = (
        get_top_n_per_key(
            readings_df, ["customer"], [F.desc("risk_time")], RECENT_READINGS
        )
        .groupBy("customer")
        .agg(
            F.sort_array(F.collect_list("score")).alias("scores"),
            F.max("risk_time").alias("last_risk_time"),
        )
        .where(F.size("scores") == RECENT_READINGS)
        .withColumn("recent_score", F.get("scores", RECENT_READINGS // 2))
    )
    candidates_df = recent_df.join(customers_df, "customer").withColumn(
        "side", F.explode(F.lit(["high", "low"]))
    )
    sort_key = F.when(F.col("side") == "high", -1).otherwise(1) * F.col("recent_score")
    return get_top_n_per_key(
        candidates_df, ["birth_year", "side"], [sort_key, "customer"], n
    ).select(
        "birth_year", "side", "place", "customer", "recent_score", "last_risk_time"
    )


def compute_percentile_bands(
    readings_df: DataFrame, percentiles: Sequence[int] = BAND_PERCENTILES
) -> DataFrame:
    """Compute approximate score percentiles per birth year, using one mergeable sketch per year."""
    quantiles = F.percentile_approx(
        "score", [pct / 100 for pct in percentiles], BAND_ACCURACY
    )
    return (
        readings_df.groupBy("birth_year")
        .agg(F.count("*").alias("readings"), quantiles.alias("scores"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "birth_year", "pct", "readings", F.get("scores", "place").alias("score")
        )
    )


def sample_points(readings_df: DataFrame, max_per_year: int = 200) -> DataFrame:
    """Return a sample of readings stratified by birth year, with a sampling weight for each row.

    Readings are selected by a hash of their key, so the sample is deterministic.
    """
    readings_df = stage(readings_df)
    key_hash = F.xxhash64("customer", "risk_time")
    sample_df = get_top_n_per_key(
        readings_df, ["birth_year"], [key_hash, "customer", "risk_time"], max_per_year
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(max_per_year))
    weights_df = readings_df.groupBy("birth_year").agg(weight.alias("weight"))
    return sample_df.join(weights_df, "birth_year").select(
        "customer", "risk_time", "birth_year", "score", "weight"
    )


def fit_age_trend(readings_df: DataFrame) -> DataFrame:
    """Return a one-row Huber fit of score on age. Estimates are null with fewer than two distinct ages."""
    centered_age = F.year("risk_time") - F.col("birth_year") - TREND_PIVOT_AGE
    counts_df = stage(readings_df.groupBy(centered_age.alias("years"), "score").count())
    num_readings, num_ages = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count_distinct("years")
    ).first()
    estimates = (None, None, None)
    if num_ages > 1:
        model = fit_huber(
            counts_df, ["years"], "score", TREND_OUTLIER_POINTS, weight="count"
        )
        estimates = (model.intercept, model.slopes[0], model.mean_loss)
    output_cols = (f"score_at_{TREND_PIVOT_AGE}", "change_per_year", "mean_loss")
    return readings_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(num_readings).cast("long").alias("readings"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in zip(output_cols, estimates)
        ),
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return readings_with_birth_year(dataset.risk_records(), dataset.change_records())


@query
def risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score statistics for each birth year."""
    return summarize_birth_years(_points(spark, data_dir))


@query
def risk_by_age_band_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk by month and ten-year age band, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return summarize_age_bands(
        readings(dataset.risk_records()), birth_years(dataset.change_records())
    )


@query
def risk_peer_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentile rank of each customer's latest score, within their birth year and overall."""
    dataset = Dataset(spark, data_dir)
    return compute_peer_percentiles(
        get_valid_events(dataset.risk_records()), birth_years(dataset.change_records())
    )


@query
def risk_extremes_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten customers by recent score for each birth year."""
    dataset = Dataset(spark, data_dir)
    return rank_top_and_bottom_customers(
        readings(dataset.risk_records()), birth_years(dataset.change_records())
    )


@query
def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score percentile bands for each birth year, to plot behind the graph's points."""
    return compute_percentile_bands(_points(spark, data_dir))


@query
def graph_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample up to 200 readings per birth year, since the graph cannot display them all."""
    return sample_points(_points(spark, data_dir))


@query
def robust_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the graph's trend line of score on age, using a regression that is robust to outliers."""
    return fit_age_trend(_points(spark, data_dir))
