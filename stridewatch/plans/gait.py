"""Gait analysis of assessments: feature extraction, clustering and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.operators.multivariate import Moments, k_means
from stridewatch.operators.sequences import Sequences
from stridewatch.records.steps import ASSESSMENT_KEY, extract_gait_features
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

FEATURES = ("duration_s", "variation", "asymmetry", "slowdown")
NUM_GAIT_CLUSTERS = 4
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_DISTANCE_THRESHOLD = 18.47


def cluster_gaits(features_df: DataFrame, k: int = NUM_GAIT_CLUSTERS) -> DataFrame:
    """Cluster assessments with k-means on standardized features, numbering clusters from fastest to slowest.

    Clusters are initialized from equal-sized duration buckets, so no random seed is needed.
    """
    features_df = stage(features_df.select(*ASSESSMENT_KEY, *FEATURES))
    moments = Moments.of(features_df, FEATURES)
    scaled_cols = {
        f"scaled_{name}": column
        for name, column in zip(FEATURES, moments.standardized())
    }
    scaled_df = stage(
        Sequences.of(features_df, [], ["duration_s", *ASSESSMENT_KEY])
        .numbered("place")
        .rows()
        .withColumns(scaled_cols)
    )
    initial_cluster = (F.col("place") * k / max(moments.count, 1)).cast("int")
    clustered_df = scaled_df.withColumn(
        "cluster", k_means(scaled_df, list(scaled_cols), k, initial_cluster)
    )
    mean_durations = (
        clustered_df.groupBy("cluster").agg(F.avg("duration_s").alias("pace")).collect()
    )
    cluster_order = [
        row.cluster
        for row in sorted(mean_durations, key=lambda row: (row.pace, row.cluster))
    ]
    cluster_no = (
        F.array_position(F.lit(cluster_order).cast("array<int>"), F.col("cluster")) - 1
    )
    return clustered_df.select(
        *ASSESSMENT_KEY, "duration_s", cluster_no.cast("int").alias("cluster_no")
    )


def flag_outliers(
    features_df: DataFrame, threshold: float = OUTLIER_DISTANCE_THRESHOLD
) -> DataFrame:
    """Flag assessments whose squared Mahalanobis distance from the mean exceeds ``threshold``."""
    features_df = stage(features_df.select(*ASSESSMENT_KEY, *FEATURES))
    distance = Moments.of(features_df, FEATURES).squared_mahalanobis()
    return features_df.select(
        *ASSESSMENT_KEY, "duration_s", distance.alias("distance")
    ).withColumn("unusual", F.coalesce(F.col("distance") > threshold, F.lit(False)))


@query
def assessment_gait_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pace, step variability, asymmetry and slowdown of each uninterrupted assessment."""
    return extract_gait_features(Dataset(spark, data_dir).step_events())


@query
def gait_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each uninterrupted assessment to one of four gait clusters."""
    return cluster_gaits(assessment_gait_features(spark, data_dir))


@query
def gait_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each uninterrupted assessment to detect stumbles and timing errors."""
    return flag_outliers(assessment_gait_features(spark, data_dir))
