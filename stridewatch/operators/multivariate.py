"""Standardization, distances and clustering over a small number of numeric features.

Rows are aggregated in Spark; only small per-feature or per-cluster matrices are collected to the
driver. The input is scanned repeatedly, so stage it first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative tolerance below which standard deviations and eigenvalues are treated as floating-point noise.
EPSILON = 1e-12
# K-means has converged once at most this fraction of rows would be reassigned.
CONVERGENCE_THRESHOLD = 0.01


@dataclass(frozen=True)
class Moments:
    """The row count, means and sample covariance matrix of a set of feature columns."""

    features: tuple[str, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Moments":
        count, means, covariance = df.agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(name)) for name in features)),
            F.array(
                *(F.zeroifnull(F.covar_samp(a, b)) for a in features for b in features)
            ),
        ).first()
        return cls(
            tuple(features),
            count,
            np.array(means),
            np.reshape(covariance, (len(means), -1)),
        )

    def standardized(self) -> list[Column]:
        """Return a z-score expression for each feature. Constant features map to 0."""
        return [
            (F.col(name) - mean) * scale
            for name, mean, scale in zip(
                self.features, self.means.tolist(), self._scales().tolist()
            )
        ]

    def squared_mahalanobis(self) -> Column:
        """Return each row's squared Mahalanobis distance from the mean, or null if the covariance is singular."""
        scales = self._scales()
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance * np.outer(scales, scales)
        )
        if self.count <= len(self.features) or eigenvalues.min() <= EPSILON:
            return F.lit(None).cast("double")
        z_scores = self.standardized()
        whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
        return sum(
            F.pow(sum(w * z for w, z in zip(axis, z_scores)), 2)
            for axis in whitening_matrix
        )

    def _scales(self) -> np.ndarray:
        stddevs = np.sqrt(np.diag(self.covariance))
        has_variance = stddevs > EPSILON * np.maximum(1, np.abs(self.means))
        return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=has_variance)


def k_means(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    initial_assignment: Column,
) -> Column:
    """Refine ``initial_assignment`` with Lloyd's algorithm and return a 0-based cluster ID expression.

    Unlike MLlib's k-means, this uses no random sampling, so the result is independent of partitioning.
    The within-cluster sum of squares never exceeds that of the initial assignment.
    """
    assignment = initial_assignment
    centroids, _ = _compute_centroids(df, features, assignment, assignment)
    while centroids:
        reseeded = len(centroids) < num_clusters and _reseed_empty_cluster(
            df, features, centroids
        )
        distances = F.array(*_squared_distances(features, list(centroids.values())))
        nearest_index = F.array_position(distances, F.array_min(distances)).cast("int")
        new_assignment = F.element_at(F.lit(list(centroids)), nearest_index)
        centroids, reassigned_fraction = _compute_centroids(
            df, features, new_assignment, assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and not reseeded:
            break
        assignment = new_assignment
    return assignment


def _compute_centroids(
    df: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each non-empty cluster and the fraction of rows that were reassigned."""
    cluster_stats = (
        df.withColumn("_cluster", assignment)
        .groupBy("_cluster")
        .agg(
            F.array(*(F.round(F.avg(name), 10) for name in features)).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(F.col("_cluster") != previous_assignment).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.size for row in cluster_stats)
    )
    return {
        row["_cluster"]: row.centre for row in sorted(cluster_stats)
    }, reassigned_fraction


def _reseed_empty_cluster(
    df: DataFrame, features: Sequence[str], centroids: dict[int, list[float]]
) -> bool:
    """Reseed an empty cluster at the row farthest from its nearest centroid, updating ``centroids`` in place.

    Return False without reseeding if every row coincides with a centroid.
    """
    distance = F.array_min(
        F.array(*_squared_distances(features, list(centroids.values())))
    )
    max_distance, *point = df.agg(F.max(F.struct(distance, *features))).first()[0]
    if max_distance > EPSILON:
        centroids[min(set(range(len(centroids) + 1)) - centroids.keys())] = point
    return max_distance > EPSILON


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> list[Column]:
    return [
        F.expr(
            " + ".join(
                f"pow(`{name}` - ({coordinate!r}D), 2)"
                for name, coordinate in zip(features, centroid)
            )
        )
        for centroid in centroids
    ]
