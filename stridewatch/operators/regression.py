"""Linear regression that is robust to outliers.

Uses the Huber loss with a fixed threshold. MLlib's variant rescales the threshold during fitting and so
minimizes a different objective. Each iteration is a single aggregation that returns a few dozen sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one slope per feature column."""

    features: list[str]
    intercept: float
    slopes: list[float]
    mean_loss: float

    def prediction(self) -> Column:
        terms = (slope * F.col(name) for name, slope in zip(self.features, self.slopes))
        return sum(terms, F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a new directory."""
        fields = (F.lit(value).alias(name) for name, value in vars(self).items())
        spark.range(1, numPartitions=1).select(*fields).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        schema = "features array<string>, intercept double, slopes array<double>, mean_loss double"
        return cls(**spark.read.schema(schema).json(path).first().asDict())


class _FitState(NamedTuple):
    """The mean loss, negative gradient and inlier and outlier curvature matrices at the given coefficients."""

    coefficients: np.ndarray
    loss: float
    descent: np.ndarray
    near_curvature: np.ndarray
    far_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute the coefficient update.

        Damping 0 gives the Newton step. Damping 1 gives the iteratively reweighted least squares
        (IRLS) step, which never increases the loss.
        """
        curvature = self.near_curvature + damping * self.far_curvature
        return np.linalg.lstsq(curvature, self.descent, rcond=1e-13)[0]


def fit_huber(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    threshold: float,
    weight: str | None = None,
) -> LinearModel:
    """Fit a linear model that minimizes the mean Huber loss.

    The loss for a residual ``r`` is ``r*r/2`` while ``|r| <= threshold`` and linear beyond that.
    The input is scanned once per iteration, so stage it first. For empty input, the model predicts 0.
    """
    training_df = df.select(
        F.lit(1.0).alias("x0"),
        *(
            F.col(name).cast("double").alias(f"x{i}")
            for i, name in enumerate(features, 1)
        ),
        F.col(label_col).alias("label"),
        (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
    )
    best = _evaluate_huber_loss(training_df, np.zeros(len(features) + 1), threshold)
    damping = 1.0
    while True:
        step = best.step(damping)
        if best.descent @ step <= RELATIVE_TOLERANCE * best.loss:
            break
        candidate = _evaluate_huber_loss(
            training_df, best.coefficients + step, threshold
        )
        if candidate.loss < best.loss:
            best, damping = candidate, damping / 30
        elif damping < 1:
            damping = min(1.0, damping * 10)
        else:
            break
    # Round away floating-point noise caused by the nondeterministic order in which partitions are summed.
    intercept, *slopes = np.round(best.coefficients, 10).tolist()
    return LinearModel(list(features), intercept, slopes, best.loss)


def _evaluate_huber_loss(
    training_df: DataFrame, coefficients: np.ndarray, threshold: float
) -> _FitState:
    num_coefficients = len(coefficients)
    upper_indices = np.triu_indices(num_coefficients)
    products = [f"x{i} * x{j}" for i, j in zip(*upper_indices)]
    terms = [
        "pull * (miss - pull / 2)",
        *(f"pull * x{i}" for i in range(num_coefficients)),
        *(f"if(pull = miss, {product}, 0)" for product in products),
        *(f"if(pull = miss, 0, pull / miss * {product})" for product in products),
    ]
    prediction = sum(
        value * F.col(f"x{i}") for i, value in enumerate(coefficients.tolist())
    )
    total_weight, *weighted_sums = (
        training_df.withColumn("miss", F.col("label") - prediction)
        .withColumn(
            "pull", F.greatest(F.lit(-threshold), F.least("miss", F.lit(threshold)))
        )
        .selectExpr(
            "sum(weight)", *(f"zeroifnull(sum(weight * {term}))" for term in terms)
        )
        .first()
    )
    loss, negative_gradient, *triangles = np.split(
        np.array(weighted_sums) / (total_weight or 1),
        np.cumsum([1, num_coefficients, len(products)]),
    )
    curvatures = np.zeros((2, num_coefficients, num_coefficients))
    curvatures[:, upper_indices[0], upper_indices[1]] = curvatures[
        :, upper_indices[1], upper_indices[0]
    ] = triangles
    return _FitState(coefficients, loss.item(), negative_gradient, *curvatures)
