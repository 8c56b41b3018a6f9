"""Estimate period effects in unbalanced panel data, where the observed subjects vary by period."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.sources.scratch import stage


def fit_period_effects(
    df: DataFrame,
    subject_col: str,
    period_col: str,
    value_col: str,
    tolerance: float = 0.001,
) -> DataFrame:
    """Fit value = period level + subject offset, and return each period's ``count``, ``mean`` and ``level``.

    The fit minimizes the squared residuals plus an L2 penalty on the offsets. For fixed levels, a
    subject's optimal offset is sum(residuals) / (count + 1), which leaves a linear system with one
    unknown per period. It is solved with one pass over the subjects per iteration, until every level is
    guaranteed to be within ``tolerance``. Only vectors with one entry per period are collected to the
    driver, so the number of periods must be small (e.g. calendar weeks).
    """
    spark = df.sparkSession
    cells = stage(
        df.groupBy(subject_col, period_col).agg(
            F.count("*").alias("n"), F.sum(value_col).alias("sum")
        )
    )
    totals = cells.groupBy(period_col).agg(
        F.sum("n").alias("count"), (F.sum("sum") / F.sum("n")).alias("mean")
    )
    periods = totals.toArrow().sort_by(period_col)
    if len(periods) == 0:
        return totals.withColumn("level", F.col("mean"))

    period_indices = periods.select([period_col]).append_column(
        "slot", pa.array(range(len(periods)), pa.int32())
    )
    subjects = stage(
        cells.join(spark.createDataFrame(period_indices), period_col)
        .groupBy(subject_col)
        .agg(
            F.collect_list(F.struct("slot", "n")).alias("cells"),
            F.sum("sum").alias("total"),
            (F.sum("n") + 1).alias("divisor"),
        )
    )
    counts = periods["count"].to_numpy()
    means = periods["mean"].to_numpy()

    def matvec(levels: np.ndarray) -> np.ndarray:
        level_array = F.lit(levels)
        expected_total = F.aggregate(
            "cells", F.lit(0.0), lambda acc, cell: acc + cell.n * level_array[cell.slot]
        )
        return counts * levels - _sum_subject_offsets(subjects, expected_total)

    rhs = counts * means - _sum_subject_offsets(subjects, F.col("total"))
    # The system is diagonally dominant by this margin, so max(|residual| / margin) bounds each level's error.
    margin = _sum_subject_offsets(subjects, F.lit(1))
    levels = _conjugate_gradients(
        matvec, rhs, start=means, scales=counts, allowed=tolerance * margin
    )
    return spark.createDataFrame(periods.append_column("level", pa.array(levels)))


def _sum_subject_offsets(subjects: DataFrame, amount: Column) -> np.ndarray:
    """Sum the subject offsets (``amount / divisor``) per period, weighted by observation count."""
    period_sums = (
        subjects.select("cells", (amount / F.col("divisor")).alias("offset"))
        .select("offset", F.inline("cells"))
        .groupBy("slot")
        .agg(F.sum(F.col("n") * F.col("offset")))
    )
    return np.array([total for _, total in sorted(period_sums.collect())])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    start: np.ndarray,
    scales: np.ndarray,
    allowed: np.ndarray,
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` by preconditioned conjugate gradients.

    ``scales`` approximates the matrix diagonal and serves as a Jacobi preconditioner.
    """
    solution, residual = start, rhs - matvec(start)
    direction = residual / scales
    while np.any(np.abs(residual) > allowed):
        matvec_direction = matvec(direction)
        weighted_norm_sq = residual @ (residual / scales)
        step_size = weighted_norm_sq / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        direction = (
            residual / scales
            + direction * (residual @ (residual / scales)) / weighted_norm_sq
        )
    return solution
