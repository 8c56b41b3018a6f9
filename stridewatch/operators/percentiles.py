"""Exact ranks and percentiles computed from a histogram, without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.operators.sequences import Sequences
from stridewatch.sources.scratch import stage


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each key and distinct value, count the rows ``below`` it, ``equal`` to it and in ``total``."""
    histogram = stage(df.groupBy(*keys, value_col).agg(F.count("*").alias("equal")))
    return (
        Sequences.of(histogram, keys, [value_col])
        .running(sums={"below": F.col("equal")}, inclusive=False)
        .running(sums={"not_below": F.col("equal")}, backwards=True)
        .rows()
        .select(
            *keys,
            value_col,
            "below",
            "equal",
            (F.col("below") + F.col("not_below")).alias("total")
        )
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles of a non-null numeric column per key, using linear interpolation."""

    def value_at(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("below"), F.col("below") + F.col("equal") - 1
        )
        return F.max(F.when(contains_rank, F.col(value_col)))

    def compute_percentile(quantile: float) -> Column:
        rank = quantile * (F.col("total") - 1)
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return (
        compute_value_ranks(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            *(
                compute_percentile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
