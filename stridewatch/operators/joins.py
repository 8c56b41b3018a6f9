"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.functions.times import epoch_micros
from stridewatch.operators.sequences import Sequences
from stridewatch.operators.sizes import fits_in_broadcast
from stridewatch.session import get_shuffle_partitions
from stridewatch.sources.scratch import stage

ROWS_PER_BLOCK = 256


def skew_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An adjacent aggregation on the same key silently
    breaks either condition. Adding the key hash to the join keys gives the join its own partitioning
    and a numeric sort key. A side that turns out to be small is still broadcast.
    """
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup table that is much smaller but grows with the data.

    The lookup table is measured and broadcast if it fits in ``MAX_BROADCAST_BYTES``, which avoids
    shuffling the fact table; otherwise this falls back to ``skew_join``. The size check is skipped
    if Spark would broadcast the table automatically.
    """
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        0
        <= threshold
        < int(lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ):
        lookup_df = stage(lookup_df)
        if fits_in_broadcast(lookup_df):
            return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(fact_df, lookup_df, *keys, how=how)


def grid_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Perform a salted inner join for many-to-many keys whose output is far larger than their input.

    AQE considers only input size, so it would process such a key in a single task. Instead, each side of
    a key is salted into blocks of about ``ROWS_PER_BLOCK`` rows and replicated, so that every pair of
    left and right blocks has its own join key. Both sides are read twice.
    """
    num_blocks = F.ceil(F.count("*") / ROWS_PER_BLOCK)
    block_counts = stage(
        left.groupBy(*keys)
        .agg(num_blocks.alias("_left_blocks"))
        .join(right.groupBy(*keys).agg(num_blocks.alias("_right_blocks")), list(keys))
    )
    join_keys = [*keys, "_left", "_right"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_blocks"))
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1))
        salted = skew_join(df, block_counts, *keys).select(
            *df.columns, salt.alias(side), other_salts.alias(other_side)
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks. Counts must be positive."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    output_cols = df.drop(count_col).columns

    def explode_range(stop: Column, step: int = 1) -> Column:
        return F.explode(F.sequence(F.lit(0), stop - 1, F.lit(step)))

    num_splits = F.least(
        F.ceil(F.col(count_col) / ROWS_PER_BLOCK), F.lit(8 * num_partitions)
    )
    return (
        df.select(
            "*", num_splits.alias("_shares"), explode_range(num_splits).alias("_share")
        )
        .repartition(num_partitions, *output_cols, "_share")
        .withColumn("_size", F.expr(f"({count_col} + _share) div _shares"))
        .withColumn("_made", explode_range(F.col("_size"), ROWS_PER_BLOCK**2))
        .withColumn(
            "_copy",
            explode_range(
                F.least(F.col("_size") - F.col("_made"), F.lit(ROWS_PER_BLOCK**2))
            ),
        )
        .select(*output_cols)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_order_cols: Sequence[str],
    forwards: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row at or before its timestamp, with nulls if none matches.

    With ``forwards``, match at or after the timestamp instead. ``right_order_cols`` is the right side's
    timestamp column followed by tie-breaker columns, whose highest values win. To avoid generating
    candidate pairs, both sides are unioned and ordered per key, and the nearest right row is
    forward-filled along that order.
    """
    sign = -1 if forwards else 1
    left_cols = [name for name in left.columns if name != key]
    right_cols = [
        *right_order_cols,
        *(c for c in right.columns if c not in (key, *right_order_cols)),
    ]
    right_time = (sign * epoch_micros(F.col(right_order_cols[0]))).alias("_time")
    # Right rows sort first on equal timestamps. The hash lets a long run of ties be split across slices.
    tagged_right = right.select(
        key,
        right_time,
        F.lit(False).alias("_asks"),
        F.hash(*right_cols).alias("_tie"),
        F.struct(right_time, *right_cols).alias("_offer"),
    )
    tagged_left = left.select(
        key,
        (sign * epoch_micros(F.col(left_time_col))).alias("_time"),
        F.lit(True).alias("_asks"),
        F.hash(*left_cols).alias("_tie"),
        *left_cols,
    )
    unioned = stage(tagged_left.unionByName(tagged_right, allowMissingColumns=True))
    return (
        Sequences.of(unioned, [key], ["_time", "_asks", "_tie"])
        .running(maxima={"_nearest": F.col("_offer")})
        .rows()
        .where("_asks")
        .select(key, *left_cols, *(f"_nearest.{name}" for name in right_cols))
    )
