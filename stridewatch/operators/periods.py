"""Time-based aggregation: trailing windows and sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.functions.times import MICROSECOND, epoch_micros
from stridewatch.operators.sequences import Sequences
from stridewatch.sources.scratch import stage


def with_trailing_aggregates(
    df: DataFrame, key: str, time_col: str, value_col: str, duration: timedelta
) -> DataFrame:
    """Add ``trailing_count``, ``trailing_sum`` and ``trailing_max`` over a trailing time window per key.

    The window for a row at time ``t`` is ``[t - duration, t)``. Timestamps must be unique within
    a key.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead,
    time is bucketed into blocks of ``duration``, so each window is a suffix of the previous block
    plus a prefix of the current one. Each row is replicated at the same offset in the next block, so
    both parts become running aggregates: over the preceding originals and the following replicas.
    """
    block_micros = duration // MICROSECOND
    micros = F.col("_micros")
    block_offset = F.pmod(micros, block_micros)
    replicated = (
        stage(df.withColumn("_micros", epoch_micros(F.col(time_col))))
        .withColumn("_echo", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "_phase": block_offset,
                "_block": micros - block_offset + F.col("_echo") * block_micros,
            }
        )
    )
    is_replica = F.col("_echo") == 1

    def build_aggregates(
        prefix: str, condition: Column
    ) -> dict[str, dict[str, Column]]:
        amount = F.when(condition, F.col(value_col))
        return {
            "sums": {
                f"{prefix}_count": condition.cast("long"),
                f"{prefix}_sum": amount,
            },
            "maxima": {f"{prefix}_max": amount},
        }

    return (
        Sequences.of(replicated, [key, "_block"], ["_phase", "_echo"])
        .running(**build_aggregates("_new", ~is_replica), inclusive=False)
        .running(**build_aggregates("_old", is_replica), backwards=True)
        .rows()
        .where(~is_replica)
        .select(
            *df.columns,
            (F.col("_old_count") + F.col("_new_count")).alias("trailing_count"),
            (F.col("_old_sum") + F.col("_new_sum")).alias("trailing_sum"),
            F.greatest("_old_max", "_new_max").alias("trailing_max"),
        )
    )


def merge_spans(
    spans: DataFrame, key: str, amount: str, max_pause: timedelta
) -> DataFrame:
    """Merge each key's spans (``started_at``, ``ended_at``) that are at most ``max_pause`` apart.

    The ``amount`` column is summed over merged spans. Point events are zero-length spans.
    """
    merge_aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum(amount).alias(amount),
    ]
    # Spans that start in the same tumbling window of max_pause always belong to one session, so
    # pre-aggregate them to reduce the shuffle size.
    window_start = F.window(
        "started_at", f"{max_pause // MICROSECOND} microseconds"
    ).start
    premerged = stage(
        spans.withColumn("_slot", window_start)
        .groupBy(key, "_slot")
        .agg(*merge_aggregates)
        .drop("_slot")
    )
    is_session_start = F.col("_reach").isNull() | (
        F.col("started_at") > F.col("_reach") + max_pause
    )
    return (
        Sequences.of(premerged, [key], ["started_at"])
        .running(maxima={"_reach": F.col("ended_at")}, inclusive=False)
        .running(maxima={"_opened_at": F.when(is_session_start, F.col("started_at"))})
        .rows()
        .groupBy(key, "_opened_at")
        .agg(*merge_aggregates)
        .drop("_opened_at")
    )
