"""Approximate counts using mergeable sketches, whose size is independent of customer cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.records.risks import get_valid_events
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.tables import MergeOnReadTable

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
HEAVY_HITTER_SHARE = 0.01
MERGE_GROUPS = 256


class DailyActivity:
    """A table of daily HyperLogLog sketches of scored customers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._days = MergeOnReadTable(
            spark, folder, "risk_date date, events long, sketch binary"
        )

    def store(self, events: DataFrame) -> None:
        """Overwrite the table with daily aggregates of the given valid events."""
        self._days.replace(
            events.groupBy(F.col("risk_time").cast("date").alias("risk_date")).agg(
                F.count("*").alias("events"),
                F.hll_sketch_agg("customer", SKETCH_BITS).alias("sketch"),
            )
        )

    def read(self, window_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
        """Estimate distinct customers over trailing windows ending on each stored date."""
        days_ago = F.col("days_ago")
        estimates = [
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(days_ago < days, F.col("sketch")))
            ).alias(f"customers_{days}d")
            for days in window_days
        ]
        return (
            self._days.read()
            .withColumn(
                "days_ago", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
            )
            .groupBy(F.date_add("risk_date", days_ago).alias("risk_date"))
            .agg(
                F.sum(F.when(days_ago == 0, F.col("events"))).alias("events"),
                *estimates,
            )
            .where(F.col("events").isNotNull())
        )


def find_heavy_hitters(
    df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all customers with at least ``min_share`` of the rows, and none below half that share.

    Builds one frequent-items sketch per task in a single pass, with an error of at most a tenth of
    ``min_share``. Sketches are merged in two stages so that no single task receives all of them.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        df.where(F.col("customer").isNotNull())
        .withColumn("group", F.pmod(F.spark_partition_id(), MERGE_GROUPS))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(customer, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate fails on the empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_estimate({combine_sql}, {top_k}) AS top"),
            F.sum("n").alias("total_rows"),
        )
        .select(F.inline("top").alias("customer", "estimated_rows"), "total_rows")
        .where(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


@query
def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct counts of scored customers."""
    activity = DailyActivity(spark, create_scratch_folder(spark))
    activity.store(get_valid_events(Dataset(spark, data_dir).risk_records()))
    return activity.read()


@query
def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or abnormally active accounts that produce at least 1% of all step rows."""
    return find_heavy_hitters(Dataset(spark, data_dir).step_events())
