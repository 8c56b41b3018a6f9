"""Reconcile the published feed against its two sources to find missing, duplicate and late messages.

Messages have no ID, so they are compared field by field, and identical ones can only be reconciled by count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import parse_json_fields
from stridewatch.functions.times import seconds_between
from stridewatch.operators.joins import as_of_join, grid_join, skew_join
from stridewatch.operators.percentiles import compute_value_ranks
from stridewatch.records.changes import payload
from stridewatch.records.customers import birth_year_text, profile_writes
from stridewatch.records.risks import risk_events
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

MESSAGE_COLUMNS = tuple(schemas.FEED_ROW.names)


def find_delivery_mismatches(
    feed_records: DataFrame, risk_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Return the messages whose published count differs from the count expected from the sources.

    Both sources are aggregated before the join, so the individual pairs are never materialized.
    """
    scores = (
        risk_events(risk_records)
        .groupBy("customer", "score")
        .agg(F.count("*").alias("events"))
    )
    years = (
        _extract_birth_year_writes(change_records)
        .groupBy("customer", "birthYear")
        .agg(F.count("*").alias("writes"))
    )
    expected = skew_join(scores, years, "customer").withColumn(
        "email", F.col("customer")
    )
    status = (
        F.when(F.col("expected") == 0, "unexpected")
        .when(F.col("published") < F.col("expected"), "missing")
        .otherwise("repeated")
    )
    return (
        expected.unionByName(
            _parse_feed_messages(feed_records), allowMissingColumns=True
        )
        .groupBy(*MESSAGE_COLUMNS)
        .agg(
            F.zeroifnull(F.sum(F.col("events") * F.col("writes"))).alias("expected"),
            F.count_if(F.isnull("events")).alias("published"),
            F.max("published_at").alias("last_published_at"),
        )
        .where("expected != published")
        .select(
            *MESSAGE_COLUMNS,
            "expected",
            "published",
            status.alias("status"),
            "last_published_at",
        )
    )


def compute_hourly_lag(
    feed_records: DataFrame, risk_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Compute publish lag percentiles and unpublished counts for the messages due in each hour.

    A joined pair is due when its later record arrives, and is matched to the next identical published message.
    """
    events = risk_events(risk_records).select(
        "customer", "score", F.col("record_time").alias("scored_at")
    )
    message = F.to_json(F.array(*MESSAGE_COLUMNS)).alias("message")
    expected = (
        grid_join(
            stage(events), stage(_extract_birth_year_writes(change_records)), "customer"
        )
        .withColumn("email", F.col("customer"))
        .select(message, F.greatest("scored_at", "written_at").alias("due_at"))
    )
    published = _parse_feed_messages(feed_records).select(message, "published_at")
    lags = stage(
        as_of_join(
            expected, published, "message", "due_at", ["published_at"], forwards=True
        ).select(
            F.window("due_at", "1 hour").start.alias("due_hour"),
            seconds_between(F.col("due_at"), F.col("published_at")).alias("lag_s"),
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.expr(f"100 * (below + equal) >= {percent} * total"), F.col("lag_s")
            )
        )

    quantiles = (
        compute_value_ranks(lags.dropna(), ["due_hour"], "lag_s")
        .groupBy("due_hour")
        .agg(
            percentile(50).alias("p50_lag_s"),
            percentile(95).alias("p95_lag_s"),
            percentile(100).alias("max_lag_s"),
        )
    )
    counts = lags.groupBy("due_hour").agg(
        F.count("*").alias("pairs"), F.count_if(F.isnull("lag_s")).alias("unpublished")
    )
    return counts.join(quantiles, "due_hour", "left")


def _extract_birth_year_writes(change_records: DataFrame) -> DataFrame:
    return profile_writes(change_records).select(
        F.col("email").alias("customer"),
        birth_year_text(),
        F.col("record_time").alias("written_at"),
    )


def _parse_feed_messages(feed_records: DataFrame) -> DataFrame:
    fields = parse_json_fields(payload(), schemas.FEED_ROW)
    return feed_records.select(F.col("record_time").alias("published_at"), fields)


@query
def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and unexpected messages in the published feed."""
    data = Dataset(spark, data_dir)
    return find_delivery_mismatches(
        data.feed_records(), data.risk_records(), data.change_records()
    )


@query
def feed_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly lag between the sources and the published feed."""
    data = Dataset(spark, data_dir)
    return compute_hourly_lag(
        data.feed_records(), data.risk_records(), data.change_records()
    )
