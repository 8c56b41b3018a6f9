"""Reconstruct the store's sorted sets from the change feed.

Only adds are applied, and a member's latest add sets its score. ``plans.store_replica`` also applies
removals, increments and conditional writes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.times import moment
from stridewatch.operators.joins import skew_join
from stridewatch.operators.latest import get_latest_per_key
from stridewatch.operators.sequences import Sequences
from stridewatch.records.changes import (
    ENTRY_ORDER,
    encode_envelopes,
    entries,
    extract_set_adds,
)
from stridewatch.schemas import RECORD_ID
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage
from stridewatch.sources.topics import FolderTopic, Topic

MEMBER_KEY = ("set_key", "member")
RANKS_PER_PAGE = 8192


def publish_writes(writes: DataFrame, topic: Topic) -> DataFrame:
    """Publish sorted-set writes as change envelopes and return the published rows."""
    encoded = stage(encode_envelopes(writes).select("write_id", "entry_count", "value"))
    key = F.lit(None).cast("string").alias("key")
    topic.publish(
        encoded.select(key, "value", F.col("write_id").alias("record_offset"))
    )
    return encoded


def build_snapshot(adds: DataFrame) -> DataFrame:
    """Return each member's latest ``score``, its ``written_at`` timestamp and its ``adds`` count."""
    latest_adds = get_latest_per_key(adds, MEMBER_KEY, ENTRY_ORDER, adds=F.count("*"))
    return latest_adds.select(
        *MEMBER_KEY, "score", F.col("record_time").alias("written_at"), "adds"
    )


def build_replica(dump: DataFrame, adds: DataFrame) -> DataFrame:
    """Upsert the adds into the dump. ``written_at`` is null for members found only in the dump."""
    return build_snapshot(adds.unionByName(dump, allowMissingColumns=True)).drop("adds")


def query_rank_ranges(
    members: DataFrame, requests: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the members in each requested range, ranked from 0 by score and then by member.

    Bounds are inclusive, and negative bounds count from the end of the set. Requests are joined to
    members by page, so a small range never scans a whole set and a large one is spread across tasks.
    ``extra_cols`` lists additional member columns to include.
    """
    requested_sets = skew_join(
        members, requests.select("set_key"), "set_key", how="left_semi"
    )
    requested_sets = stage(requested_sets.select(*MEMBER_KEY, "score", *extra_cols))
    ranked = (
        Sequences.of(requested_sets, ["set_key"], ["score", "member"])
        .numbered("member_rank")
        .rows()
    )
    set_sizes = requested_sets.groupBy("set_key").agg(F.count("*").alias("size"))

    def normalize_bound(bound_col: str) -> Column:
        return F.col(bound_col) + F.when(F.col(bound_col) < 0, F.col("size")).otherwise(
            0
        )

    def page_index(rank_col: str) -> Column:
        return F.expr(f"{rank_col} div {RANKS_PER_PAGE}")

    request_pages = (
        skew_join(
            requests.dropna(subset=["start_rank", "stop_rank"]), set_sizes, "set_key"
        )
        .withColumn("first_rank", F.greatest(normalize_bound("start_rank"), F.lit(0)))
        .withColumn(
            "last_rank", F.least(normalize_bound("stop_rank"), F.col("size") - 1)
        )
        .where(F.col("first_rank") <= F.col("last_rank"))
        .withColumn(
            "page",
            F.explode(F.sequence(page_index("first_rank"), page_index("last_rank"))),
        )
    )
    return (
        skew_join(
            ranked.withColumn("page", page_index("member_rank")),
            request_pages,
            "set_key",
            "page",
        )
        .where(F.col("member_rank").between(F.col("first_rank"), F.col("last_rank")))
        .select("request_id", "member_rank", *MEMBER_KEY, "score", *extra_cols)
    )


def diff_snapshots(
    change_records: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Return members added or rescored between the snapshots just before ``earlier`` and ``later``."""
    versioned_score = F.struct(*ENTRY_ORDER, "score")
    in_old_snapshot = F.col("record_time") < moment(earlier)
    change_kind = F.when(F.col("old_score").isNull(), "added").otherwise("rescored")
    return (
        extract_set_adds(change_records.where(F.col("record_time") < moment(later)))
        .groupBy(*MEMBER_KEY)
        .agg(
            F.max(F.when(in_old_snapshot, versioned_score))["score"].alias("old_score"),
            F.max(versioned_score)["score"].alias("new_score"),
        )
        .where(~F.col("old_score").eqNullSafe(F.col("new_score")))
        .select(*MEMBER_KEY, change_kind.alias("change_kind"), "old_score", "new_score")
    )


@query
def encode_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending sorted-set writes to a topic in the change feed's wire format."""
    return publish_writes(
        Dataset(spark, data_dir).set_writes(), FolderTopic(create_scratch_folder(spark))
    )


@query
def decode_all_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every envelope entry with a decodable member, along with its set key and score."""
    decoded = entries(Dataset(spark, data_dir).change_records())
    return decoded.select(*RECORD_ID, "pos", *MEMBER_KEY, "score")


@query
def sorted_set_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contents of all sorted sets."""
    return build_snapshot(extract_set_adds(Dataset(spark, data_dir).change_records()))


@query
def sorted_set_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all rank range requests against the current sorted-set snapshot."""
    requests = Dataset(spark, data_dir).range_requests()
    return query_rank_ranges(sorted_set_snapshot(spark, data_dir), requests)


@query
def replica_set_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all rank range requests against a replica built from the dump and the change feed."""
    dataset = Dataset(spark, data_dir)
    members = build_replica(
        dataset.set_dump(), extract_set_adds(dataset.change_records())
    )
    return query_rank_ranges(members, dataset.range_requests(), "written_at")


@query
def sorted_set_changes_between(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2024, 3, 1),
    later: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Compare the sorted sets at two timestamps, by default 1 March and 1 May 2024."""
    return diff_snapshots(Dataset(spark, data_dir).change_records(), earlier, later)
