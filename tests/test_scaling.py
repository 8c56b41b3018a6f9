"""Test that hot keys are distributed across tasks and that batch cost scales with batch size, not table size."""

import re
import uuid
from collections.abc import Callable
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.operators import sequences, similarity, sizes
from stridewatch.operators.joins import grid_join, repeat_rows
from stridewatch.plans.decoding import decode_key_value
from stridewatch.plans.feed import risk_feed
from stridewatch.plans.profile_history import ProfileHistory
from stridewatch.sources.topics import FolderTopic
from stridewatch.streaming import alerts, enrichment, steps, windows
from stridewatch.streaming.feed import LiveFeed, start_feed
from stridewatch.streaming.running import CATCH_UP
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    customer,
    write_stream_file,
    envelope,
    make_df,
    risk,
    make_topic_table,
)

TIME_EXPR = (
    "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(day, 0, 0, who / 100)"
)
EMAIL_EXPR = "concat('c', who)"


def count_scanned_and_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and count the rows it reads from files or writes to shuffles."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    action()
    sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    status_store, stages = jvm_sc.statusStore(), {}
    for job in jobs:
        for stage in job.stageIds:
            with suppress(Py4JJavaError):
                stages[stage] = status_store.lastStageAttempt(stage)
        # In long sessions Spark evicts skipped stages first, even recent ones. No completed stage may be missing.
        completed = [
            stage
            for stage in job.stageIds
            if stage in stages and stages[stage].status().name() == "COMPLETE"
        ]
        assert len(completed) >= status_store.job(job.jobId).numCompletedStages()
    return sum(
        stage.inputRecords() + stage.shuffleWriteRecords() for stage in stages.values()
    )


def as_topic(visits: DataFrame, value_expr: str) -> DataFrame:
    metadata_exprs = (
        "who * 100 + day AS record_offset",
        "0L AS partition_no",
        f"{TIME_EXPR} AS record_time",
    )
    return visits.selectExpr(
        *metadata_exprs,
        "binary(NULL) AS record_key",
        f"binary({value_expr}) AS record_value",
    )


def as_risks(visits: DataFrame) -> DataFrame:
    date_expr = "format_string('2024-01-%02dT00:00:00.000Z', day + 1)"
    return as_topic(
        visits,
        f"to_json(named_struct('customer', {EMAIL_EXPR}, 'score', day, 'riskDate', {date_expr}))",
    )


def as_changes(visits: DataFrame) -> DataFrame:
    member_expr = f"base64(to_json(named_struct('email', {EMAIL_EXPR}, 'birthDay', string(1940 + day))))"
    return as_topic(
        visits,
        f"to_json(named_struct('zSetEntries', array(named_struct('element', {member_expr}))))",
    )


def as_steps(visits: DataFrame) -> DataFrame:
    return visits.selectExpr(
        "who * 100 + day AS step_id", f"{EMAIL_EXPR} AS customer", f"{TIME_EXPR} AS ts"
    )


def counting_feed(spark: SparkSession, folder: str) -> LiveFeed:
    return LiveFeed(spark, folder, lambda df, batch_id: df.count())


@pytest.mark.parametrize(
    "job_type, inputs",
    [
        (counting_feed, [as_risks, as_changes]),
        (enrichment.RevisedFeed, [as_risks, as_changes]),
        (steps.LiveAssessments, [as_steps]),
        (steps.StepAttempts, [as_steps]),
        (alerts.JumpAlerts, [as_risks]),
        (alerts.SilenceAlerts, [as_risks]),
        (windows.HourlyRisk, [as_risks]),
        (ProfileHistory, [as_changes]),
    ],
)
def test_small_batch_cost_is_stable_with_10x_customers(
    spark, tmp_path, job_type, inputs
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # The day 0 visit is a late-arriving event that predates all stored records.
    small_batch = make_df(
        session, [(1, 9), (2, 9), (3, 2), (4, 0)], "who long, day int"
    )

    def measure_batch_cost(num_customers: int) -> int:
        job = job_type(session, f"{tmp_path}/{num_customers}")

        def apply_batch(visits: DataFrame, batch_id: int) -> None:
            input_dfs = [as_input(visits) for as_input in inputs]
            if job_type is ProfileHistory:
                job.load(*input_dfs)
            else:
                job.apply(job.prepare(*input_dfs), batch_id)

        apply_batch(
            session.range(2 * num_customers, numPartitions=1).selectExpr(
                "id div 2 AS who", "int(id % 2 + 1) AS day"
            ),
            0,
        )
        return count_scanned_and_shuffled_rows(
            session, lambda: apply_batch(small_batch, 1)
        )

    assert measure_batch_cost(40_000) < 2 * measure_batch_cost(4_000)


def test_hot_keys_arriving_after_feed_start_are_distributed_across_tasks(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    folders = tmp_path / "risk_topic.parquet", tmp_path / "change_topic.parquet"
    topics = [FolderTopic(str(folder)) for folder in folders]
    feed = FolderTopic(f"{tmp_path}/feed")
    scores = [risk("scored", n % 5) for n in range(30_000)] + [risk("written")]
    writes = [envelope(customer("written"))] * 30_000 + [envelope(customer("scored"))]
    for batch in (([], []), (scores, writes), (scores[-2:], writes[-2:])):
        for payloads, folder in zip(batch, folders):
            write_stream_file(make_topic_table(payloads), folder)
        start_feed(
            session, *topics, feed, f"{tmp_path}/state", CATCH_UP
        ).awaitTermination()

    assert session.read.parquet(f"{tmp_path}/state/tallies/*").count() < 20
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "feed").glob("*.parquet")
    ]
    assert max(rows_per_task) <= 3 * 60_000 / 64
    published = decode_key_value(feed.read(session))
    expected = risk_feed(spark, str(tmp_path))
    assert_same_rows(
        published.groupBy("key", "value").count(),
        expected.groupBy("key", "value").count(),
    )


def test_repeat_rows_produces_exact_counts(spark):
    counts = [(1, 1), (2, 256), (3, 257), (4, 5_000_003)]
    assert (
        collect_sorted_rows(
            repeat_rows(make_df(spark, counts, "key int, n long"), "n")
            .groupBy("key")
            .count()
        )
        == counts
    )


def test_grid_join_distributes_hot_key_across_tasks(spark):
    left, right = (
        spark.range(2000).selectExpr("'same name' AS key", f"id AS {side}")
        for side in "ab"
    )
    pairs = grid_join(left, right, "key").withColumn("task", F.spark_partition_id())
    task_stats = (
        pairs.groupBy("task")
        .agg(F.count("*").alias("pairs"), F.sum(F.expr("a * b")).alias("sum"))
        .toPandas()
    )
    assert (task_stats.pairs.sum(), task_stats["sum"].sum()) == (
        2000**2,
        sum(range(2000)) ** 2,
    )
    assert task_stats.pairs.max() < 2000**2 / 3


def test_dense_block_adds_no_signatures_to_other_blocks(spark):
    dense_block = spark.range(1500).selectExpr(
        "1 AS block", "concat('maria garcia ', id) AS text"
    )
    sparse_block = make_df(
        spark, [(2, "ann smith"), (2, "bo li")], "block int, text string"
    )

    def count_probes_per_text(texts: DataFrame) -> dict[int, float]:
        per_text = F.count("*") / F.count_distinct("text")
        tiers = similarity.iter_adaptive_signatures(texts, 2)
        return dict(
            row
            for _, probes in tiers
            for row in probes.groupBy("block").agg(per_text).collect()
        )

    isolated = count_probes_per_text(sparse_block)
    combined = count_probes_per_text(sparse_block.union(dense_block))
    assert combined[1] > combined[2] == isolated[2]


def test_signature_join_avoids_broadcast_and_scales_partitions_with_input(
    spark, monkeypatch
):
    def get_plan(num_texts: int) -> str:
        df = spark.range(num_texts).selectExpr(
            "id div 4 AS block", "md5(string(id)) AS text"
        )
        return (
            similarity.find_similar_pairs(df, "block", "text", 2)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    def count_partitions(num_texts: int) -> int:
        return min(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(signature[^)]*, (\d+)\)", get_plan(num_texts)
                ),
            )
        )

    assert "Broadcast" not in get_plan(1000)
    monkeypatch.setattr(similarity, "SIGNATURES_PER_TASK", 1000)
    assert count_partitions(4000) == 4 * count_partitions(1000)


def test_wide_slice_boundaries_are_downsampled_to_fit_broadcast_limit(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 20_000)
    df = spark.range(500).selectExpr("'set' AS key", "lpad(id, 1000, '0') AS member")
    assert sequences._choose_slice_boundaries(df, ["key"], ["member"]).count() < 20
    numbered = sequences.Sequences.of(df, ["key"], ["member"]).numbered("rank").rows()
    assert numbered.where("rank = int(member)").count() == 500
