"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridewatch.operators import joins, similarity, sizes
from stridewatch.operators.components import connected_components
from stridewatch.operators.joins import as_of_join, skew_join
from stridewatch.operators.percentiles import exact_percentiles
from stridewatch.operators.periods import merge_spans, with_trailing_aggregates
from stridewatch.session import default_settings
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows
from tests.made_up import DAY, SECOND, START, TICK, make_df


def test_skew_join_splits_partitions_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") < 100_000, 0).otherwise(F.col("id")).alias("key")
    facts = spark.range(120_000, numPartitions=16).select(
        key, F.xxhash64("id").alias("amount")
    )
    key_counts = facts.groupBy("key").agg(F.count("*").alias("size"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with default_settings(spark, settings):
        joined = (
            skew_join(facts, key_counts, "key")
            .groupBy("key")
            .agg(F.max("amount"), F.max("size"))
        )
        assert len(joined.collect()) == 20_001
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("text_length, is_broadcast", [(1, True), (1_000, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, text_length, is_broadcast
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 20_000)
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), text_length))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined = joins.lookup_join(spark.range(200), lookup_df, "id", how="left")
        assert [row.text is None for row in sorted(joined.collect())] == [
            False
        ] * 100 + [True] * 100
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


@pytest.mark.parametrize("forwards", [False, True])
def test_as_of_join(spark, tiny_slices, forwards):
    rng = random.Random(2)
    left, right = (
        [
            (rng.choice("aaaab" + unmatched_key), START + rng.randrange(60) * TICK, n)
            for n in range(80)
        ]
        for unmatched_key in "cd"
    )

    def find_nearest(key, time):
        candidates = [
            (t, n)
            for k, t, n in right
            if k == key and (t >= time if forwards else t <= time)
        ]
        return max(
            candidates,
            key=lambda row: (-abs(row[0] - time), row[1]),
            default=(None, None),
        )

    joined = as_of_join(
        make_df(spark, left, "key string, asked timestamp_ntz, id int"),
        make_df(spark, right, "key string, offered timestamp_ntz, rank int"),
        "key",
        "asked",
        ["offered", "rank"],
        forwards,
    )
    assert_same_rows(joined, [(*row, *find_nearest(*row[:2])) for row in left])


def test_exact_percentiles(spark, tiny_slices):
    rng = random.Random(3)
    groups = {
        "busy": [rng.randrange(90) / 2 for _ in range(200)],
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    df = make_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k string, v double",
    )
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "most": 1.0}
    expected = [
        (k, *np.quantile(v, list(quantiles.values())).tolist())
        for k, v in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["k"], "v", quantiles), expected)


def test_trailing_window_includes_start_and_excludes_end(spark, tiny_slices):
    rng = random.Random(4)
    times = {
        START + rng.randrange(40) * DAY + rng.randrange(-1, 2) * TICK for _ in range(90)
    }
    rows = [
        (rng.choice("aaab"), time, float(rng.randrange(99))) for time in sorted(times)
    ]

    def aggregate_window(key, time):
        values = [v for k, t, v in rows if k == key and time - 5 * DAY <= t < time]
        return len(values), float(sum(values)), max(values, default=None)

    df = make_df(spark, rows, "key string, time timestamp_ntz, value double")
    result = with_trailing_aggregates(df, "key", "time", "value", 5 * DAY)
    assert_same_rows(result, [(*row, *aggregate_window(*row[:2])) for row in rows])


def test_merge_spans_combines_nested_and_adjacent_spans(spark):
    def make_spans(*items):
        return [
            ("a", START + start * SECOND, START + end * SECOND, n)
            for start, end, n in items
        ]

    spans = make_spans(
        (0, 500, 1), (100, 110, 2), (400, 400, 4), (560, 560, 8), (620.000001, 700, 16)
    )
    schema = "key string, started_at timestamp_ntz, ended_at timestamp_ntz, n long"
    merged = merge_spans(make_df(spark, spans, schema), "key", "n", 60 * SECOND)
    assert_same_rows(merged, make_spans((0, 560, 15), (620.000001, 700, 16)))


def test_components_of_chain_and_star_split_across_tasks(spark):
    chain = [f"link{n:03}" for n in range(300)]
    star = [f"leaf{n}" for n in range(200)]
    edges = [*itertools.pairwise(chain), *((leaf, "hub") for leaf in star)]
    edges += [("", "x"), ("x", ""), ("alone", "alone"), ("unlinked", None)]
    groups = defaultdict(set)
    labels = connected_components(
        make_df(spark, edges, "a string, b string"), edges_per_task=80
    )
    for node, component in labels.collect():
        groups[component].add(node)
    assert sorted(groups.values(), key=len) == [{"", "x"}, {*star, "hub"}, set(chain)]


@pytest.mark.parametrize("edges_per_task", [2, 3])
def test_components_match_for_single_and_multiple_tasks(spark, edges_per_task):
    edges = make_df(
        spark, [("a", "b"), ("c", "b"), ("b", "a"), ("d", "e")], "a string, b string"
    )
    groups = defaultdict(list)
    for node, component in sorted(
        connected_components(edges, edges_per_task).collect()
    ):
        groups[component].append(node)
    assert list(groups.values()) == [["a", "b", "c"], ["d", "e"]]


@pytest.mark.parametrize(
    "kept_segments, max_edits", [((1,), 2), ((3, 6), 2), ((6,), 1), ((1,), 3)]
)
def test_finds_all_pairs_within_edit_distance(
    spark, monkeypatch, kept_segments, max_edits
):
    monkeypatch.setattr(similarity, "KEPT_SEGMENT_CHOICES", kept_segments)
    rng = random.Random(5)
    alphabet = "abé\U0001f9d3"
    texts = [
        "".join(rng.choices(alphabet, k=length)) for length in (0, 1, 3, 5, 9, 14, 40)
    ]
    for _ in range(150):
        text = rng.choice(texts)
        pos = rng.randint(0, len(text))
        texts.append(
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
        )
    rows = [(1, text) for text in texts] + [(2, texts[3])]
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in itertools.combinations_with_replacement(
            sorted(set(rows)), 2
        )
        if block == other_block and (distance := edit_distance(a, b)) <= max_edits
    ]
    result = similarity.find_similar_pairs(
        make_df(spark, rows, "day int, name string"), "day", "name", max_edits
    )
    assert_same_rows(result, expected)
