"""Test that sliced windows match standard Spark windows and split hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stridewatch.operators.sequences import Sequences
from stridewatch.session import default_settings
from tests.compare import assert_same_rows
from tests.made_up import make_df

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["busy"] * 12 + ["", "a", "b", "c"]
    records = [
        (rng.choice(keys), rng.randrange(20), n, rng.choice([None, *range(-3, 4)]))
        for n in range(200)
    ]
    return make_df(spark, records, "key string, time int, id int, value long")


def make_reference_window(keys, backwards=False):
    direction = F.desc if backwards else F.asc
    return Window.partitionBy(*keys).orderBy(direction("time"), direction("id"))


@pytest.mark.parametrize(
    "keys, inclusive, backwards",
    [(["key"], True, False), (["key"], False, True), ([], False, False)],
)
def test_running_aggregates(rows, keys, inclusive, backwards):
    value = F.col("value")
    sliced = Sequences.of(rows, keys, ["time", "id"]).running(
        sums={"total": value},
        maxima={"top": value},
        inclusive=inclusive,
        backwards=backwards,
    )
    window = make_reference_window(keys, backwards).rowsBetween(
        Window.unboundedPreceding, inclusive - 1
    )
    expected = rows.select(
        "*", F.zeroifnull(F.sum(value).over(window)), F.max(value).over(window)
    )
    assert_same_rows(sliced.rows().select(*rows.columns, "total", "top"), expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_neighbours_match_lag_across_short_slices(rows, backwards):
    lag_cols = [f"back_{offset}" for offset in range(1, 6)]
    sliced = Sequences.of(rows, ["key"], ["time", "id"]).neighbours(
        F.col("value"), *lag_cols, backwards=backwards
    )
    window = make_reference_window(["key"], backwards)
    expected = rows.select(
        "id", *(F.lag("value", offset).over(window) for offset in range(1, 6))
    )
    assert_same_rows(sliced.rows().select("id", *lag_cols), expected)


@pytest.mark.parametrize("copies", [1, 300])
def test_number_distinct_removes_duplicates(spark, rows, copies):
    duplicates = make_df(spark, [("busy", 7, -1, 0)] * copies, rows.schema)
    numbered = Sequences.number_distinct(
        rows.union(rows).union(duplicates), "key", "time", "id", "n"
    )
    row_index = F.row_number().over(make_reference_window(["key"])) - 1
    assert_same_rows(
        numbered,
        rows.union(duplicates).distinct().select("key", "time", "id", row_index),
    )


def test_hot_key_is_distributed_across_tasks(spark):
    key = F.when(F.col("id") < 80_000, -1).otherwise(F.col("id")).alias("key")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = Sequences.of(
            spark.range(100_000).select(key, "id"), ["key"], ["id"]
        ).numbered("n")
        task_stats = (
            numbered.rows()
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(max_index for _, _, max_index in task_stats) == 79_999
    assert max(row_count for _, row_count, _ in task_stats) < 25_000
