"""Tests for table writes under replays, failures and reruns, and for the scratch folder lifecycle."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from stridewatch.sources import scratch, tables
from stridewatch.sources.files import Folder
from stridewatch.sources.tables import (
    AppendOnlyFolder,
    DatePartitionedTable,
    MergeOnReadTable,
    append_new_rows,
    find_superseded_folders,
)
from tests.compare import collect_sorted_rows
from tests.made_up import make_df

COUNTS_DDL = "key string, n long"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(spark, tmp_path):
    return MergeOnReadTable(spark, str(tmp_path), COUNTS_DDL, add_up)


def test_batch_replay_is_idempotent(spark, counts):
    assert collect_sorted_rows(counts.read()) == []
    counts.write(make_df(spark, [("a", 1), ("b", 1)], COUNTS_DDL), 0)
    for _ in range(2):
        counts.write(make_df(spark, [("a", 10)], COUNTS_DDL), 1)
    assert collect_sorted_rows(counts.read()) == [("a", 11), ("b", 1)]
    assert collect_sorted_rows(counts.read(before=1)) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(
        counts.read(matching=make_df(spark, [("a",), ("a",)], "key string"))
    ) == [("a", 11)]


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, counts, tmp_path):
    counts.write(make_df(spark, [("a", 1)], COUNTS_DDL), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(counts.read()) == []
    counts.write(make_df(spark, [("a", 1)], COUNTS_DDL), 0)
    assert collect_sorted_rows(counts.read()) == [("a", 1)]


def test_write_rejects_batch_id_from_mismatched_checkpoint(spark, counts):
    with pytest.raises(ValueError, match="out of step"):
        counts.write(make_df(spark, [], COUNTS_DDL), 3)


def test_compaction_preserves_rows_and_deletes_only_own_segments(
    spark, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    batch_df = make_df(spark, [("a", 1)], COUNTS_DDL)
    MergeOnReadTable(spark, str(tmp_path), COUNTS_DDL, add_up).write(batch_df, 0)
    for batch_id in [1, 2, 3, 4, 4, 5, 6]:
        counts.write(batch_df, batch_id)
    assert collect_sorted_rows(counts.read()) == [("a", 7)]
    assert collect_sorted_rows(counts.read(before=6)) == [("a", 6)]
    scanned_segments = {Path(file).parent.name for file in counts.read().inputFiles()}
    assert scanned_segments == {"batches-0-3-0", "batches-4-5-0", "batches-6-6-0"}
    assert (tmp_path / "batches-0-0-0").exists() and not (
        tmp_path / "batches-1-1-0"
    ).exists()


def test_replace_overwrites_table_without_affecting_existing_readers(spark, counts):
    old_snapshot_df = counts.replace(make_df(spark, [("a", 1)], COUNTS_DDL))
    counts.replace(make_df(spark, [("b", 2)], COUNTS_DDL))
    assert (
        collect_sorted_rows(old_snapshot_df),
        collect_sorted_rows(counts.read()),
    ) == ([("a", 1)], [("b", 2)])


def test_write_unseen_deduplicates_within_and_across_batches(spark, tmp_path):
    schema = "key string, day date"
    old_date = date(2024, 1, 1)
    new_date = date(2024, 1, 5)
    table = MergeOnReadTable(spark, str(tmp_path), schema)
    table.write_unseen(
        make_df(spark, [("a", old_date), ("a", old_date), ("a", new_date)], schema),
        0,
        "day",
    )
    table.write_unseen(make_df(spark, [], schema), 1, "day")
    appended_df = table.write_unseen(
        make_df(spark, [("a", new_date), ("b", new_date), ("b", new_date)], schema),
        2,
        "day",
    )
    assert (collect_sorted_rows(appended_df), table.read().count()) == (
        [("b", new_date)],
        3,
    )


def test_date_range_replace_clears_partitions_without_new_rows(spark, tmp_path):
    schema = "day date, n int"
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    table = DatePartitionedTable(spark, str(tmp_path), schema, "day")
    table.replace(make_df(spark, [(day1, 1), (day2, 1), (day3, 1)], schema))
    table.replace(make_df(spark, [(day3, 2)], schema), day2, day3)
    assert collect_sorted_rows(table.read()) == [(day1, 1), (day3, 2)]
    superseded_paths = [
        Path(path) for path in find_superseded_folders(spark, str(tmp_path))
    ]
    assert [(path.parent.name[:12], path.name) for path in superseded_paths] == [
        ("run=00000001", f"day={day}") for day in (day2, day3)
    ]


def test_append_recovers_from_partial_failure_without_duplicates(spark, tmp_path):
    df = make_df(spark, [("a", n) for n in range(8)], COUNTS_DDL).repartition(4)
    outcomes = iter([True, True, False])
    original_move = Folder.move_into

    def flaky_move(file, folder):
        if not next(outcomes):
            raise OSError("made-up failure")
        original_move(file, folder)

    with mock.patch.object(Folder, "move_into", flaky_move), pytest.raises(OSError):
        AppendOnlyFolder(str(tmp_path), COUNTS_DDL).append(df, 0)
    for _ in range(2):
        AppendOnlyFolder(str(tmp_path), COUNTS_DDL).append(df.repartition(3), 0)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("most_keys", [2, 2000])
def test_key_lookup_matches_full_scan(spark, tmp_path, monkeypatch, most_keys):
    monkeypatch.setattr(tables, "MAX_SOUGHT_KEYS", most_keys)
    table = MergeOnReadTable(
        spark, str(tmp_path), "key long, day date", key="key", day="day"
    )
    df = spark.range(9000).selectExpr(
        "id % 3000 AS key", "DATE '2024-01-01' + int(id % 97) AS day"
    )
    table.write(df, 0)
    lookup_df = df.where("key % 2 = 0 AND day > DATE '2024-01-20'")
    assert collect_sorted_rows(table.read(matching=lookup_df)) == collect_sorted_rows(
        lookup_df
    )


def test_append_new_rows_skips_existing_keys(spark, tmp_path):
    append_new_rows(make_df(spark, [("a", 1)], COUNTS_DDL), str(tmp_path), ["key"])
    result_df = append_new_rows(
        make_df(spark, [("a", 1), ("b", 2)], COUNTS_DDL), str(tmp_path), ["key"]
    )
    assert collect_sorted_rows(result_df) == [("a", 1), ("b", 2)]


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_path = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        inner_path = scratch.create_scratch_folder(spark)
    assert Folder(spark, outer_path).exists() and not Folder(spark, inner_path).exists()


def test_create_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session)
