"""Tests for reading and publishing to topics. The Kafka connector is mocked, so no broker is used."""

import json
import math
from unittest import mock

import pytest

from stridewatch import schemas
from stridewatch.plans import decoding, sorted_sets
from stridewatch.records.changes import entries
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.topics import FolderTopic, KafkaTopic, open_topic
from stridewatch.streaming import monitors
from stridewatch.streaming.archive import TopicArchive
from tests.compare import assert_same_rows
from tests.made_up import (
    START,
    b64,
    write_stream_file,
    odd_tables,
    records,
    make_topic_table,
)

KAFKA_TOPIC = KafkaTopic("a:9092,b:9092", "scores", {"maxOffsetsPerTrigger": "5"})
KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "a:9092,b:9092",
    "maxOffsetsPerTrigger": "5",
}


def test_open_topic_parses_uris():
    assert (
        open_topic("kafka://a:9092,b:9092/scores?maxOffsetsPerTrigger=5") == KAFKA_TOPIC
    )
    folder_topic = open_topic("hdfs:///topics/scores?maxFilesPerTrigger=2")
    assert (folder_topic.path, folder_topic.options) == (
        "hdfs:///topics/scores",
        {"maxFilesPerTrigger": "2"},
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


@pytest.mark.parametrize(
    "method, reader", [("read", "read"), ("read_stream", "readStream")]
)
def test_kafka_reads_topic_records_from_earliest_offset(spark, method, reader):
    session = mock.Mock()
    mock_format = getattr(session, reader).format
    mock_format("kafka").options().load.return_value = spark.sql(
        """SELECT X'6B' AS key, X'76' AS value, 'scores' AS topic, 3 AS partition, 9L AS offset,
                  TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp, 0 AS timestampType"""
    )
    records_df = getattr(KAFKA_TOPIC, method)(session)
    mock_format.assert_called_with("kafka")
    mock_format("kafka").options.assert_called_with(
        subscribe="scores", startingOffsets="earliest", **KAFKA_OPTIONS
    )
    assert records_df.schema.toNullable() == schemas.TOPIC_RECORD
    assert records_df.collect() == [(9, 3, START, b"k", b"v")]


@pytest.mark.parametrize(
    "method, writer", [("publish", "write"), ("writer", "writeStream")]
)
def test_kafka_writes_key_and_value_columns(method, writer):
    messages_df = mock.Mock()
    getattr(KAFKA_TOPIC, method)(messages_df)
    messages_df.select.assert_called_with("key", "value")
    mock_format = getattr(messages_df.select(), writer).format
    mock_format.assert_called_with("kafka")
    mock_format().options.assert_called_with(topic="scores", **KAFKA_OPTIONS)


@pytest.mark.parametrize(
    "function, table",
    [
        (decoding.records_as_text, "change_topic"),
        (monitors.source_change_topic, "change_topic"),
        (monitors.source_risk_topic, "risk_topic"),
    ],
)
def test_every_record_is_decoded_as_text(spark, odd_dir, function, table):
    def decode_utf8(data):
        return None if data is None else data.decode(errors="replace")

    expected = [
        (
            row["record_offset"],
            decode_utf8(row["record_key"]),
            decode_utf8(row["record_value"]),
        )
        for row in odd_tables()[table].to_pylist()
    ]
    assert_same_rows(
        function(spark, odd_dir).select("record_offset", "key", "value"), expected
    )


def test_folder_topic_supports_partitioning_by_record_column(spark, tmp_path):
    source_df = records(spark, "{}", None)
    source_df.write.partitionBy("partition_no").parquet(f"{tmp_path}/topic")
    archive = TopicArchive(spark, f"{tmp_path}/archive")
    archive.catch_up(FolderTopic(f"{tmp_path}/topic"))
    assert_same_rows(archive.as_topic().read(spark), source_df)


def test_stream_started_on_empty_archive_reads_new_records(spark, tmp_path, capsys):
    source = FolderTopic(f"{tmp_path}/topic")
    archive = TopicArchive(spark, f"{tmp_path}/archive")
    write_stream_file(make_topic_table([]), tmp_path / "topic")
    archive.catch_up(source)
    query = monitors.print_stream(archive.as_topic().read_stream(spark))
    try:
        write_stream_file(make_topic_table(["{}", None]), tmp_path / "topic")
        archive.catch_up(source)
        query.processAllAvailable()
    finally:
        query.stop()
    assert "(2 rows)" in capsys.readouterr().out


def get_publishable_writes():
    for write in odd_tables()["set_writes"].to_pylist():
        pairs = [tuple(entry.values()) for entry in write["entries"] or [] if entry]
        valid_pairs = [
            pair for pair in pairs if None not in pair and math.isfinite(pair[1])
        ]
        if write["set_key"] is not None:
            yield write["write_id"], write["set_key"], valid_pairs


def test_envelopes_match_wire_format(spark, odd_dir):
    expected = []
    for write_id, key, valid_pairs in get_publishable_writes():
        encoded_entries = [
            {"element": b64(member), "score": score} for member, score in valid_pairs
        ]
        fields = {"key": b64(key), "existType": "NONE", "ch": False, "incr": False}
        fields |= {"zSetEntries": encoded_entries, "zsetEntries": encoded_entries}
        expected.append(
            (write_id, len(valid_pairs), json.dumps(fields, separators=(",", ":")))
        )
    assert_same_rows(sorted_sets.encode_change_envelopes(spark, odd_dir), expected)


def test_published_writes_round_trip_through_feed_reader(spark, odd_dir, tmp_path):
    topic = FolderTopic(str(tmp_path))
    sorted_sets.publish_writes(Dataset(spark, odd_dir).set_writes(), topic)
    expected = [
        (write_id, pos, key, *pair)
        for write_id, key, valid_pairs in get_publishable_writes()
        for pos, pair in enumerate(valid_pairs)
    ]
    assert_same_rows(
        entries(topic.read(spark)).drop("record_time", "partition_no"), expected
    )
