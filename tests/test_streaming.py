"""Tests for streaming jobs with incremental input, restarts and failure recovery."""

import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from stridewatch.catalog import load_reference_sql
from stridewatch.plans.decoding import decode_key_value
from stridewatch.plans.feed import risk_feed
from stridewatch.records.changes import extract_set_adds
from stridewatch.records.customers import birth_years, get_current_profiles
from stridewatch.schemas import LOG_ORDER
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.sinks import FolderSink
from stridewatch.sources.topics import FolderTopic, open_steps
from stridewatch.streaming import (
    alerts,
    enrichment,
    monitors,
    risk_events,
    steps,
    store,
    windows,
)
from stridewatch.streaming.archive import TopicArchive
from stridewatch.streaming.feed import replay_with_restarts, start_feed
from stridewatch.streaming.graph import RiskGraph, stream_risk_graph
from stridewatch.streaming.running import CATCH_UP, start
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import (
    DAY,
    START,
    customer,
    write_stream_file,
    envelope,
    odd_tables,
    records,
    risk,
    make_topic_table,
)

RISKS = "risk_topic"
CHANGES = "change_topic"
STEPS = "step_events"
NUM_PARTS = 3
APPEND_ONLY_OUTPUTS = {
    risk_events.DistinctEvents: "events",
    alerts.JumpAlerts: "alerts",
    alerts.SilenceAlerts: "alerts",
}


@pytest.fixture(autouse=True)
def early_folding(monkeypatch):
    """Compact tables on the third batch so that every job also reads compacted segments."""
    monkeypatch.setattr("stridewatch.sources.tables.FOLD_EVERY", 2)


class IncrementalInputs:
    """Write the edge-case tables to source folders in chunks, either unsorted or in log order."""

    def __init__(self, folder: Path, *table_names: str, in_log_order: bool = False):
        self._folders = {name: folder / name for name in table_names}
        self._in_log_order = in_log_order
        self.sources = [
            open_steps(str(path)) if name == STEPS else FolderTopic(str(path))
            for name, path in self._folders.items()
        ]

    def __iter__(self):
        for part in range(NUM_PARTS):
            for name, folder in self._folders.items():
                table = self._table(name)
                write_stream_file(
                    table[
                        len(table)
                        * part
                        // NUM_PARTS : len(table)
                        * (part + 1)
                        // NUM_PARTS
                    ],
                    folder,
                )
            yield part

    def _table(self, name: str) -> pa.Table:
        table = odd_tables()[name]
        return (
            table.sort_by([(c, "ascending") for c in LOG_ORDER])
            if self._in_log_order
            else table
        )


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after the last batch's output is written but before it is committed."""
    last_batch_id = max(int(path.name) for path in checkpoint.glob("commits/[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def run_with_restarts(job_factory, inputs: IncrementalInputs, *static_inputs):
    """Run a new job instance per input chunk, simulating a crash in the second to force a replay."""
    for part in inputs:
        job = job_factory()
        job.start(*inputs.sources, *static_inputs, trigger=CATCH_UP).awaitTermination()
        if part == 1:
            delete_last_commit(Path(job.checkpoint))
    return job


@pytest.mark.parametrize(
    "job_type, function, tables, in_log_order",
    [
        (risk_events.DistinctEvents, risk_events.stream_risk_dedup, [RISKS], False),
        (risk_events.LatestRisk, risk_events.stream_latest_risk, [RISKS], False),
        (windows.HourlyRisk, windows.stream_risk_hourly_windows, [RISKS], False),
        (store.CustomerTable, store.stream_customer_upsert, [CHANGES], False),
        (
            enrichment.RevisedFeed,
            enrichment.stream_risk_feed_revised,
            [RISKS, CHANGES],
            False,
        ),
        (steps.LiveAssessments, steps.stream_assessments, [STEPS], False),
        (steps.StepAttempts, steps.stream_step_attempts, [STEPS], False),
        (alerts.JumpAlerts, alerts.stream_risk_jump_alerts, [RISKS], True),
        (alerts.SilenceAlerts, alerts.stream_silent_customers, [RISKS], True),
    ],
)
def test_output_matches_reference_after_restarts_and_replays(
    spark, odd_dir, tmp_path, job_type, function, tables, in_log_order
):
    inputs = IncrementalInputs(tmp_path, *tables, in_log_order=in_log_order)
    job = run_with_restarts(lambda: job_type(spark, f"{tmp_path}/job"), inputs)
    assert_matches_sql(job.read(), load_reference_sql(function), odd_dir)
    if output_dir := APPEND_ONLY_OUTPUTS.get(job_type):
        raw_output_df = spark.read.option("recursiveFileLookup", "true").parquet(
            f"{tmp_path}/job/{output_dir}"
        )
        assert_same_rows(raw_output_df, job.read())


def test_downstream_consumer_reads_each_distinct_event_once_across_batches(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for n in range(18):
        write_stream_file(
            make_topic_table([risk("a", n), risk("a", n // 2)], 2 * n), tmp_path / RISKS
        )
    risk_topic = FolderTopic(str(tmp_path / RISKS), {"maxFilesPerTrigger": "1"})
    risk_events.DistinctEvents(session, f"{tmp_path}/job").catch_up(risk_topic)
    delete_last_commit(tmp_path / "job" / "checkpoint")
    risk_events.DistinctEvents(session, f"{tmp_path}/job").catch_up(risk_topic)
    reader = session.readStream.schema("score double")
    sink = FolderSink(f"{tmp_path}/copy", "score double")
    start(
        reader.parquet(f"{tmp_path}/job/events"), sink, f"{tmp_path}/follower", CATCH_UP
    ).awaitTermination()
    assert collect_sorted_rows(sink.read(session)) == [(float(n),) for n in range(18)]


@pytest.mark.parametrize(
    "job_type, function, table, fixed_input",
    [
        (
            store.SortedSetReplica,
            store.stream_sorted_set_merge,
            CHANGES,
            Dataset.set_dump,
        ),
        (
            enrichment.StaticEnrichment,
            enrichment.stream_risk_static_profiles,
            RISKS,
            lambda dataset: get_current_profiles(dataset.change_records()),
        ),
        (
            windows.DecadeWindows,
            windows.stream_risk_sliding_by_decade,
            RISKS,
            lambda dataset: birth_years(dataset.change_records()),
        ),
    ],
)
def test_jobs_with_static_input_resume_from_checkpoint(
    spark, odd_dir, tmp_path, job_type, function, table, fixed_input
):
    static_df = fixed_input(Dataset(spark, odd_dir))
    job = run_with_restarts(
        lambda: job_type(spark, f"{tmp_path}/job"),
        IncrementalInputs(tmp_path, table),
        static_df,
    )
    assert_matches_sql(job.read(), load_reference_sql(function), odd_dir)


def test_assessments_handle_in_order_and_late_steps(spark, odd_dir, tmp_path):
    sorted_steps = odd_tables()[STEPS].drop_null().sort_by("ts")
    job = steps.LiveAssessments(spark, f"{tmp_path}/job")
    for batch in (
        sorted_steps[:400],
        pa.concat_tables([sorted_steps[400:900], sorted_steps[907:]]),
        sorted_steps[890:910],
    ):
        write_stream_file(batch, tmp_path / STEPS)
        job.catch_up(open_steps(str(tmp_path / STEPS)))
    assert_matches_sql(
        job.read(), load_reference_sql(steps.stream_assessments), odd_dir
    )


def test_feed_and_graph_resume_from_checkpoint(spark, odd_dir, tmp_path):
    inputs = IncrementalInputs(tmp_path, RISKS, CHANGES)
    feed_topic = FolderTopic(f"{tmp_path}/feed")
    for part in inputs:
        start_feed(
            spark, *inputs.sources, feed_topic, f"{tmp_path}/state", CATCH_UP
        ).awaitTermination()
        graph_df = RiskGraph(spark, f"{tmp_path}/graph").catch_up(feed_topic)
        if part == 1:
            delete_last_commit(tmp_path / "state")
            delete_last_commit(tmp_path / "graph" / "checkpoint")
    assert_same_rows(
        decode_key_value(feed_topic.read(spark)), risk_feed(spark, odd_dir)
    )
    assert_matches_sql(graph_df, load_reference_sql(stream_risk_graph), odd_dir)


def test_feed_buffers_unmatched_scores_and_emits_nothing_on_idle_restart(
    spark, tmp_path
):
    batches = [
        ([risk("a@x", 1.5), risk("A@x", 9.0), risk(None, 3.0)], []),
        ([], [envelope(customer("a@x", "1950-01-01"))]),
        ([risk("a@x", 2.5)], [envelope(customer("a@x", "1951-01-01"))]),
        ([], []),
    ]
    batch_dfs = [
        (records(spark, *risks), records(spark, *changes)) for risks, changes in batches
    ]
    emitted_df = replay_with_restarts(spark, batch_dfs, str(tmp_path))
    assert collect_sorted_rows(emitted_df, "run_no", "score", "birthYear") == [
        (2, "1.5", "1950"),
        (3, "1.5", "1951"),
        (3, "2.5", "1950"),
        (3, "2.5", "1951"),
    ]


def test_jump_alerts_report_events_skipped_due_to_partition_lag(spark, tmp_path):
    def make_event(event_day, score, record_day):
        return START + record_day * DAY, risk("a", score, START + event_day * DAY)

    job = alerts.JumpAlerts(spark, f"{tmp_path}/job")
    on_time = [make_event(0, 0, 0), make_event(2, 1, 2)]
    lagging = [make_event(1, 20, 1), make_event(0, 0, 3), make_event(4, 30, 4)]
    for first_offset, events in ((0, on_time), (10, lagging)):
        write_stream_file(make_topic_table(events, first_offset), tmp_path / RISKS)
        job.catch_up(FolderTopic(str(tmp_path / RISKS)))
    assert collect_sorted_rows(job.overtaken_events(), "score") == [(20.0,)]
    assert collect_sorted_rows(job.read(), "previous_score", "score") == [(1.0, 30.0)]


def test_archive_is_lossless_and_replayable(spark, odd_dir, tmp_path):
    source_archive = run_with_restarts(
        lambda: TopicArchive(spark, f"{tmp_path}/first"),
        IncrementalInputs(tmp_path, RISKS),
    )
    target_archive = TopicArchive(spark, f"{tmp_path}/second")
    target_archive.catch_up(source_archive.as_topic())
    assert_same_rows(
        target_archive.as_topic().read(spark), Dataset(spark, odd_dir).risk_records()
    )
    single_day_df = target_archive.as_topic().read_covering(
        spark, START.date(), START.date()
    )
    assert {row.record_time.date() for row in single_day_df.collect()} == {START.date()}


def test_each_risk_record_is_ingested_or_quarantined_exactly_once(spark, tmp_path):
    job = run_with_restarts(
        lambda: risk_events.RiskIngest(spark, f"{tmp_path}/job"),
        IncrementalInputs(tmp_path, RISKS),
    )
    expected_records = {
        (row["partition_no"], row["record_offset"]): row["record_value"]
        for row in odd_tables()[RISKS].to_pylist()
    }
    for row in job.quarantine().collect():
        assert row.record_value == expected_records.pop(
            (row.partition_no, row.record_offset)
        )
    assert_same_rows(
        job.table().dropna().select("partition_no", "record_offset"), expected_records
    )


def test_set_sizes_are_within_tolerance_and_add_counts_are_exact(spark, tmp_path):
    members = (f"m{n}" for n in itertools.chain(range(30_000), range(10_000)))
    large_set_envelopes = [
        envelope(*chunk, key="Big") for chunk in itertools.batched(members, 500)
    ]
    write_stream_file(
        make_topic_table(
            [*large_set_envelopes, envelope("", key="Blank")], first_offset=2**20
        ),
        tmp_path / CHANGES,
    )
    inputs = IncrementalInputs(tmp_path, CHANGES)
    sizes_df = run_with_restarts(
        lambda: store.SetSizes(spark, f"{tmp_path}/job"), inputs
    ).read()
    exact_df = extract_set_adds(inputs.sources[0].read(spark)).groupBy("set_key")
    exact_df = exact_df.agg(
        F.count("*"), F.max("record_time"), F.count_distinct("member")
    )
    for estimated, expected in zip(
        collect_sorted_rows(sizes_df), collect_sorted_rows(exact_df), strict=True
    ):
        assert estimated == (*expected[:3], pytest.approx(expected[3], rel=0.05))


def test_late_records_go_to_the_side_output(spark, tmp_path):
    events = [(START + DAY, risk("in time")), (START + 2 * DAY, risk("late"))]
    write_stream_file(make_topic_table(events), tmp_path / RISKS)
    job = windows.HourlyRisk(spark, f"{tmp_path}/job")
    hourly_df = job.catch_up(FolderTopic(str(tmp_path / RISKS)))
    assert collect_sorted_rows(hourly_df, "events", "late_records") == [(1, 1)]
    assert collect_sorted_rows(job.late_records(), "customer") == [("late",)]


def test_any_record_triggers_pending_silence_alert(spark, tmp_path):
    alert_topic = FolderTopic(f"{tmp_path}/alerts")
    job = alerts.SilenceAlerts(spark, f"{tmp_path}/job", topic=alert_topic)
    alert_counts = []
    for offset, (days, payload) in enumerate(
        [(0, risk("a")), (14, None), (15, None), (40, None)]
    ):
        write_stream_file(
            make_topic_table([(START + days * DAY, payload)], offset), tmp_path / RISKS
        )
        alert_counts.append(job.catch_up(FolderTopic(str(tmp_path / RISKS))).count())
    assert alert_counts == [0, 0, 1, 1]
    assert collect_sorted_rows(decode_key_value(alert_topic.read(spark)), "key") == [
        ("a",)
    ]


def test_monitor_runs_until_stopped_and_replays_on_restart(spark, tmp_path, capsys):
    write_stream_file(make_topic_table([risk("first@x", 1.5)]), tmp_path)
    scores_df = monitors.select_scores(FolderTopic(str(tmp_path)).read_stream(spark))
    assert spark.table("CustomerRisk").isStreaming
    query = monitors.print_stream(scores_df)
    query.processAllAvailable()
    records(spark, risk("second@x", 2.5)).write.mode("append").parquet(str(tmp_path))
    query.processAllAvailable()
    query.stop()
    output = capsys.readouterr().out
    assert output.index("Batch: 0") < output.index("first@x") < output.index("Batch: 1")
    assert output.count("first@x") == output.count("second@x") == 1

    monitors.print_stream(scores_df, CATCH_UP).awaitTermination()
    assert "Batch: 0 (2 rows)" in capsys.readouterr().out
