"""Tests for the CLI, run against the test Spark session."""

import inspect

import pyarrow.parquet as pq
import pytest

from stridewatch import cli
from stridewatch.commands import COMMANDS, TABLES
from stridewatch.plans.decoding import decode_key_value
from stridewatch.plans.feed import risk_feed
from stridewatch.sources.topics import FolderTopic
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import HOT_KEY_EMAIL, make_df

COMMANDS_TESTED_ELSEWHERE = {
    "feed",
    "audit-feed",
    "graph",
    "show",
    "superseded",
    "train-scores",
    "publish-estimates",
}


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a command with its required options filled in and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    option_values = {
        "risks": f"{odd_dir}/risk_topic.parquet?maxFilesPerTrigger=1",
        "changes": f"{odd_dir}/change_topic.parquet",
        "steps": f"{odd_dir}/step_events.parquet",
        "dump": f"{odd_dir}/set_dump.parquet",
        "writes": f"{odd_dir}/set_writes.parquet",
        "text": "SELECT customer FROM CustomerRisk",
        "name": "risk_scores",
        "data": odd_dir,
        "table": "graph",
        "key": "Device",
        "cutoff": "2024-04-01",
    }

    def run_command(name: str, *extra_args: str) -> str:
        args = [name]
        _, *parameters = inspect.signature(COMMANDS[name]).parameters.values()
        for option in (
            param.name for param in parameters if param.default is param.empty
        ):
            value = option_values.get(option, f"{tmp_path}/{option}")
            args += (
                ["--until-caught-up"] if option == "trigger" else [f"--{option}", value]
            )
        cli.main([*args, *extra_args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", sorted(COMMANDS.keys() - COMMANDS_TESTED_ELSEWHERE))
def test_every_command_prints_or_writes_rows(spark, run, name, odd_dir, tmp_path):
    options = {
        "archive": ["--topic", f"{odd_dir}/risk_topic.parquet"],
        "bounded-feed": ["--disorder", "48"],
        "feed-lag": [
            "--topic",
            f"{odd_dir}/feed_topic.parquet",
            "--output",
            f"{tmp_path}/output",
        ],
        "list-set": ["--start", "-3", "--output", f"{tmp_path}/output"],
    }
    stdout = run(name, *options.get(name, []))
    if name in TABLES:
        run("show", "--table", name, "--output", f"{tmp_path}/shown")
        assert not spark.read.parquet(f"{tmp_path}/shown").isEmpty()
    else:
        assert HOT_KEY_EMAIL in stdout or any(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*")
        )


def test_feed_writes_to_file_sink_consumed_by_graph(spark, run, odd_dir, tmp_path):
    run("feed")
    published = decode_key_value(FolderTopic(f"{tmp_path}/sink").read(spark))
    assert_same_rows(published, risk_feed(spark, odd_dir))
    run("graph", "--topic", f"{tmp_path}/sink")
    assert "1950" in run("show")


def test_audit_detects_missing_and_duplicate_messages(spark, run, odd_dir, tmp_path):
    messages = collect_sorted_rows(risk_feed(spark, odd_dir))
    missing, duplicate = messages[0], messages[-1]
    delivered = make_df(spark, [*messages[1:], duplicate], "key string, value string")
    FolderTopic(f"{tmp_path}/topic").publish(delivered)
    run("audit-feed", "--output", f"{tmp_path}/faults")
    discrepancies = spark.read.parquet(f"{tmp_path}/faults")
    value_expr = "to_json(struct(customer, score, email, birthYear))"
    expected = [(*missing, -1, "missing"), (*duplicate, 1, "repeated")]
    assert_same_rows(
        discrepancies.selectExpr(
            "customer", value_expr, "published - expected", "status"
        ),
        expected,
    )


def test_publishes_estimates_from_trained_model(spark, run, tmp_path):
    run("train-scores")
    run("publish-estimates")
    assert (HOT_KEY_EMAIL,) in collect_sorted_rows(
        decode_key_value(FolderTopic(f"{tmp_path}/topic").read(spark)), "key"
    )


def test_feed_writes_to_console_sink(run):
    assert '{"customer":' in run("feed", "--sink", "console")


def test_lists_directories_superseded_by_rerun(run, tmp_path):
    for _ in range(2):
        run("daily-activity")
    for directory in (tmp_path, tmp_path / "folder"):
        assert run("superseded", "--folder", str(directory)).split() == [
            f"{tmp_path}/folder/batches-0-0-0"
        ]


def test_lists_queries_with_descriptions(capsys):
    cli.main(["list"])
    assert "sorted_set_snapshot: The current contents" in capsys.readouterr().out
