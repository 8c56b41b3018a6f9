"""Command-line interface. Run with ``python -m stridewatch COMMAND`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql.streaming import StreamingQuery

from stridewatch import catalog
from stridewatch.commands import COMMANDS, TABLES, Command
from stridewatch.session import build_session
from stridewatch.sources.sinks import ConsoleSink, Publisher
from stridewatch.sources.topics import open_steps, open_topic
from stridewatch.streaming.running import LIVE, Trigger

PROGRESS_INTERVAL_S = 10

_log = logging.getLogger("stridewatch")


def _open_sink(address: str) -> Publisher:
    return ConsoleSink() if address == "console" else open_topic(address)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_ADDRESS_HELP = "kafka://host:port/name or a folder"
_OPTIONS = {
    "risks": {"type": open_topic, "help": f"the risk topic: {_ADDRESS_HELP}"},
    "changes": {
        "type": open_topic,
        "help": f"the store's change topic: {_ADDRESS_HELP}",
    },
    "topic": {"type": open_topic, "help": _ADDRESS_HELP},
    "steps": {"type": open_steps, "help": "a Parquet folder of step events"},
    "dump": {"help": "a Parquet table of set_key, member and score"},
    "writes": {"help": "a Parquet table of write_id, set_key and entries"},
    "sink": {"type": _open_sink, "help": f"console, {_ADDRESS_HELP}"},
    "checkpoint": {"help": "a shared folder for the job's position and state"},
    "folder": {"help": "a shared folder for the job's tables and its checkpoint"},
    "disorder": {
        "type": _hours,
        "metavar": "HOURS",
        "help": "how far a record may trail the newest before it goes to FOLDER/late; 1 by default",
    },
    "model": {"help": "the folder of a score model"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "customers last seen before this UTC time are erased",
    },
    "key": {"help": "the name of a sorted set"},
    "start": {
        "type": int,
        "help": "the first rank, from 0; a negative one counts from the end",
    },
    "stop": {"type": int, "help": "the last rank; -1 by default"},
    "first_date": {"type": date.fromisoformat, "help": "the first date to replace"},
    "last_date": {"type": date.fromisoformat, "help": "the last date to replace"},
    "text": {"help": "SQL over RedisSortedSet, CustomerRecords and CustomerRisk"},
    "name": {
        "choices": catalog.get_all_queries(),
        "metavar": "QUERY",
        "help": "see the list command",
    },
    "table": {"choices": TABLES, "help": "the command that keeps the table"},
    "data": {"help": "a folder with the input tables"},
    "output": {
        "help": "a new folder for the result as Parquet; otherwise its first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Streaming commands block until the query catches up, is stopped or fails."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list":
        for query_name, function in catalog.get_all_queries().items():
            print(f"{query_name}: {function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    if "interval" in options:
        options["trigger"] = Trigger(
            options.pop("until_caught_up"), options.pop("interval")
        )
    streaming_query = COMMANDS[name](build_session(f"stridewatch {name}"), **options)
    if streaming_query is not None:
        _monitor_stream(streaming_query)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridewatch")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        summary = function.__doc__
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), function
        )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _monitor_stream(streaming_query: StreamingQuery) -> None:
    """Log micro-batch progress until the query ends. Failures propagate so the process exits with an error."""
    last_logged_id, terminated = -1, False
    try:
        while not terminated:
            terminated = streaming_query.awaitTermination(PROGRESS_INTERVAL_S)
            for batch in streaming_query.recentProgress:
                if batch.batchId > last_logged_id and "addBatch" in batch.durationMs:
                    seconds = batch.durationMs["triggerExecution"] / 1000
                    _log.info(
                        "Batch %d read %d rows in %.1f s",
                        batch.batchId,
                        batch.numInputRows,
                        seconds,
                    )
                    last_logged_id = batch.batchId
    finally:
        streaming_query.stop()


def _add_options(parser: argparse.ArgumentParser, function: Command) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.name == "trigger":
            parser.add_argument(
                "--until-caught-up",
                action="store_true",
                help="stop after what is there now",
            )
            parser.add_argument(
                "--interval",
                default=LIVE.interval,
                help="time between batches, such as '1 minute'",
            )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            settings = {
                "required": parameter.default is parameter.empty,
                "default": argparse.SUPPRESS,
            }
            parser.add_argument(flag, **settings, **_OPTIONS[parameter.name])
