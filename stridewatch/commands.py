"""CLI commands. Each parameter after the Spark session is exposed as a command-line option."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridewatch import catalog, schemas
from stridewatch.plans import (
    delivery,
    erasure,
    ingest,
    scoring,
    sorted_sets,
    topic_health,
    views,
)
from stridewatch.plans.engagement import Overview
from stridewatch.plans.feed import StoredFeed
from stridewatch.plans.profile_history import ProfileHistory
from stridewatch.plans.sketches import DailyActivity
from stridewatch.records.changes import extract_set_adds
from stridewatch.records.customers import birth_years, get_current_profiles
from stridewatch.records.risks import readings, get_valid_events
from stridewatch.records.steps import build_timed_assessments
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage
from stridewatch.sources.sinks import Publisher
from stridewatch.sources.tables import find_superseded_folders
from stridewatch.sources.topics import ParquetSource, Topic
from stridewatch.streaming import monitors
from stridewatch.streaming.alerts import JumpAlerts, SilenceAlerts
from stridewatch.streaming.archive import TopicArchive
from stridewatch.streaming.bounded_feed import BoundedFeed, Reach
from stridewatch.streaming.enrichment import RevisedFeed, StaticEnrichment
from stridewatch.streaming.feed import start_feed
from stridewatch.streaming.graph import RiskGraph
from stridewatch.streaming.risk_events import DistinctEvents, LatestRisk, RiskIngest
from stridewatch.streaming.running import Trigger
from stridewatch.streaming.steps import LiveAssessments, StepAttempts
from stridewatch.streaming.store import CustomerTable, SetSizes, SortedSetReplica
from stridewatch.streaming.windows import DecadeWindows, HourlyRisk

Command = Callable[..., StreamingQuery | None]

COMMANDS: dict[str, Command] = {}

# Maps each command that maintains a table to the class that reads that table.
TABLES = {
    "assessments": LiveAssessments,
    "attempts": StepAttempts,
    "backfill": StoredFeed,
    "bounded-feed": BoundedFeed,
    "customers": CustomerTable,
    "daily-activity": DailyActivity,
    "decade-risk": DecadeWindows,
    "distinct-risks": DistinctEvents,
    "graph": RiskGraph,
    "hourly-risk": HourlyRisk,
    "jump-alerts": JumpAlerts,
    "latest-risk": LatestRisk,
    "load-history": ProfileHistory,
    "overview": Overview,
    "revised-feed": RevisedFeed,
    "set-replica": SortedSetReplica,
    "set-sizes": SetSizes,
    "silence-alerts": SilenceAlerts,
}


def command(function: Command) -> Command:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def feed(
    spark: SparkSession,
    risks: Topic,
    changes: Topic,
    sink: Publisher,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Join risk scores to customer records and publish them as keyed JSON."""
    return start_feed(spark, risks, changes, sink, checkpoint, trigger)


@command
def watch_customers(
    spark: SparkSession, changes: Topic, trigger: Trigger
) -> StreamingQuery:
    """Print the email and birth year from each customer write."""
    return monitors.print_stream(
        monitors.select_birth_years(changes.read_stream(spark)), trigger
    )


@command
def watch_scores(spark: SparkSession, risks: Topic, trigger: Trigger) -> StreamingQuery:
    """Print each risk event's customer and score."""
    return monitors.print_stream(
        monitors.select_scores(risks.read_stream(spark)), trigger
    )


@command
def watch_sql(
    spark: SparkSession, text: str, risks: Topic, changes: Topic, trigger: Trigger
) -> StreamingQuery:
    """Run SQL over the streaming views and print the appended rows."""
    result_df = views.run_sql(
        text, risks.read_stream(spark), changes.read_stream(spark)
    )
    return monitors.print_stream(result_df, trigger)


@command
def bounded_feed(
    spark: SparkSession,
    risks: Topic,
    changes: Topic,
    folder: str,
    trigger: Trigger,
    disorder: timedelta = Reach.disorder,
) -> StreamingQuery:
    """Join each score to customer records written from 90 days before it to one day after."""
    return BoundedFeed(spark, folder, Reach(disorder=disorder)).start(
        risks, changes, trigger=trigger
    )


@command
def finish_bounded_feed(
    spark: SparkSession,
    risks: Topic,
    changes: Topic,
    folder: str,
    disorder: timedelta = Reach.disorder,
) -> None:
    """Permanently close a bounded feed and flush its pending scores."""
    BoundedFeed(spark, folder, Reach(disorder=disorder)).finish(risks, changes)


@command
def revised_feed(
    spark: SparkSession, risks: Topic, changes: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain a joined table with one row per score, upserting corrections."""
    return RevisedFeed(spark, folder).start(risks, changes, trigger=trigger)


@command
def static_feed(
    spark: SparkSession, risks: Topic, changes: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Enrich scores with a snapshot of customer profiles taken at startup."""
    profiles = get_current_profiles(changes.read(spark))
    return StaticEnrichment(spark, folder).start(risks, profiles, trigger=trigger)


@command
def graph(
    spark: SparkSession, topic: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain the risk graph's counts from the published feed."""
    return RiskGraph(spark, folder).start(topic, trigger=trigger)


@command
def archive(
    spark: SparkSession, topic: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Archive a raw topic to FOLDER/rows, which can be read back as a topic."""
    return TopicArchive(spark, folder).start(topic, trigger=trigger)


@command
def ingest_risks(
    spark: SparkSession, risks: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Ingest risk events into a typed table and quarantine invalid ones."""
    return RiskIngest(spark, folder).start(risks, trigger=trigger)


@command
def distinct_risks(
    spark: SparkSession, risks: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Deduplicate valid risk events and append them to a table."""
    return DistinctEvents(spark, folder).start(risks, trigger=trigger)


@command
def latest_risk(
    spark: SparkSession, risks: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain each customer's two latest scores."""
    return LatestRisk(spark, folder).start(risks, trigger=trigger)


@command
def hourly_risk(
    spark: SparkSession, risks: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain hourly score statistics and store late events separately."""
    return HourlyRisk(spark, folder).start(risks, trigger=trigger)


@command
def decade_risk(
    spark: SparkSession, risks: Topic, changes: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain score statistics over seven-day windows by birth decade."""
    return DecadeWindows(spark, folder).start(
        risks, birth_years(changes.read(spark)), trigger=trigger
    )


@command
def jump_alerts(
    spark: SparkSession,
    risks: Topic,
    folder: str,
    trigger: Trigger,
    topic: Topic | None = None,
) -> StreamingQuery:
    """Alert when a score changes by ten or more."""
    return JumpAlerts(spark, folder, topic=topic).start(risks, trigger=trigger)


@command
def silence_alerts(
    spark: SparkSession,
    risks: Topic,
    folder: str,
    trigger: Trigger,
    topic: Topic | None = None,
) -> StreamingQuery:
    """Alert when a customer has had no score for 14 days."""
    return SilenceAlerts(spark, folder, topic=topic).start(risks, trigger=trigger)


@command
def customers(
    spark: SparkSession, changes: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain one current record per customer."""
    return CustomerTable(spark, folder).start(changes, trigger=trigger)


@command
def set_replica(
    spark: SparkSession, changes: Topic, dump: str, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain a replica of the sorted sets, bootstrapped from a dump."""
    members = ParquetSource(dump, schemas.SET_MEMBER).read(spark)
    return SortedSetReplica(spark, folder).start(changes, members, trigger=trigger)


@command
def set_sizes(
    spark: SparkSession, changes: Topic, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Track the approximate cardinality of each sorted set."""
    return SetSizes(spark, folder).start(changes, trigger=trigger)


@command
def assessments(
    spark: SparkSession, steps: ParquetSource, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain each customer's assessments, including the one in progress."""
    return LiveAssessments(spark, folder).start(steps, trigger=trigger)


@command
def attempts(
    spark: SparkSession, steps: ParquetSource, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Sessionize step events into attempts separated by inactivity gaps."""
    return StepAttempts(spark, folder).start(steps, trigger=trigger)


@command
def backfill(
    spark: SparkSession,
    risks: Topic,
    changes: Topic,
    folder: str,
    first_date: date = date.min,
    last_date: date = date.max,
) -> None:
    """Backfill the joined feed in batch for a date range, or for all dates by default."""
    StoredFeed(spark, folder).backfill(risks, changes, first_date, last_date)


@command
def audit_feed(
    spark: SparkSession,
    topic: Topic,
    risks: Topic,
    changes: Topic,
    output: str | None = None,
) -> None:
    """List missing and extra messages in a published feed."""
    _show_or_save(
        delivery.find_delivery_mismatches(
            topic.read(spark), risks.read(spark), changes.read(spark)
        ),
        output,
    )


@command
def feed_lag(
    spark: SparkSession,
    topic: Topic,
    risks: Topic,
    changes: Topic,
    output: str | None = None,
) -> None:
    """Report the hourly lag between a published feed and its sources."""
    _show_or_save(
        delivery.compute_hourly_lag(
            topic.read(spark), risks.read(spark), changes.read(spark)
        ),
        output,
    )


@command
def erase_lapsed(
    spark: SparkSession,
    data: str,
    folder: str,
    cutoff: datetime,
    output: str | None = None,
) -> None:
    """Copy the tables to a new folder, excluding customers last seen before the cutoff."""
    _show_or_save(
        erasure.erase_lapsed(spark, Dataset(spark, data), folder, cutoff), output
    )


@command
def list_set(
    spark: SparkSession,
    changes: Topic,
    dump: str,
    key: str,
    start: int = 0,
    stop: int = -1,
    output: str | None = None,
) -> None:
    """List a sorted set's members by rank, merging a dump with the change feed."""
    dump_df = ParquetSource(dump, schemas.SET_MEMBER).read(spark)
    members = sorted_sets.build_replica(
        dump_df, extract_set_adds(changes.read(spark))
    ).where(F.col("set_key") == key)
    request = (
        spark.range(1)
        .select("id", *map(F.lit, (key, start, stop)))
        .toDF(*schemas.RANGE_REQUEST.names)
    )
    result_df = sorted_sets.query_rank_ranges(members, request, "written_at")
    _show_or_save(
        result_df.drop("request_id", "set_key").orderBy("member_rank"), output
    )


@command
def load_envelopes(spark: SparkSession, changes: Topic, folder: str) -> None:
    """Load parsed envelopes and quarantine malformed records."""
    ingest.load_envelopes(changes.read(spark), folder)


@command
def load_customers(spark: SparkSession, changes: Topic, folder: str) -> None:
    """Load all customer writes with field-level validation."""
    ingest.load_customers(changes.read(spark), folder)


@command
def load_rejects(spark: SparkSession, changes: Topic, folder: str) -> None:
    """Log change records that do not yield a customer record."""
    ingest.load_rejects(changes.read(spark), folder)


@command
def load_history(spark: SparkSession, changes: Topic, folder: str) -> None:
    """Merge new writes into the customer profile history."""
    ProfileHistory(spark, folder).load(changes.read(spark))


@command
def daily_activity(spark: SparkSession, risks: Topic, folder: str) -> None:
    """Store a cardinality sketch of the customers scored each day."""
    DailyActivity(spark, folder).store(get_valid_events(risks.read(spark)))


@command
def overview(
    spark: SparkSession, steps: ParquetSource, risks: Topic, changes: Topic, folder: str
) -> None:
    """Overwrite the overview table, which has one row per customer."""
    Overview(spark, folder).publish(
        steps.read(spark), risks.read(spark), changes.read(spark)
    )


@command
def compact(spark: SparkSession, changes: Topic, folder: str) -> None:
    """Write a compacted copy of the change topic to a new folder."""
    topic_health.compact(changes.read(spark), folder)


@command
def publish_writes(spark: SparkSession, writes: str, topic: Topic) -> None:
    """Publish sorted-set writes as change envelopes."""
    sorted_sets.publish_writes(
        ParquetSource(writes, schemas.SET_WRITE).read(spark), topic
    )


@command
def train_scores(
    spark: SparkSession, steps: ParquetSource, risks: Topic, model: str
) -> None:
    """Train a model to predict published scores from assessment durations and save it to a new folder."""
    examples = scoring.build_score_examples(
        build_timed_assessments(steps.read(spark)), readings(risks.read(spark))
    )
    scoring.train_score_model(stage(examples), model)


@command
def publish_estimates(
    spark: SparkSession, steps: ParquetSource, model: str, topic: Topic
) -> None:
    """Score each eligible assessment with a saved model and publish the result as a risk event."""
    scoring.publish_scores(
        scoring.estimate_scores(build_timed_assessments(steps.read(spark)), model),
        topic,
    )


@command
def sql(
    spark: SparkSession,
    text: str,
    risks: Topic,
    changes: Topic,
    output: str | None = None,
) -> None:
    """Run a batch SQL query over the named views."""
    _show_or_save(views.run_sql(text, risks.read(spark), changes.read(spark)), output)


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data folder."""
    _show_or_save(catalog.get_all_queries()[name](spark, data), output)


@command
def show(
    spark: SparkSession, table: str, folder: str, output: str | None = None
) -> None:
    """Read a command's output table from its folder."""
    _show_or_save(TABLES[table](spark, folder).read(), output)


@command
def superseded(spark: SparkSession, folder: str) -> None:
    """Print the subfolders of a job's tables that are no longer read and may be deleted."""
    for path in find_superseded_folders(spark, folder):
        print(path)


def _show_or_save(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
