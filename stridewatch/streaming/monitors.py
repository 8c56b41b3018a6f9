"""Jobs that print a topic to the console. Each run uses a new checkpoint and replays the whole topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridewatch.catalog import query
from stridewatch.plans.decoding import decode_key_value
from stridewatch.plans.views import (
    CUSTOMERS_VIEW,
    RISKS_VIEW,
    register_change_views,
    register_risk_view,
)
from stridewatch.records.customers import birth_year_text, is_complete
from stridewatch.schemas import LOG_ORDER
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.sinks import ConsoleSink
from stridewatch.sources.tables import MergeOnReadTable
from stridewatch.streaming.running import CATCH_UP, LIVE, Trigger, start


def select_birth_years(change_records: DataFrame) -> DataFrame:
    """Register the SQL change views and select the email and birth year of each complete customer record."""
    register_change_views(change_records)
    customers = change_records.sparkSession.table(CUSTOMERS_VIEW)
    return customers.where(is_complete()).select("email", birth_year_text())


def select_scores(risk_records: DataFrame) -> DataFrame:
    """Register the SQL risk view and select the customer and score of each risk record."""
    register_risk_view(risk_records)
    return risk_records.sparkSession.table(RISKS_VIEW).drop("riskDate")


def print_stream(
    stream: DataFrame, trigger: Trigger = LIVE, console: ConsoleSink = ConsoleSink()
) -> StreamingQuery:
    """Print each batch of a stream, starting from its earliest record."""
    return start(stream, console, create_scratch_folder(stream.sparkSession), trigger)


def _print_backlog(stream: DataFrame) -> DataFrame:
    """Print the stream's currently available data and return all of its rows."""
    spark = stream.sparkSession
    output_table = MergeOnReadTable(spark, create_scratch_folder(spark), stream.schema)
    print_stream(stream, CATCH_UP, ConsoleSink(keep_in=output_table)).awaitTermination()
    return output_table.read()


@query
def stream_customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and print the email and birth year of each complete customer record."""
    change_records = Dataset(spark, data_dir).change_topic.read_stream(spark)
    return _print_backlog(select_birth_years(change_records))


@query
def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the risk topic and print each event's customer and score."""
    return _print_backlog(
        select_scores(Dataset(spark, data_dir).risk_topic.read_stream(spark))
    )


@query
def source_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and print its raw records as text."""
    change_records = Dataset(spark, data_dir).change_topic.read_stream(spark)
    return _print_backlog(decode_key_value(change_records, *LOG_ORDER))


@query
def source_risk_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the risk topic and print its raw records as text."""
    risk_records = Dataset(spark, data_dir).risk_topic.read_stream(spark)
    return _print_backlog(decode_key_value(risk_records, *LOG_ORDER))
