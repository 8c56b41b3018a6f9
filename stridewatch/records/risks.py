"""Parse, validate and deduplicate risk events, the scores the application publishes after a test.

An event is *valid* if it has a customer, a numeric score and a well-formed timestamp. Events may be
resent or rescored; a *reading* is the latest valid event per customer and event time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.functions.payloads import evaluate_once, parse_json_fields
from stridewatch.functions.text import as_number
from stridewatch.functions.times import parse_instant
from stridewatch.operators.joins import lookup_join
from stridewatch.operators.latest import get_latest_per_key
from stridewatch.records.changes import payload
from stridewatch.records.customers import birth_years

READING_COLUMNS = ("customer", "risk_time", "score")
READING_DDL = "customer string, risk_time timestamp_ntz, score double"


def risk_events(risk_records: DataFrame) -> DataFrame:
    """Add ``customer``, ``score`` and ``riskDate`` as strings. Malformed records yield nulls."""
    return risk_records.select("*", parse_json_fields(payload(), schemas.RISK_EVENT))


def parse_risk_events(risk_records: DataFrame) -> DataFrame:
    """Add ``customer``, a numeric ``score`` and ``risk_time``, each null if missing or unparseable."""
    typed_cols = evaluate_once(
        score=as_number(F.col("score")), risk_time=parse_instant(F.col("riskDate"))
    )
    return risk_events(risk_records).select(
        *risk_records.columns, "customer", typed_cols
    )


def rejection_reason() -> Column:
    """Return the first validation failure for a parsed event, or null if it is valid."""
    return (
        F.when(F.col("customer").isNull() | (F.col("customer") == ""), "no_customer")
        .when(F.col("score").isNull(), "bad_score")
        .when(F.col("risk_time").isNull(), "bad_date")
    )


def get_valid_events(risk_records: DataFrame) -> DataFrame:
    """Return valid events, including duplicates, with their log position."""
    return (
        parse_risk_events(risk_records)
        .where(rejection_reason().isNull())
        .select(*schemas.LOG_ORDER, *READING_COLUMNS)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the latest valid event per customer and event time, with its log position."""
    return get_latest_per_key(events, ["risk_time", "customer"], schemas.LOG_ORDER)


def readings(risk_records: DataFrame) -> DataFrame:
    """Return the latest valid ``score`` per ``customer`` and ``risk_time``."""
    return deduplicate_events(get_valid_events(risk_records)).select(*READING_COLUMNS)


def readings_with_birth_year(
    risk_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Enrich readings with ``birth_year``, dropping customers whose birth year is unknown."""
    return lookup_join(readings(risk_records), birth_years(change_records), "customer")
