"""One query per decoding stage, for tracing a record from its raw bytes to the feed.

Rows include ``partition_no`` and ``record_offset`` except in the final stages, which are the feed's inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import to_keyed_json
from stridewatch.functions.text import decode_base64, decode_utf8
from stridewatch.records.changes import parse_envelopes, first_element
from stridewatch.records.customers import (
    birth_year_text,
    profile_writes,
    with_customer_fields,
)
from stridewatch.records.risks import risk_events
from stridewatch.schemas import RECORD_ID
from stridewatch.sources.dataset import Dataset


def decode_key_value(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, followed by each topic record's ``key`` and ``value`` decoded as UTF-8."""
    key, value = (decode_utf8(F.col(name)) for name in schemas.RAW_BYTES)
    return records.select(*passthrough_cols, key.alias("key"), value.alias("value"))


@query
def records_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of each change record as UTF-8."""
    return decode_key_value(Dataset(spark, data_dir).change_records(), *RECORD_ID)


@query
def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undecoded envelope fields of each change record, with the entries serialized as JSON."""
    parsed = parse_envelopes(Dataset(spark, data_dir).change_records())
    serialized = parsed.withColumn("zSetEntries", F.to_json("zSetEntries"))
    return serialized.select(*RECORD_ID, *schemas.ENVELOPE.names)


@query
def first_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the base64-encoded key and first member of each change record."""
    parsed = parse_envelopes(
        Dataset(spark, data_dir).change_records(), "key", "zSetEntries"
    )
    return parsed.select(*RECORD_ID, "key", first_element().alias("element"))


@query
def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first member of each change record from base64."""
    member = decode_base64(F.col("element")).alias("member")
    return first_entry(spark, data_dir).select(*RECORD_ID, member)


@query
def parse_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer fields, if any, from the first member of each change record."""
    parsed = with_customer_fields(decode_payload(spark, data_dir), F.col("member"))
    return parsed.select(*RECORD_ID, *schemas.CUSTOMER.names)


@query
def complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and birthday from change records that have both."""
    writes = profile_writes(Dataset(spark, data_dir).change_records())
    return writes.select(*RECORD_ID, "email", "birthDay")


@query
def customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer side of the feed join: the email and birth year of each profile write."""
    writes = profile_writes(Dataset(spark, data_dir).change_records())
    return writes.select("email", birth_year_text())


@query
def parse_risk_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three fields of each risk record as strings."""
    events = risk_events(Dataset(spark, data_dir).risk_records())
    return events.select(*RECORD_ID, *schemas.RISK_EVENT.names)


@query
def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score side of the feed join: the customer and score of each risk record."""
    return parse_risk_event(spark, data_dir).select("customer", "score")


@query
def keyed_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the customer side of the feed as messages keyed by email, for a compacted lookup topic."""
    return to_keyed_json(customer_birth_years(spark, data_dir), "email")
