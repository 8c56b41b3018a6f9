"""Idempotent ingestion of the change feed. A rerun appends only records missing from the target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.payloads import is_json_object
from stridewatch.functions.text import decode_base64, is_email, is_phone_number
from stridewatch.records.changes import (
    parse_envelopes,
    first_member,
    payload,
    store_key,
)
from stridewatch.records.customers import (
    CUSTOMER_SET,
    birth_date,
    is_complete,
    profile_writes,
    with_customer_fields,
)
from stridewatch.schemas import LOG_ORDER, RAW_BYTES, RECORD_ID
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.tables import append_new_rows

_WRITE_OPTIONS = ("expiredType", "expiredValue", "existType", "ch", "incr")


def load_envelopes(change_records: DataFrame, folder: str) -> DataFrame:
    """Load parsed envelopes and quarantine malformed records in a single pass, and return both.

    Envelopes are written to ``folder/shelf=table``, and malformed records with their raw bytes to
    ``folder/shelf=quarantine``.
    """
    is_readable = F.col("readable")
    envelopes_df = (
        parse_envelopes(change_records)
        .withColumn("readable", is_json_object(payload(), "key"))
        .select(
            *LOG_ORDER,
            is_readable,
            store_key().alias("store_key"),
            decode_base64(F.col("value")).alias("plain_value"),
            *_WRITE_OPTIONS,
            "zSetEntries",
            F.array_size("zSetEntries").alias("entry_count"),
            *(F.when(~is_readable, F.col(name)).alias(name) for name in RAW_BYTES),
            F.when(is_readable, "table").otherwise("quarantine").alias("shelf"),
        )
    )
    return _append_new_rows(envelopes_df, change_records, folder, "shelf")


def load_customers(change_records: DataFrame, folder: str) -> DataFrame:
    """Load every profile write with per-field validation results. No rows are dropped or corrected."""
    checks = {
        "name_ok": F.trim("customerName") != "",
        "email_ok": is_email(F.col("email")),
        "phone_ok": is_phone_number(F.col("phone")),
    }
    validated_df = profile_writes(change_records).select(
        "*",
        *(
            F.coalesce(check, F.lit(False)).alias(name)
            for name, check in checks.items()
        ),
        birth_date(),
    )
    return _append_new_rows(validated_df, change_records, folder)


def load_rejects(change_records: DataFrame, folder: str) -> DataFrame:
    """Log a rejection reason for each record that is not a profile write, and return the log.

    Most rejects are simply writes to other keys. Those under the customer key represent data loss and are
    quarantined with their raw bytes in ``folder/shelf=quarantine``.
    """
    is_customer_key = F.col("customer_key")
    member = F.col("member")
    reason = (
        F.when(~is_json_object(payload(), "key"), "unreadable")
        .when(F.zeroifnull(F.array_size("zSetEntries")) == 0, "no_entries")
        .when(member.isNull(), "bad_element")
        .when(~member.contains("{") | ~is_json_object(member, "email"), "not_object")
        .when(F.col("email").isNull(), "no_email")
        .otherwise("no_birthday")
    )
    rejects_df = (
        with_customer_fields(
            parse_envelopes(change_records, "key", "zSetEntries"), first_member()
        )
        .where(~is_complete())
        .withColumn("customer_key", store_key().eqNullSafe(CUSTOMER_SET))
        .select(
            *LOG_ORDER,
            reason.alias("reason"),
            is_customer_key,
            *(F.when(is_customer_key, F.col(name)).alias(name) for name in RAW_BYTES),
            F.when(is_customer_key, "quarantine")
            .otherwise("other_keys")
            .alias("shelf"),
        )
    )
    return _append_new_rows(rejects_df, change_records, folder, "shelf")


def _append_new_rows(
    df: DataFrame, source_df: DataFrame, folder: str, *partition_by: str
) -> DataFrame:
    """Append new rows with a ``record_date``, so later loads can skip rows older than their source data."""
    record_date = F.col("record_time").cast("date")
    overlap_filter = F.col("record_date") >= source_df.agg(F.min(record_date)).scalar()
    dated_df = df.withColumn("record_date", record_date)
    return append_new_rows(dated_df, folder, RECORD_ID, partition_by, overlap_filter)


@query
def ingest_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each change record into the envelope table or its quarantine, and return the loaded rows."""
    loaded_df = load_envelopes(
        Dataset(spark, data_dir).change_records(), create_scratch_folder(spark)
    )
    return loaded_df.select(
        *RECORD_ID,
        "readable",
        "store_key",
        "plain_value",
        *_WRITE_OPTIONS,
        "entry_count",
    )


@query
def ingest_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each profile write into the validated customer table, and return the loaded rows."""
    loaded_df = load_customers(
        Dataset(spark, data_dir).change_records(), create_scratch_folder(spark)
    )
    return loaded_df.drop("record_time", "record_date")


@query
def change_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change records that yield no customer record, with the rejection reason."""
    loaded_df = load_rejects(
        Dataset(spark, data_dir).change_records(), create_scratch_folder(spark)
    )
    return loaded_df.select(*RECORD_ID, "reason", "customer_key")
