"""Raw topic maintenance and monitoring: compaction, traffic, offset gaps, lateness and schema drift."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.numbers import floor_to_multiple
from stridewatch.functions.payloads import evaluate_once
from stridewatch.functions.text import as_number, decode_base64
from stridewatch.functions.times import days_between
from stridewatch.operators.joins import lookup_join
from stridewatch.operators.latest import get_latest_per_key
from stridewatch.operators.sequences import Sequences
from stridewatch.records.changes import (
    parse_envelopes,
    first_member,
    payload,
    store_key,
)
from stridewatch.records.customers import (
    CUSTOMER_SET,
    is_complete,
    with_complete_customers,
)
from stridewatch.records.risks import get_valid_events
from stridewatch.schemas import LOG_ORDER, RECORD_ID
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage

LATENESS_THRESHOLDS_S = (0, 60, 600, 3_600, 86_400, 604_800)
OFFSETS_PER_PAGE = 256

_PARTITION_KEY = ("topic", "partition_no")


def compact(change_records: DataFrame, output_dir: str) -> DataFrame:
    """Copy the records retained by log compaction, unchanged, to a new directory and return a manifest.

    A record is retained if it contains a member's latest add or is the latest plain write for its key.
    """
    # Emit one compaction key per added member. A plain write uses the store key with a null member.
    scored_entries = F.filter(
        "zSetEntries", lambda entry: as_number(entry["score"]).isNotNull()
    )
    members = F.array_compact(
        F.transform(scored_entries, lambda entry: decode_base64(entry["element"]))
    )
    plain_write_marker = F.when(
        F.col("value").isNotNull(), F.array(F.lit(None).cast("string"))
    )
    compaction_members = F.concat(
        F.coalesce(members, F.array()), F.coalesce(plain_write_marker, F.array())
    )
    keyed_writes = (
        parse_envelopes(change_records, "key", "value", "zSetEntries")
        .select("*", evaluate_once(store_key=store_key(), value_bytes=_value_bytes()))
        .where(F.col("store_key").isNotNull())
        .select(
            *LOG_ORDER,
            "store_key",
            "value_bytes",
            F.explode(compaction_members).alias("member"),
        )
    )
    manifest = stage(
        get_latest_per_key(keyed_writes, ["store_key", "member"], LOG_ORDER)
        .groupBy(*RECORD_ID, "store_key")
        .agg(
            F.count("member").alias("live_adds"),
            F.max("value_bytes").alias("value_bytes"),
        )
    )
    retained_records = change_records.join(manifest, list(RECORD_ID), "left_semi")
    retained_records.select(*schemas.TOPIC_RECORD.names).write.parquet(output_dir)
    return manifest


def summarize_key_activity(change_records: DataFrame) -> DataFrame:
    """Aggregate daily traffic by key family, the store key's prefix before the first colon."""
    parsed = parse_envelopes(change_records, "key", "zSetEntries")
    key_stats = (
        with_complete_customers(parsed, first_member())
        .withColumns(
            {"record_date": F.col("record_time").cast("date"), "store_key": store_key()}
        )
        .groupBy("record_date", "store_key")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.zeroifnull(F.array_size("zSetEntries"))).alias("entries"),
            F.count_if(is_complete()).alias("profile_writes"),
            F.sum(_value_bytes()).alias("value_bytes"),
        )
    )
    key_family = F.coalesce(F.substring_index("store_key", ":", 1), F.lit(""))
    return key_stats.groupBy("record_date", key_family.alias("key_family")).agg(
        F.sum("records").alias("records"),
        F.count("store_key").alias("store_keys"),
        *(
            F.sum(name).alias(name)
            for name in ("entries", "profile_writes", "value_bytes")
        ),
    )


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find missing offset ranges between adjacent records in each topic partition."""
    records = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("topic"), *LOG_ORDER)
            for name, df in topics.items()
        ),
    )
    first_missing = F.col("before.last_offset") + 1
    last_missing = F.col("first_offset") - 1
    return (
        Sequences.of(
            stage(_find_contiguous_offset_ranges(records)),
            _PARTITION_KEY,
            ["first_offset"],
        )
        .neighbours(F.struct("last_offset", "last_time"), "before")
        .rows()
        .where(first_missing <= last_missing)
        .select(
            *_PARTITION_KEY,
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - first_missing + 1).alias("missing_records"),
            F.col("before.last_time").alias("time_before"),
            F.col("first_time").alias("time_after"),
        )
    )


def _find_contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Collapse records into contiguous offset ranges, greatly reducing the row count if gaps are rare.

    Each gap-free page of offsets becomes one range. Pages with gaps produce one range per record.
    """
    offset = F.col("record_offset")
    time = F.col("record_time")
    paged = records.withColumn("page", floor_to_multiple(offset, OFFSETS_PER_PAGE))
    page_stats = stage(
        paged.groupBy(*_PARTITION_KEY, "page").agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.min_by(time, offset).alias("first_time"),
            F.max_by(time, offset).alias("last_time"),
            (F.count("*") <= F.max(offset) - F.min(offset)).alias("has_gap"),
        )
    )
    gap_pages = page_stats.where("has_gap").select(*_PARTITION_KEY, "page")
    record_ranges = lookup_join(paged, gap_pages, *gap_pages.columns).select(
        *_PARTITION_KEY, offset, offset, time, time
    )
    return (
        page_stats.where(~F.col("has_gap")).drop("page", "has_gap").union(record_ranges)
    )


def profile_lateness(
    risk_records: DataFrame, thresholds_s: Sequence[int] = LATENESS_THRESHOLDS_S
) -> DataFrame:
    """Count valid events that lag their partition's running max event time by more than each threshold."""
    events = stage(
        get_valid_events(risk_records).select(*RECORD_ID, "customer", "risk_time")
    )
    lag = F.col("newest") - F.col("risk_time")
    customer_stats = (
        Sequences.of(events, ["partition_no"], ["record_offset"])
        .running(maxima={"newest": F.col("risk_time")})
        .rows()
        .groupBy("customer")
        .agg(
            F.count("*").alias("events"),
            F.array(
                *(F.count_if(lag > timedelta(seconds=s)) for s in thresholds_s)
            ).alias("late"),
        )
    )

    def aggregate_lateness(threshold_s: int, late_count: Column) -> Column:
        return F.struct(
            F.lit(threshold_s).alias("allowance_s"),
            F.zeroifnull(F.sum(late_count)).alias("late_events"),
            F.count_if(late_count > 0).alias("late_customers"),
            (F.sum(late_count) / F.sum("events")).alias("late_share"),
        )

    threshold_stats = F.array(
        *(aggregate_lateness(s, F.col("late")[i]) for i, s in enumerate(thresholds_s))
    )
    return customer_stats.agg(threshold_stats.alias("rows")).select(F.inline("rows"))


def profile_resends(events: DataFrame) -> DataFrame:
    """Count duplicate and rescored valid events by whole days since the original was sent."""
    events = stage(events)
    event_version = F.struct(*LOG_ORDER, "score")
    duplicate_keys = (
        events.groupBy("risk_time", "customer")
        .agg(F.min(event_version).alias("first"), F.count("*").alias("times_sent"))
        .where(F.col("times_sent") > 1)
    )
    resend_kind = F.when(F.col("score") == F.col("first.score"), "repeated").otherwise(
        "rescored"
    )
    days_later = days_between(F.col("first.record_time"), F.col("record_time")).cast(
        "int"
    )
    return (
        lookup_join(events, duplicate_keys, "risk_time", "customer")
        .where(event_version != F.col("first"))
        .groupBy(resend_kind.alias("resend_kind"), days_later.alias("days_later"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("customer").alias("customers"),
        )
    )


def detect_schema_drift(
    risk_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Report each observed top-level field and JSON type, and whether the schema declares the field."""
    customer_writes = parse_envelopes(change_records, "key", "zSetEntries").where(
        store_key() == CUSTOMER_SET
    )
    return (
        _summarize_observed_fields(
            "envelope", change_records, payload(), schemas.ENVELOPE
        )
        .union(
            _summarize_observed_fields(
                "customer", customer_writes, first_member(), schemas.CUSTOMER
            )
        )
        .union(
            _summarize_observed_fields(
                "risk", risk_records, payload(), schemas.RISK_EVENT
            )
        )
    )


def _summarize_observed_fields(
    name: str, records: DataFrame, text: Column, schema: StructType
) -> DataFrame:
    fields = F.try_variant_get(F.try_parse_json(text), "$", "map<string, variant>")
    spark_type = F.col("spark_type")
    json_type = (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    return (
        records.select("record_time", F.explode(fields).alias("field_name", "field"))
        .withColumn("spark_type", F.schema_of_variant("field"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            F.col("field_name").isin(schema.names).alias("declared"),
            F.count("*").alias("records"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
        .select(F.lit(name).alias("payload"), "*")
    )


def _value_bytes() -> Column:
    return F.zeroifnull(F.octet_length("record_value")).cast("long")


@query
def compact_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change topic and return a manifest of the retained records."""
    return compact(
        Dataset(spark, data_dir).change_records(),
        f"{create_scratch_folder(spark)}/compacted",
    )


@query
def store_key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily write traffic by key family, including the number of customer profile writes."""
    return summarize_key_activity(Dataset(spark, data_dir).change_records())


@query
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in both topics, which may indicate data loss."""
    dataset = Dataset(spark, data_dir)
    return find_offset_gaps(
        {"change_topic": dataset.change_records(), "risk_topic": dataset.risk_records()}
    )


@query
def risk_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many risk events each lateness threshold, from zero to one week, would drop."""
    return profile_lateness(Dataset(spark, data_dir).risk_records())


@query
def risk_resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay of duplicate and rescored events to help size the deduplication window."""
    return profile_resends(get_valid_events(Dataset(spark, data_dir).risk_records()))


@query
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields and types, flagging which fields the schemas declare."""
    dataset = Dataset(spark, data_dir)
    return detect_schema_drift(dataset.risk_records(), dataset.change_records())
