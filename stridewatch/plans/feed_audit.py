"""Audit the risk feed for dropped, duplicated and delayed scores, and recover unmatched ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import parse_json_fields
from stridewatch.functions.text import decode_base64, folded
from stridewatch.functions.times import seconds_between, week_start
from stridewatch.operators.joins import lookup_join
from stridewatch.records.changes import ENTRY_ORDER, parse_envelopes, payload
from stridewatch.records.customers import (
    CUSTOMER_SET,
    birth_year_text,
    is_complete,
    profile_writes,
    with_complete_customers,
)
from stridewatch.records.risks import risk_events
from stridewatch.schemas import LOG_ORDER, RECORD_ID
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

# Inclusive upper bound of each wait time bucket, in seconds.
WAIT_BUCKETS_S = {"none": 0, "hour": 3_600, "day": 86_400, "week": 604_800}


def compute_coverage(risk_records: DataFrame, change_records: DataFrame) -> DataFrame:
    """Count the feed rows per email and classify whether the join produces exactly one per score."""
    event_counts = (
        _events_with_customer(risk_records)
        .groupBy(F.col("customer").alias("email"))
        .agg(F.count("*").alias("risk_events"))
    )
    write_counts = (
        profile_writes(change_records)
        .select("email", birth_year_text())
        .groupBy("email")
        .agg(
            F.count("*").alias("profile_writes"),
            F.count_distinct("birthYear").alias("birth_years"),
        )
    )
    num_events = F.col("risk_events")
    num_writes = F.col("profile_writes")
    status = (
        F.when(num_writes == 0, "no_profile")
        .when(num_events == 0, "no_scores")
        .when(F.col("birth_years") > 1, "conflicting")
        .when(num_writes > 1, "multiplied")
        .otherwise("clean")
    )
    counts = event_counts.join(write_counts, "email", "full").fillna(0)
    return counts.withColumns({"feed_rows": num_events * num_writes, "status": status})


def compute_wait_times(risk_records: DataFrame, change_records: DataFrame) -> DataFrame:
    """Summarize how long scores waited for their customer's first profile write, by week and wait bucket."""
    first_writes = (
        profile_writes(change_records)
        .groupBy(F.col("email").alias("customer"))
        .agg(F.min("record_time").alias("written_at"))
    )
    matched_at = F.when(
        F.col("written_at").isNotNull(), F.greatest("written_at", "record_time")
    )
    wait_s = F.col("wait_s")
    wait_bucket = F.when(wait_s.isNull(), "never")
    for name, upper_bound in WAIT_BUCKETS_S.items():
        wait_bucket = wait_bucket.when(wait_s <= upper_bound, name)
    return (
        lookup_join(
            _events_with_customer(risk_records), first_writes, "customer", how="left"
        )
        .withColumn("wait_s", seconds_between(F.col("record_time"), matched_at))
        .groupBy(
            week_start(F.col("record_time")).alias("record_week"),
            wait_bucket.otherwise("longer").alias("wait_class"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("customer").alias("customers"),
            F.avg(wait_s).alias("mean_wait_s"),
            F.max(wait_s).alias("max_wait_s"),
        )
    )


def find_missed_customers(change_records: DataFrame) -> DataFrame:
    """Find customers that appear only after an envelope's first entry, or only in its second entry list."""
    entry_lists = F.array(
        F.struct(F.lit(True).alias("in_main"), F.col("main").alias("zSetEntries")),
        F.struct(F.lit(False).alias("in_main"), F.col("copy").alias("zSetEntries")),
    )
    entry_lists_df = (
        change_records.select(
            *LOG_ORDER,
            parse_json_fields(payload(), schemas.BOTH_ENTRY_LISTS, "main", "copy"),
        )
        # The second list almost always duplicates the first, in which case it adds no new customers.
        .withColumn("copy", F.nullif("copy", "main")).select(
            *LOG_ORDER, F.inline(entry_lists)
        )
    )
    per_record = (
        _extract_customer_entries(entry_lists_df)
        .groupBy("email", *LOG_ORDER)
        .agg(
            F.max(F.struct("in_main", *ENTRY_ORDER, "birthDay")).alias("last"),
            F.max(F.col("in_main") & (F.col("pos") == 0)).alias("written"),
        )
    )
    return (
        per_record.groupBy("email")
        .agg(
            F.when(F.max("last.in_main"), "zSetEntries")
            .otherwise("zsetEntries")
            .alias("found_in"),
            F.max("last")["birthDay"].alias("birthDay"),
            F.count("*").alias("records"),
            F.min("record_time").alias("first_seen"),
            F.max("written").alias("written"),
        )
        .where(~F.col("written"))
        .drop("written")
    )


def recover_scores(
    risk_records: DataFrame, change_records: DataFrame, dump: DataFrame
) -> DataFrame:
    """Look up a fallback birth year for each score that has no matching profile write.

    The sources, in priority order, are envelope entries after the first, the store's dump, and profiles
    whose email differs only in case or leading and trailing spaces.
    """
    customer_entries = stage(
        _extract_customer_entries(
            parse_envelopes(change_records, "zSetEntries")
        ).select(*ENTRY_ORDER, "email", birth_year_text())
    )
    dump_customers = with_complete_customers(
        dump.where(F.col("set_key") == CUSTOMER_SET), F.col("member")
    )
    dump_customers = dump_customers.where(is_complete()).select(
        "member", "email", birth_year_text()
    )
    is_first = F.col("pos") == 0

    def last_candidate(source: str, condition: Column, *order_cols: str) -> Column:
        candidate = F.struct(F.lit(source).alias("found_by"), "email", "birthYear")
        return F.max_by(candidate, F.when(condition, F.struct(*order_cols)))

    by_exact_email = (
        customer_entries.unionByName(dump_customers, allowMissingColumns=True)
        .groupBy(F.col("email").alias("customer"))
        .agg(
            F.max(is_first).alias("has_profile"),
            last_candidate("later_entry", ~is_first, *ENTRY_ORDER).alias("in_feed"),
            last_candidate("dump", F.col("member").isNotNull(), "member").alias(
                "in_dump"
            ),
        )
    )
    by_normalized_email = customer_entries.groupBy(
        folded(F.col("email")).alias("folded")
    ).agg(last_candidate("folded_email", is_first, *ENTRY_ORDER).alias("respelled"))
    unmatched = (
        lookup_join(
            _events_with_customer(risk_records), by_exact_email, "customer", how="left"
        )
        .where(~F.col("has_profile").eqNullSafe(True))
        .withColumn("folded", folded(F.col("customer")))
    )
    return (
        lookup_join(unmatched, by_normalized_email, "folded", how="left")
        .withColumn("found", F.coalesce("in_feed", "in_dump", "respelled"))
        .select(*RECORD_ID, "customer", "score", "found.*")
        .fillna({"found_by": "none"})
    )


def _events_with_customer(risk_records: DataFrame) -> DataFrame:
    return risk_events(risk_records).where(F.col("customer").isNotNull())


def _extract_customer_entries(df: DataFrame) -> DataFrame:
    """Explode ``zSetEntries`` and return the complete customer entries with their ``pos``."""
    elements = df.select(
        "*", F.posexplode("zSetEntries.element").alias("pos", "element")
    )
    return with_complete_customers(elements, decode_base64(F.col("element"))).where(
        is_complete()
    )


@query
def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per email whether the feed drops scores, duplicates them or gives them conflicting birth years."""
    data = Dataset(spark, data_dir)
    return compute_coverage(data.risk_records(), data.change_records())


@query
def join_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long scores wait for a matching customer record before they can reach the risk graph."""
    data = Dataset(spark, data_dir)
    return compute_wait_times(data.risk_records(), data.change_records())


@query
def missed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers in the change feed that are missed by reading only each envelope's first entry."""
    return find_missed_customers(Dataset(spark, data_dir).change_records())


@query
def recover_unmatched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores dropped by the feed join, with a birth year from a fallback source where available."""
    data = Dataset(spark, data_dir)
    return recover_scores(data.risk_records(), data.change_records(), data.set_dump())
