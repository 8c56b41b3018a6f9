"""Score-to-customer joins that produce one row per score, regardless of the number of profile updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.operators.joins import lookup_join
from stridewatch.records.customers import birth_year_text, get_current_profiles
from stridewatch.records.risks import risk_events, get_valid_events
from stridewatch.schemas import LOG_ORDER, LOG_POSITION_DDL, RECORD_ID
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage
from stridewatch.streaming.running import AppendJob, TableJob


class StaticEnrichment(AppendJob):
    """Appends each risk record, enriched with the customer's birth year by a stream-static join.

    The job is stateless and emits scores immediately, but ignores profiles written after it starts.
    ``profiles`` must have one ``birthDay`` per ``email``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        fields = "customer string, score string, birthYear string"
        super().__init__(
            spark, folder, f"partition_no long, record_offset long, {fields}"
        )

    def prepare(self, risk_records: DataFrame, profiles: DataFrame) -> DataFrame:
        customers = profiles.select(F.col("email").alias("customer"), birth_year_text())
        enriched = lookup_join(
            risk_events(risk_records), stage(customers), "customer", how="left"
        )
        return enriched.select(*RECORD_ID, "customer", "score", "birthYear")


class RevisedFeed(TableJob):
    """Maintains one joined row per reading, upserted when the score or the birthday is corrected.

    Readings and profiles are stored in separate tables, so an unmatched score survives restarts and
    is joined once its profile arrives. Each batch reads and joins only the affected customers' rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        reading_ddl = f"reading struct<{LOG_POSITION_DDL}, score double>"
        profile_ddl = f"profile struct<{LOG_POSITION_DDL}, birthYear string>"
        key_ddl = "customer string, risk_time timestamp_ntz"
        self._readings = self._table(
            "readings",
            f"{key_ddl}, {reading_ddl}",
            _merge_latest_reading_and_profile,
            key="customer",
        )
        self._profiles = self._table(
            "profiles",
            f"customer string, {profile_ddl}",
            _merge_latest_reading_and_profile,
            key="customer",
        )
        self._joined = self._table(
            "joined",
            f"{key_ddl}, {reading_ddl}, {profile_ddl}",
            _merge_latest_reading_and_profile,
        )

    def prepare(self, risk_records: DataFrame, change_records: DataFrame) -> DataFrame:
        risks = risk_records.withColumn("is_risk", F.lit(True))
        return risks.unionByName(change_records.withColumn("is_risk", F.lit(False)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = get_valid_events(batch.where("is_risk")).select(
            "customer", "risk_time", F.struct(*LOG_ORDER, "score").alias("reading")
        )
        profile_updates = get_current_profiles(batch.where(~F.col("is_risk"))).select(
            F.col("email").alias("customer"),
            F.struct(*LOG_ORDER, birth_year_text()).alias("profile"),
        )
        new_readings = self._readings.write(
            _merge_latest_reading_and_profile(events), batch_id
        )
        new_profiles = self._profiles.write(profile_updates, batch_id)
        upserts = lookup_join(new_readings, new_profiles, "customer")
        if batch_id > 0:
            existing_profiles = self._profiles.read(
                before=batch_id, matching=new_readings.select("customer")
            )
            existing_readings = self._readings.read(
                before=batch_id, matching=new_profiles.select("customer")
            )
            reading_upserts = lookup_join(new_readings, existing_profiles, "customer")
            profile_upserts = lookup_join(existing_readings, new_profiles, "customer")
            upserts = _merge_latest_reading_and_profile(
                upserts.unionByName(reading_upserts).unionByName(profile_upserts)
            )
        self._joined.write(upserts, batch_id)

    def read(self) -> DataFrame:
        return self._joined.read().select(
            "customer",
            "risk_time",
            "reading.score",
            "profile.birthYear",
            F.col("profile.record_time").alias("profile_time"),
        )


def _merge_latest_reading_and_profile(rows: DataFrame) -> DataFrame:
    """Return the latest reading and profile per key, each selected independently by log order."""
    key_cols = [name for name in ("risk_time", "customer") if name in rows.columns]
    struct_cols = [name for name in ("reading", "profile") if name in rows.columns]
    return rows.groupBy(*key_cols).agg(
        *(F.max(name).alias(name) for name in struct_cols)
    )


@query
def stream_risk_static_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every risk record with the birth year from its customer's current profile, if any."""
    dataset = Dataset(spark, data_dir)
    job = StaticEnrichment(spark, create_scratch_folder(spark))
    return job.catch_up(
        dataset.risk_topic, get_current_profiles(dataset.change_records())
    )


@query
def stream_risk_feed_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading, with the birth year from its customer's latest record."""
    dataset = Dataset(spark, data_dir)
    return RevisedFeed(spark, create_scratch_folder(spark)).catch_up(
        dataset.risk_topic, dataset.change_topic
    )
