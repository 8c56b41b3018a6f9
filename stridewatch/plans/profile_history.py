"""Customer profile history (SCD Type 2): every profile version with its validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.operators.joins import as_of_join, skew_join
from stridewatch.operators.latest import get_latest_per_key
from stridewatch.operators.sequences import Sequences
from stridewatch.records.customers import birth_year_text, profile_writes
from stridewatch.records.risks import READING_COLUMNS, readings
from stridewatch.schemas import CUSTOMER, LOG_ORDER, LOG_POSITION_DDL
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, scratch_scope, stage
from stridewatch.sources.tables import MergeOnReadTable

TRACKED_COLUMNS = ("customerName", "phone", "birthDay")

_VERSIONS_SCHEMA = """
    email string, version_no long, customerName string, phone string, birthDay string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, load_no long
"""


class ProfileHistory:
    """An SCD Type 2 table loaded from the change feed, either in full or incrementally."""

    def __init__(self, spark: SparkSession, folder: str):
        writes_schema = f"{LOG_POSITION_DDL}, {CUSTOMER.toDDL()}"
        self._writes = MergeOnReadTable(
            spark,
            f"{folder}/writes",
            writes_schema,
            lambda rows: rows.distinct(),
            key="email",
        )
        self._versions = MergeOnReadTable(
            spark, f"{folder}/versions", _VERSIONS_SCHEMA, _get_latest_loaded_versions
        )

    def read(self) -> DataFrame:
        """Return all versions. ``valid_to`` is null for each email's current version."""
        return self._versions.read().drop("load_no")

    def load(self, change_records: DataFrame) -> None:
        """Merge a batch of profile writes, closing the versions they supersede.

        The history of each email in the batch is recomputed, so batches may overlap or arrive out of
        order. A new write can renumber versions but never reduces their count, so no stale rows remain.
        """
        batch_id = self._versions.next_batch_id()
        with scratch_scope():
            writes_df = self._writes.write(profile_writes(change_records), batch_id)
            if batch_id > 0:
                writes_df = stage(self._writes.read(matching=writes_df.select("email")))
            versions_df = build_profile_versions(writes_df).withColumn(
                "load_no", F.lit(batch_id).cast("long")
            )
            self._versions.write(versions_df, batch_id)


def _get_latest_loaded_versions(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, ["email", "version_no"], ["load_no"])


def build_profile_versions(writes_df: DataFrame) -> DataFrame:
    """Build a numbered version with a validity period for each write that changes a tracked column."""
    tracked_fields = F.struct(*TRACKED_COLUMNS)
    return (
        Sequences.of(writes_df, ["email"], LOG_ORDER)
        .neighbours(tracked_fields, "fields_before")
        .where(~tracked_fields.eqNullSafe(F.col("fields_before")))
        .running(sums={"version_no": F.lit(1)})
        .neighbours(F.col("record_time"), "valid_to", backwards=True)
        .rows()
        .select(
            "email",
            "version_no",
            *TRACKED_COLUMNS,
            F.col("record_time").alias("valid_from"),
            "valid_to",
        )
    )


def join_profiles_as_of(readings_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Join each reading to the profile in effect at its ``risk_time``, with nulls if none existed yet.

    ``corrected_later`` indicates whether the customer's current profile has a different birth year.
    """
    writes_df = stage(
        writes_df.select(
            F.col("email").alias("customer"), *LOG_ORDER, birth_year_text()
        )
    )
    current_df = get_latest_per_key(writes_df, ["customer"], LOG_ORDER).select(
        "customer", F.col("birthYear").alias("current_year")
    )
    is_corrected = F.coalesce(F.col("birthYear") != F.col("current_year"), F.lit(False))
    versions_df = skew_join(writes_df, current_df, "customer")
    return as_of_join(
        readings_df, versions_df, "customer", "risk_time", LOG_ORDER
    ).select(
        *READING_COLUMNS,
        "birthYear",
        F.col("record_time").alias("profile_time"),
        is_corrected.alias("corrected_later"),
    )


@query
def risk_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with the customer profile in effect when it was recorded."""
    dataset = Dataset(spark, data_dir)
    return join_profiles_as_of(
        readings(dataset.risk_records()), profile_writes(dataset.change_records())
    )


@query
def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer's profile with its validity period."""
    history = ProfileHistory(spark, create_scratch_folder(spark))
    history.load(Dataset(spark, data_dir).change_records())
    return history.read()
