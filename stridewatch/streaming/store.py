"""Materialized views of the key-value store: customers, sorted sets and set sizes.

Rows carry their log position, so an out-of-order write never overwrites a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.operators.latest import get_latest_per_key
from stridewatch.plans.sketches import SKETCH_BITS
from stridewatch.plans.sorted_sets import MEMBER_KEY
from stridewatch.records.changes import ENTRY_ORDER, extract_set_adds
from stridewatch.records.customers import birth_year_text, profile_writes
from stridewatch.schemas import LOG_ORDER, LOG_POSITION_DDL
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder
from stridewatch.sources.topics import Topic
from stridewatch.streaming.running import LIVE, TableJob, Trigger


class CustomerTable(TableJob):
    """Maintains the latest customer record per email."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        audit_ddl = "first_written_at timestamp_ntz, writes long"
        schema = f"{schemas.CUSTOMER.toDDL()}, {LOG_POSITION_DDL}, {audit_ddl}"
        self._customers = self._table("customers", schema, _merge_customers)

    def prepare(self, change_records: DataFrame) -> DataFrame:
        return profile_writes(change_records).withColumns(
            {"first_written_at": F.col("record_time"), "writes": F.lit(1)}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._customers.write(_merge_customers(batch), batch_id)

    def read(self) -> DataFrame:
        return self._customers.read().select(
            "email",
            "customerName",
            "phone",
            "birthDay",
            birth_year_text(),
            "first_written_at",
            F.col("record_time").alias("last_written_at"),
            "writes",
        )


def _merge_customers(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(
        rows,
        ["email"],
        LOG_ORDER,
        first_written_at=F.min("first_written_at"),
        writes=F.sum("writes"),
    )


class SortedSetReplica(TableJob):
    """Replicates the sorted sets by merging the change feed's add operations into a store ``snapshot``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        last_add_ddl = f"last_add struct<{LOG_POSITION_DDL}, pos int, score double>"
        schema = f"set_key string, member string, dump_score double, {last_add_ddl}"
        self._members = self._table("members", schema, _merge_members)

    def start(
        self, change_topic: Topic, snapshot: DataFrame, *, trigger: Trigger = LIVE
    ) -> StreamingQuery:
        """Start or resume the job. The first run loads the snapshot as table batch 0; stream batches follow."""
        if self._members.next_batch_id() == 0:
            initial_members = snapshot.withColumnRenamed("score", "dump_score")
            self._members.write(
                self._members.read().unionByName(
                    initial_members, allowMissingColumns=True
                ),
                0,
            )
        return super().start(change_topic, trigger=trigger)

    def prepare(self, change_records: DataFrame) -> DataFrame:
        return extract_set_adds(change_records).select(
            *MEMBER_KEY,
            F.lit(None).cast("double").alias("dump_score"),
            F.struct(*ENTRY_ORDER, "score").alias("last_add"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._members.write(_merge_members(batch), batch_id + 1)

    def read(self) -> DataFrame:
        """Return every member, labeled inserted, updated or unchanged relative to the snapshot."""
        score = F.coalesce("last_add.score", "dump_score")
        outcome = (
            F.when(F.col("dump_score").isNull(), "inserted")
            .when(score != F.col("dump_score"), "updated")
            .otherwise("unchanged")
        )
        return self._members.read().select(
            *MEMBER_KEY,
            score.alias("score"),
            F.col("last_add.record_time").alias("written_at"),
            outcome.alias("outcome"),
        )


def _merge_members(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MEMBER_KEY).agg(
        F.max("dump_score").alias("dump_score"), F.max("last_add").alias("last_add")
    )


class SetSizes(TableJob):
    """Counts each sorted set's add operations and estimates its cardinality with a HyperLogLog sketch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "set_key string, adds long, last_written_at timestamp_ntz, members long"
        )
        self._sizes = self._table("sizes", schema, _get_latest_sizes)

    def prepare(self, change_records: DataFrame) -> DataFrame:
        # Members are hashed because the sketch would skip an empty string.
        sketch = F.hll_sketch_agg(F.xxhash64("member"), SKETCH_BITS)
        return (
            extract_set_adds(change_records)
            .groupBy("set_key")
            .agg(
                F.count("*").alias("adds"),
                F.max("record_time").alias("last_written_at"),
                F.hll_sketch_estimate(sketch).alias("members"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._sizes.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self._sizes.read()


def _get_latest_sizes(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, ["set_key"], ["adds"])


@query
def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer, upserted from the change feed."""
    return CustomerTable(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).change_topic
    )


@query
def stream_sorted_set_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted sets after merging the change feed into the store snapshot."""
    dataset = Dataset(spark, data_dir)
    return SortedSetReplica(spark, create_scratch_folder(spark)).catch_up(
        dataset.change_topic, dataset.set_dump()
    )


@query
def stream_approx_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each sorted set without storing its members."""
    return SetSizes(spark, create_scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).change_topic
    )
