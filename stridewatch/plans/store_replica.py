"""Build a replica of the whole store by replaying all command types.

Envelope fields are interpreted as command options:

* ``existType``: ``NX`` writes only if the target is absent, ``XX`` only if it exists.
* ``incr``: the entry's score increments the member's score instead of replacing it.
* ``expiredType`` (``SECOND`` or ``MS``) and ``expiredValue``: the TTL of a plain value.

The feed has not contained any deletes so far, so their format is this library's convention: ``members``
lists base64 members to delete from ``key``, and ``keys`` lists base64 keys to delete entirely.
A set and a plain value with the same key are tracked separately; deleting the key deletes both. If an
envelope has several command types, all are applied in order: the plain write, then adds, then deletes.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import evaluate_once, parse_json_fields
from stridewatch.functions.text import as_number, decode_base64
from stridewatch.functions.times import moment, seconds_between
from stridewatch.operators.components import connected_components
from stridewatch.operators.joins import as_of_join, skew_join
from stridewatch.operators.sequences import Sequences
from stridewatch.records.changes import ENTRY_ORDER, payload
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

_COMMAND_SCHEMA = StructType(
    [
        *schemas.ENVELOPE,
        *(StructField(name, ArrayType(schemas.TEXT)) for name in ("members", "keys")),
    ]
)
_SECONDS_PER_UNIT = {"SECOND": 1.0, "MS": 0.001}
_NO_EXPIRY = datetime(9999, 12, 31)
_MEMBER_KEY = ("store_key", "member")
_PLAIN_VALUE_COLUMNS = ("value", "written_at", "expires_at")


def reconstruct_store(
    change_records: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per set member and unexpired plain value, by default as of the latest record."""
    if as_of is None:
        snapshot_time = change_records.agg(F.max("record_time")).scalar()
    else:
        snapshot_time = moment(as_of)
        change_records = change_records.where(F.col("record_time") <= snapshot_time)
    commands = stage(_parse_commands(change_records))
    adds, puts, member_deletes, key_deletes = (
        commands.where(F.col("action") == action)
        for action in ("add", "put", "remove_member", "remove_key")
    )
    adds = _drop_deleted_writes(adds, member_deletes, *_MEMBER_KEY)
    members = _resolve_set_members(_drop_deleted_writes(adds, key_deletes, "store_key"))
    values = _resolve_plain_values(_drop_deleted_writes(puts, key_deletes, "store_key"))
    unexpired = values.where(F.col("expires_at") > snapshot_time).withColumn(
        "expires_at", F.nullif(F.col("expires_at"), moment(_NO_EXPIRY))
    )
    return (
        members.withColumn("kind", F.lit("sorted_set"))
        .unionByName(
            unexpired.withColumn("kind", F.lit("plain")), allowMissingColumns=True
        )
        .select(
            "store_key", "kind", "member", "score", "value", "written_at", "expires_at"
        )
    )


def _parse_commands(change_records: DataFrame) -> DataFrame:
    """Explode envelopes into one row per ``add``, ``put``, ``remove_member`` or ``remove_key`` command."""
    null_string = F.lit(None).cast("string")

    def build_command(
        action: str,
        key: Column,
        text: Column = null_string,
        score: Column = null_string,
    ) -> Column:
        return F.struct(
            F.lit(action).alias("action"),
            key.alias("key"),
            text.alias("text"),
            score.alias("score"),
        )

    key = F.col("key")
    commands_by_action = F.array(
        F.when(
            F.col("value").isNotNull(),
            F.array(build_command("put", key, F.col("value"))),
        ),
        F.transform(
            "zSetEntries", lambda e: build_command("add", key, e["element"], e["score"])
        ),
        F.transform(
            "members", lambda member: build_command("remove_member", key, member)
        ),
        F.transform(
            "keys", lambda deleted_key: build_command("remove_key", deleted_key)
        ),
    )
    decoded = evaluate_once(
        action=F.col("command.action"),
        store_key=decode_base64(F.col("command.key")),
        text=decode_base64(F.col("command.text")),
        score=as_number(F.col("command.score")),
    )
    action = F.col("action")
    return (
        change_records.select(
            *schemas.LOG_ORDER, parse_json_fields(payload(), _COMMAND_SCHEMA)
        )
        .select(
            "*",
            F.posexplode(F.flatten(F.array_compact(commands_by_action))).alias(
                "pos", "command"
            ),
        )
        .select("*", decoded)
        .where(F.col("store_key").isNotNull())
        .where(F.col("text").isNotNull() | (action == "remove_key"))
        .where(F.col("score").isNotNull() | (action != "add"))
        .select(
            F.struct(*ENTRY_ORDER).alias("position"),
            "action",
            "store_key",
            F.when(action != "put", F.col("text")).alias("member"),
            F.when(action == "put", F.col("text")).alias("value"),
            "score",
            F.col("incr").eqNullSafe(True).alias("increments"),
            F.col("existType").eqNullSafe("NX").alias("if_absent"),
            F.col("existType").eqNullSafe("XX").alias("if_present"),
            F.when(action == "put", _expiry_time()).alias("expires_at"),
        )
    )


def _expiry_time() -> Column:
    written_at = F.col("record_time")
    no_expiry = moment(_NO_EXPIRY)
    unit_seconds = F.coalesce(
        *(F.when(F.col("expiredType") == u, s) for u, s in _SECONDS_PER_UNIT.items())
    )
    ttl_s = as_number(F.col("expiredValue")) * unit_seconds
    has_valid_ttl = (ttl_s >= _SECONDS_PER_UNIT["MS"]) & (
        ttl_s < seconds_between(written_at, no_expiry)
    )
    return F.when(
        has_valid_ttl, written_at + F.lit(timedelta(seconds=1)) * ttl_s
    ).otherwise(no_expiry)


def _drop_deleted_writes(
    writes: DataFrame, deletes: DataFrame, *keys: str
) -> DataFrame:
    """Drop writes that are followed by a delete for the same key."""
    latest_deletes = deletes.groupBy(*keys).agg(F.max("position").alias("removed_at"))
    return (
        skew_join(writes, latest_deletes, *keys, how="left")
        .where(F.col("removed_at").isNull() | (F.col("position") > F.col("removed_at")))
        .drop("removed_at")
    )


def _drop_writes_before_base(
    writes: DataFrame, is_overwrite: Column, *keys: str
) -> DataFrame:
    """Keep writes from each key's ``base`` onward: the later of its creation and last guaranteed overwrite."""
    position = F.col("position")
    creation_pos = F.min(F.when(~F.col("if_present"), position))
    base_pos = F.when(
        creation_pos.isNotNull(),
        F.greatest(creation_pos, F.max(F.when(is_overwrite, position))),
    )
    base_positions = writes.groupBy(*keys).agg(base_pos.alias("base"))
    return skew_join(writes, base_positions, *keys).where(position >= F.col("base"))


def _resolve_set_members(adds: DataFrame) -> DataFrame:
    """Compute each member's score as its base score plus all later increments that took effect."""
    return (
        _drop_writes_before_base(
            adds, ~F.col("if_absent") & ~F.col("increments"), *_MEMBER_KEY
        )
        .where((F.col("position") == F.col("base")) | ~F.col("if_absent"))
        .groupBy(*_MEMBER_KEY)
        .agg(
            F.sum("score").alias("score"),
            F.max("position.record_time").alias("written_at"),
        )
    )


def _resolve_plain_values(puts: DataFrame) -> DataFrame:
    """Return the latest effective write for each key.

    A conditional write depends on whether the previous value has expired, so effective writes form
    a chain starting at the base write. Each write has at most one outgoing edge, always to a later
    write, so the chain ends at the latest write in the base's connected component.
    """
    writes = stage(
        _drop_writes_before_base(
            puts, ~F.col("if_absent") & ~F.col("if_present"), "store_key"
        ).withColumns(
            {
                "node": F.col("position").cast("string"),
                "written_at": F.col("position.record_time"),
            }
        )
    )
    is_base = F.col("position") == F.col("base")
    if writes.where(~is_base).isEmpty():
        return writes.select("store_key", *_PLAIN_VALUE_COLUMNS)
    return (
        writes.join(
            connected_components(_link_next_effective_writes(writes)), "node", "left"
        )
        .groupBy("store_key", F.coalesce("component", "node"))
        .agg(
            F.max(F.struct("position", *_PLAIN_VALUE_COLUMNS)).alias("last"),
            F.max(is_base).alias("real"),
        )
        .where("real")
        .select("store_key", *(f"last.{name}" for name in _PLAIN_VALUE_COLUMNS))
    )


def _link_next_effective_writes(writes: DataFrame) -> DataFrame:
    """Build edges from each write ``a`` to the next effective write ``b``, assuming ``a`` took effect."""
    earliest_priority = -F.col("number")
    conditional_update = F.when(
        F.col("if_present"), F.struct(earliest_priority, "written_at", "node")
    )
    ordered = (
        Sequences.of(writes, ["store_key"], ["position"])
        .numbered("number")
        .running(
            maxima={"renewal": conditional_update}, inclusive=False, backwards=True
        )
        .rows()
    )
    conditional_inserts = ordered.where("if_absent").select(
        "store_key",
        "written_at",
        earliest_priority.alias("earliest"),
        F.col("node").alias("takeover"),
    )
    source_writes = ordered.select("store_key", "node", "expires_at", "renewal")
    updated_before_expiry = F.col("renewal.written_at") < F.col("expires_at")
    return as_of_join(
        source_writes,
        conditional_inserts,
        "store_key",
        "expires_at",
        ["written_at", "earliest"],
        forwards=True,
    ).select(
        F.col("node").alias("a"),
        F.when(updated_before_expiry, F.col("renewal.node"))
        .otherwise(F.col("takeover"))
        .alias("b"),
    )


@query
def store_replica_all_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's sorted sets and unexpired plain values after replaying the entire feed."""
    return reconstruct_store(Dataset(spark, data_dir).change_records())
