"""Parse and encode the change feed, which has one JSON envelope per write to the key-value store.

All functions support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridewatch import schemas
from stridewatch.functions.numbers import is_finite
from stridewatch.functions.payloads import evaluate_once, parse_json_fields
from stridewatch.functions.text import as_number, decode_base64, encode_base64

ENTRY_ORDER = (*schemas.LOG_ORDER, "pos")


def payload() -> Column:
    """Cast the record value to a string for Spark's JSON functions, which read invalid bytes as U+FFFD."""
    return F.col("record_value").cast("string")


def parse_envelopes(records: DataFrame, *fields: str) -> DataFrame:
    """Add the given envelope fields (default: all) without decoding. Malformed records yield nulls."""
    schema = (
        StructType([schemas.ENVELOPE[name] for name in fields])
        if fields
        else schemas.ENVELOPE
    )
    return records.select("*", parse_json_fields(payload(), schema))


def store_key() -> Column:
    """Return the decoded key that an envelope writes to."""
    return decode_base64(F.col("key"))


def first_element() -> Column:
    """Return the base64 member of an envelope's first entry, or null if there is none."""
    return F.get("zSetEntries", 0)["element"]


def first_member() -> Column:
    """Return the decoded member of an envelope's first entry."""
    return decode_base64(first_element())


def entries(records: DataFrame) -> DataFrame:
    """Return ``pos``, ``set_key``, ``member`` and ``score`` for each entry with a decodable member."""
    decoded = evaluate_once(
        member=decode_base64(F.col("entry.element")),
        score=as_number(F.col("entry.score")),
    )
    return (
        parse_envelopes(records, "key", "zSetEntries")
        .select(*schemas.LOG_ORDER, "zSetEntries", evaluate_once(set_key=store_key()))
        .select(
            *schemas.LOG_ORDER,
            "set_key",
            F.posexplode("zSetEntries").alias("pos", "entry")
        )
        .select(*ENTRY_ORDER, "set_key", decoded)
        .where(F.col("member").isNotNull())
    )


def extract_set_adds(records: DataFrame) -> DataFrame:
    """Return the sorted-set adds: entries with a key and a numeric score."""
    return entries(records).dropna(subset=["set_key", "score"])


def encode_envelopes(writes: DataFrame) -> DataFrame:
    """Serialize each write (``set_key``, ``entries``) to a JSON envelope in ``value`` and add ``entry_count``.

    Drops writes without a key, and entries that lack a member or a finite score.
    """
    valid_entries = F.filter(
        "entries", lambda e: e["member"].isNotNull() & is_finite(e["score"])
    )
    encoded_entries = F.transform(
        valid_entries,
        lambda e: F.struct(
            encode_base64(e["member"]).alias("element"), e["score"].alias("score")
        ),
    )
    # Match the connector's fields and field order for a plain add. It sends the entries under both spellings.
    envelope = F.struct(
        encode_base64(F.col("set_key")).alias("key"),
        F.lit("NONE").alias("existType"),
        F.lit(False).alias("ch"),
        F.lit(False).alias("incr"),
        F.col("_entries").alias("zSetEntries"),
        F.col("_entries").alias("zsetEntries"),
    )
    return (
        writes.where(F.col("set_key").isNotNull())
        .withColumn("_entries", F.coalesce(encoded_entries, F.array()))
        .withColumns(
            {"entry_count": F.array_size("_entries"), "value": F.to_json(envelope)}
        )
        .drop("_entries")
    )
