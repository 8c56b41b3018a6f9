"""Erase long-inactive customers while leaving all other customers' data unchanged.

Identifiers are normalized before comparison. Risk events, feed messages and steps are identified by
``customer``. A set member is identified by its ``email`` and ``customer`` if it is a JSON object, and by
its full text otherwise. Rows that reference an erased customer are deleted. An envelope may cover several
customers, so it is retained and only the matching entries are replaced with null.
"""

import json
import re
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.catalog import query
from stridewatch.functions.payloads import is_json_object, parse_json_fields
from stridewatch.functions.text import decode_base64, folded
from stridewatch.functions.times import moment
from stridewatch.operators.joins import lookup_join
from stridewatch.records.changes import payload
from stridewatch.records.customers import profile_writes
from stridewatch.schemas import RECORD_ID
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import create_scratch_folder, stage

COUNT_COLUMNS = (
    "risk_records",
    "feed_records",
    "step_rows",
    "change_records",
    "dump_members",
)

_OWNER_SCHEMA = schemas.struct_of(email=schemas.TEXT, customer=schemas.TEXT)
# Matches a double- or single-quoted string (Spark accepts both), a bracket, or any other value.
_JSON_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|[][{}]|[^][{}\s,:]+"""
)


def erase_lapsed(
    spark: SparkSession, data: Dataset, output_dir: str, cutoff: datetime
) -> DataFrame:
    """Write the five tables to a new directory, excluding customers last seen before the cutoff.

    Returns each erased customer with the number of rows that referenced them in each table. Reads the
    output back and raises ``RuntimeError`` if it still references an erased customer.
    """
    row_tables = _extract_row_identifiers(data)
    entries = stage(_extract_entry_identifiers(data))
    members = stage(_extract_member_identifiers(data))
    activity_dfs = (
        row_tables["risk_topic"].select("name", "record_time"),
        row_tables["step_events"].select("name", "ts"),
        profile_writes(data.change_records()).select(
            folded(F.col("email")), "record_time"
        ),
    )
    last_seen = (
        reduce(DataFrame.union, activity_dfs)
        .groupBy("name")
        .agg(F.max("record_time").alias("last_seen_at"))
    )
    lapsed = stage(
        last_seen.where(
            (F.col("name") != "") & (F.col("last_seen_at") < moment(cutoff))
        )
    )
    lapsed_ids = lapsed.select("name")

    outputs = {
        table: lookup_join(df, lapsed_ids, "name", how="left_anti").drop("name")
        for table, df in row_tables.items()
    }
    members_to_erase = lookup_join(members, lapsed_ids, "name").select(
        "set_key", "member"
    )
    outputs["set_dump"] = lookup_join(
        data.set_dump(), members_to_erase, "set_key", "member", how="left_anti"
    )
    outputs["change_topic"] = _erase_entries(
        data.change_records(), lookup_join(entries, lapsed_ids, "name")
    )
    for table, output_df in outputs.items():
        output_df.write.parquet(f"{output_dir}/{table}.parquet")

    written = Dataset(spark, output_dir)
    remaining_refs = _count_references(
        _extract_row_identifiers(written),
        _extract_entry_identifiers(written),
        _extract_member_identifiers(written),
    ).join(lapsed_ids, "name")
    if not remaining_refs.isEmpty():
        raise RuntimeError(f"The copies in {output_dir} still name erased customers.")
    return lapsed.join(
        _count_references(row_tables, entries, members), "name"
    ).withColumnRenamed("name", "customer")


def _extract_row_identifiers(data: Dataset) -> dict[str, DataFrame]:
    """Return the tables with one customer per row, adding the normalized identifier as ``name``."""
    identifier = folded(F.col("customer"))
    customer = parse_json_fields(payload(), schemas.struct_of(customer=schemas.TEXT))
    return {
        "risk_topic": data.risk_records()
        .select("*", customer)
        .withColumn("name", identifier)
        .drop("customer"),
        "feed_topic": data.feed_records()
        .select("*", customer)
        .withColumn("name", identifier)
        .drop("customer"),
        "step_events": data.step_events().withColumn("name", identifier),
    }


def _extract_entry_identifiers(data: Dataset) -> DataFrame:
    """Return one row per change record ``entry`` (as ``list:position``) and identifier (``name``)."""
    main_field, copy_field = schemas.BOTH_ENTRY_LISTS.names
    entry_lists = F.create_map(
        F.lit(main_field),
        F.col("main.element"),
        F.lit(copy_field),
        F.col("copy.element"),
    )
    elements = (
        data.change_records()
        .select(
            *RECORD_ID,
            parse_json_fields(payload(), schemas.BOTH_ENTRY_LISTS, "main", "copy"),
        )
        .select(*RECORD_ID, F.explode(entry_lists).alias("list", "elements"))
        .select(*RECORD_ID, "list", F.posexplode("elements").alias("pos", "element"))
    )
    identified = _with_identifiers(
        elements.withColumn("member", decode_base64(F.col("element")))
    )
    return identified.select(
        *RECORD_ID, F.concat_ws(":", "list", "pos").alias("entry"), "name"
    )


def _extract_member_identifiers(data: Dataset) -> DataFrame:
    return _with_identifiers(data.set_dump()).select("set_key", "member", "name")


def _with_identifiers(members: DataFrame) -> DataFrame:
    # Skip parsing the many plain-text members, each of which would raise an expensive JSON parser exception.
    json_candidate = F.when(F.col("member").contains("{"), F.col("member"))
    owner_ids = F.array(*(folded(F.col(field)) for field in _OWNER_SCHEMA.names))
    identifiers = F.when(
        is_json_object(json_candidate, *_OWNER_SCHEMA.names),
        F.array_distinct(owner_ids),
    )
    parsed = members.select("*", parse_json_fields(json_candidate, _OWNER_SCHEMA))
    return parsed.withColumn(
        "name", F.explode(identifiers.otherwise(F.array(folded(F.col("member")))))
    )


def _count_references(
    row_tables: dict[str, DataFrame], entries: DataFrame, members: DataFrame
) -> DataFrame:
    """Count the rows in each table that reference each identifier."""
    tables = (*row_tables.values(), entries.drop("entry").distinct(), members)
    tagged = (
        table.select("name", F.lit(column).alias("counts_as"))
        for table, column in zip(tables, COUNT_COLUMNS)
    )
    totals = (
        F.count_if(F.col("counts_as") == column).alias(column)
        for column in COUNT_COLUMNS
    )
    return reduce(DataFrame.union, tagged).groupBy("name").agg(*totals)


def _erase_entries(change_records: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace the given entries with null. Only the affected records go through the Python UDF."""
    entries_to_erase = stage(
        entries.groupBy(*RECORD_ID).agg(F.collect_set("entry").alias("entries"))
    )
    redacted = lookup_join(change_records, entries_to_erase, *RECORD_ID).withColumn(
        "record_value", _nullify_entries()
    )
    unchanged = lookup_join(
        change_records, entries_to_erase.drop("entries"), *RECORD_ID, how="left_anti"
    )
    return unchanged.unionByName(redacted.drop("entries")).select(
        change_records.columns
    )


def _nullify_entries() -> Column:
    """Return the envelope with the listed ``entries`` replaced by null.

    Edits the raw JSON text, because parsing and reserializing it would alter other bytes.
    """

    def iter_item_spans(text: str, bracket_pos: int) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of a JSON array's items, or of an object's keys and values."""
        depth = 0
        for token in _JSON_TOKEN_PATTERN.finditer(text, bracket_pos + 1):
            if depth == 0:
                start = token.start()
            depth += (token[0] in "[{") - (token[0] in "]}")
            if depth < 0:
                return
            if depth == 0:
                yield start, token.end()

    def unquote(key: str) -> str:
        return json.loads(key) if key.startswith('"') else key[1:-1]

    def redact_envelope(value: bytes, entries: list[str]) -> bytes:
        text = value.decode(errors="surrogateescape")
        entries_to_erase = set(entries)
        field_spans = list(iter_item_spans(text, text.index("{")))
        spans_to_erase = [
            span
            for key_span, (start, _) in zip(field_spans[::2], field_spans[1::2])
            if text[start] == "["
            for pos, span in enumerate(iter_item_spans(text, start))
            if f"{unquote(text[slice(*key_span)])}:{pos}" in entries_to_erase
        ]
        bounds = [0, *(bound for span in spans_to_erase for bound in span), len(text)]
        return "null".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])).encode(
            errors="surrogateescape"
        )

    @F.pandas_udf("binary")
    def redact_envelopes_udf(values: pd.Series, entries: pd.Series) -> pd.Series:
        return values.combine(entries, redact_envelope)

    return redact_envelopes_udf("record_value", "entries")


@query
def erase_lapsed_customers(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Erase customers last seen before the cutoff from a copy of the data and report affected rows per table."""
    return erase_lapsed(
        spark, Dataset(spark, data_dir), create_scratch_folder(spark), cutoff
    )
