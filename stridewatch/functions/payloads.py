"""Parse and serialize JSON payloads.

Spark pushes a filter on a parsed field below the projection that parses it, which repeats the parse
for every field tested. Predicates cannot be pushed down through a generator, so ``parse_json_fields`` and
``evaluate_once`` are single-row generators. Use at most one of them per ``select``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spark copies the raw input into this field if any part of it fails to parse.
_CORRUPT_RECORD_FIELD = StructField("_suspect", StringType())
_JSON_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}


def parse_json_fields(text: Column, schema: StructType, *aliases: str) -> Column:
    """Parse a JSON object into one column per schema field, renamed to ``aliases`` if given.

    Missing fields and fields of the wrong type are null. If the input is not an object, all fields are null.
    """

    def null_if_malformed(parsed: Column) -> Column:
        # Spark returns partial results for some truncated JSON, just as it does for a type mismatch.
        corrupt = parsed[_CORRUPT_RECORD_FIELD.name]
        return F.when(
            corrupt.isNull() | is_json_object(corrupt),
            parsed.dropFields(_CORRUPT_RECORD_FIELD.name),
        )

    parsed = F.from_json(
        text, StructType([*schema, _CORRUPT_RECORD_FIELD]), _JSON_PARSE_OPTIONS
    )
    return F.inline(F.transform(F.array(parsed), null_if_malformed)).alias(
        *(aliases or schema.names)
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that downstream filters do not recompute them."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def is_json_object(text: Column, *parsed_fields: str) -> Column:
    """Check whether the text is a JSON object, skipping the parse if any of ``parsed_fields`` is non-null."""
    clean_parse = F.struct(F.lit(None).cast("string").alias(_CORRUPT_RECORD_FIELD.name))
    is_object = F.from_json(
        text, StructType([_CORRUPT_RECORD_FIELD]), _JSON_PARSE_OPTIONS
    ).eqNullSafe(clean_parse)
    for field in parsed_fields:
        is_object = F.col(field).isNotNull() | is_object
    return is_object


def to_keyed_json(df: DataFrame, key: str) -> DataFrame:
    """Serialize rows to messages with one column as ``key`` and all non-null columns as the JSON ``value``."""
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"}).alias("value"),
    )
