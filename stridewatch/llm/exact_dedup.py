"""Exact deduplication using a three-stage salted aggregation, so no single task receives a whole duplicate group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    exclude_documents,
    drop_duplicate_rows,
)
from stridewatch.operators.joins import lookup_join, skew_join
from stridewatch.sources.scratch import stage

NUM_SALTS = 256

# Matches any run of ASCII whitespace except a single space, the common case, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``DOC_KEY_COLUMNS``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The
    smallest id in each group is kept. The digest only groups candidates: every stage compares the full text,
    so a hash collision cannot merge two groups. Texts with a unique digest skip the comparison.

    Null text is treated as empty, and there is no length limit. A null id is kept only if its group has no
    other id. Duplicate rows are all counted, and rows in a group with the same id get the same ``kept`` flag.
    Empty input produces no rows, and other columns are ignored.
    """
    normalized_text = F.regexp_replace("text", _WHITESPACE_PATTERN, " ")
    normalized = select_keyed_text(docs).select(
        "doc_id", *DOC_KEY_COLUMNS, normalized_text.alias("content")
    )
    normalized = normalized.withColumn("digest", digest(F.col("content")))
    digests = stage(normalized.drop("content"))
    duplicate_digests = digests.groupBy("digest").count().where("count > 1")
    with_counts = stage(skew_join(digests, duplicate_digests, "digest", how="left"))

    candidates = stage(
        lookup_join(
            normalized,
            with_counts.where("count > 1").select(*DOC_KEY_COLUMNS),
            *DOC_KEY_COLUMNS,
            how="left_semi"
        )
    )
    grouped = skew_join(
        candidates, _aggregate_duplicate_groups(candidates, salts), "digest", "content"
    ).drop("content")
    singletons = with_counts.where(F.isnull("count")).select(
        *digests.columns,
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size")
    )
    return singletons.unionByName(grouped).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all input columns. Duplicate rows appear once."""
    docs = drop_duplicate_rows(docs)
    return exclude_documents(docs, find_exact_duplicates(docs).where("NOT kept"))


def _aggregate_duplicate_groups(candidates: DataFrame, salts: int) -> DataFrame:
    """Return the minimum id and row count for each distinct ``content`` value.

    The salt is constant within a partition, so the map side of the first aggregation emits each value
    once per partition. Its reduce side merges the salted groups, and the second aggregation combines at
    most ``salts`` partial results per value.
    """
    return (
        candidates.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
