"""Document schema conventions and helpers for joining operator results back to the corpus.

A corpus has an integer ``doc_id`` and a ``text``. Operators read no other column unless documented,
so extra columns may have any name. Null text is treated as empty, and null ids sort last.
Rows with the same id but different text are distinct documents, identified by ``DOC_KEY_COLUMNS``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.operators.joins import lookup_join
from stridewatch.sources.scratch import stage

DOC_KEY_COLUMNS = ("doc_key", "text_hash")

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_keyed_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text``, ``DOC_KEY_COLUMNS`` and any ``extra_columns``."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("doc_key"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *extra_columns,
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and the original ``row``, nested in a struct to avoid name collisions."""
    return select_keyed_text(docs, F.struct("*").alias("row")).select(
        *DOC_KEY_COLUMNS, "row"
    )


def drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. The text column is not read if the ids are unique."""
    if docs.select("doc_id").groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return stage(
        select_keyed_rows(docs).dropDuplicates(list(DOC_KEY_COLUMNS)).select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``DOC_KEY_COLUMNS``, preserving all input columns."""
    return lookup_join(
        select_keyed_rows(docs),
        excluded.select(*DOC_KEY_COLUMNS),
        *DOC_KEY_COLUMNS,
        how="left_anti",
    ).select("row.*")
