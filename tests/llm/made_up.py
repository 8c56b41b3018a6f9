"""Helpers for building small test corpora. All words, people, numbers and credentials are synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row doc_key text_hash _key_hash content digest kept count size slot line lines removed words start "
    "score spans node serial data ids features label a.b"
).split() + ["two words"]


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase + "éñß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[Row]:
    """Return rows with null, blank and very long texts, null and duplicate IDs, and an exact duplicate row."""
    duplicate_row = (9005, generate_text("twice", 90))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, f"{generate_text('long', 30_000)}\n{'x' * 70_000}\n{'7' * 30_000}"),
        duplicate_row,
        duplicate_row,
        (9006, generate_text("shared id", 90)),
        (9006, "\U0001f600 \x00 " + generate_text("same id", 90)),
        (None, generate_text("no id", 90)),
        (None, None),
    ]


def corpus(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with several sources and extra columns to test name collisions."""
    source = F.nullif(F.concat(F.lit("source"), F.col("doc_id") % 3), F.lit("source2"))
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    docs = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select(
        "*",
        source.alias("source"),
        F.length("text").cast("long").alias("n_chars"),
        *extra_columns,
    )


def deduplicate_documents(rows: Iterable[Row]) -> list[tuple[int | None, str]]:
    return list(dict.fromkeys((doc_id, text or "") for doc_id, text in rows))


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
