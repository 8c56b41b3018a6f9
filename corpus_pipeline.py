"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage
except the last preserves its input schema. The operators live in ``stridewatch.llm``; see their
docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.llm.corpus import read_table
from stridewatch.llm.decontamination import drop_contaminated
from stridewatch.llm.line_dedup import drop_duplicate_lines
from stridewatch.llm.near_dedup import drop_near_duplicates
from stridewatch.llm.packing import pack_documents
from stridewatch.llm.quality import (
    drop_low_quality,
    train_quality_model,
    filter_training_labels,
)
from stridewatch.session import release_memory
from stridewatch.sources.files import Folder
from stridewatch.sources.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_cleanup(apply: Stage) -> Stage:
    """Release the previous stage's memory before a stage runs. This is safe as stages share only files."""

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory(spark)
        return apply(spark, docs, sf_dir)

    return wrapper


@_with_cleanup
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    labels = filter_training_labels(read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, train_quality_model(docs, labels))


@_with_cleanup
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence and drop documents this empties. Duplicate rows are kept once."""
    return drop_duplicate_lines(docs)


@_with_cleanup
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words never match."""
    return drop_near_duplicates(docs)


@_with_cleanup
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_cleanup
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with token ids and a checksum.

    An empty text yields a single separator token.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared scratch space.

    A stage's temporary tables and intermediate input are deleted as soon as its output is written.
    """
    output_dir = Folder(spark, create_scratch_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage_fn in STAGES:
        stage_dir = (output_dir / name).create()
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(f"{stage_dir.path}/rows")
        previous_dir = stage_dir
    return docs
