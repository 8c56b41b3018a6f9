"""Reports that run each operator with production settings on a directory of ``<table>.parquet`` tables.

Reports contain digests instead of full text, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.llm.corpus import read_table, text_or_empty
from stridewatch.llm.decontamination import flag_contaminated
from stridewatch.llm.exact_dedup import find_exact_duplicates
from stridewatch.llm.line_dedup import dedup_lines
from stridewatch.llm.minhash import SimilarityConfig
from stridewatch.llm.near_dedup import find_near_duplicates
from stridewatch.llm.packing import pack_documents
from stridewatch.llm.pii import detect_pii
from stridewatch.llm.pii_kinds import STRICT_RECOGNIZERS
from stridewatch.llm.quality import (
    MIN_SCORE,
    is_held_out,
    quality_score,
    train_quality_model,
    filter_training_labels,
)
from stridewatch.llm.sharding import assign_shards, stored_size
from stridewatch.llm.substring_dedup import remove_duplicate_substrings
from stridewatch.llm.warc import index_records, read_archives, write_archives
from stridewatch.sources.scratch import create_scratch_folder, stage

NUM_SHARDS = 24


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report which lines they duplicate."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("removed").cast("long").alias("n_removed"),
        F.size(F.array_remove("removed.distance", 0)).cast("long").alias("n_near"),
        F.to_json("removed").alias("removed"),
        "text",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(entity_type: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == entity_type))
            .cast("long")
            .alias(f"n_{entity_type}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(recognizer.name) for recognizer in STRICT_RECOGNIZERS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed 1,024-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 400 bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without labels from the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, filter_training_labels(read_table(spark, data_dir, "labels"))
    )
    scores = docs.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and list the records. Fail on a corrupt record."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), f"{create_scratch_folder(spark)}/archives"
    )
    error_message = F.concat_ws(": ", "path", "offset", "problem")
    return (
        index_records(read_archives(archives))
        .where(F.isnull(F.assert_true(F.isnull("problem"), error_message)))
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, without shuffling text."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(stage(doc_sizes), NUM_SHARDS, F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using four-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that contaminate each document and whether it is kept for training."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("item_ids"),
        "similarity",
        (~F.col("contaminated")).alias("kept"),
    )


REPORTS = (
    deduplicated_lines,
    personal_data,
    packed_pieces,
    repeated_passages,
    quality_scores,
    exact_copy_groups,
    archived_pages,
    balanced_shards,
    near_copy_groups,
    benchmark_leaks,
)
