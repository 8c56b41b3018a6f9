"""Exact deduplication of long substrings using sharded suffix arrays.

A corpus-wide suffix array would not fit in one task, and arbitrary sharding would miss cross-shard
matches. Sharding is therefore content-defined: texts are split into fragments such that equal windows
share an anchor (see ``anchors``), and fragments are partitioned by anchor. Fragments whose anchor occurs
only once cannot match and are skipped, and identical fragments are deduplicated into one weighted row.
A hot anchor with too many distinct fragments, such as at the boundary of a frequent passage, is split
recursively with longer anchors. At the last level the anchor is the whole window, so no skew remains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.llm.anchors import WORD_BYTES, split_into_fragments
from stridewatch.llm.batches import to_ragged_bytes, concat_ranges, slices
from stridewatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    drop_duplicate_rows,
)
from stridewatch.llm.suffix_array import build_plcp_array, build_suffix_array
from stridewatch.operators.joins import lookup_join, skew_join
from stridewatch.session import get_shuffle_partitions
from stridewatch.sources.scratch import stage

SHARD_BYTES = 2**21
MAX_FRAGMENTS_PER_ANCHOR = 2048

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_SEPARATOR = b"\xff"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_fragments_per_anchor: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicate substring of at least ``min_bytes`` bytes.

    Returns each document's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start`` and exclusive
    ``end``) and ``kept`` bytes, which may end mid-character. All occurrences are removed, including
    overlapping ones and repeats within a document. Matches never span document boundaries.

    Null, empty and short texts are unchanged, and long texts are searched in full. Duplicate rows count as
    one document and do not match each other. Ids only label the output, so they may be null or non-unique.
    Empty input produces empty output, and other columns are ignored.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"A repeat must have at least {WORD_BYTES} bytes.")
    texts_df = select_keyed_text(drop_duplicate_rows(docs)).select(
        "doc_id", *DOC_KEY_COLUMNS, F.col("text").cast("binary").alias("data")
    )
    weighted_df = texts_df.select(
        *DOC_KEY_COLUMNS, "data", F.lit(1).cast("long").alias("copies")
    )
    runs_df = _find_duplicate_windows(
        weighted_df,
        min_bytes,
        max(WORD_BYTES, min_bytes // 4),
        max_fragments_per_anchor,
    )
    byte_span = F.struct(
        F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end")
    )
    spans_df = runs_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.array_sort(F.collect_list(byte_span)).alias("covered")
    )
    spans_df = spans_df.select(
        *DOC_KEY_COLUMNS, _merged(F.col("covered")).alias("spans")
    )
    annotated_df = lookup_join(
        texts_df, spans_df, *DOC_KEY_COLUMNS, how="left"
    ).withColumn("spans", F.coalesce("spans", F.array()))
    return annotated_df.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("data"), F.col("spans")).alias("kept"),
    )


def _find_duplicate_windows(
    texts_df: DataFrame, window_bytes: int, anchor_bytes: int, max_fragments: int
) -> DataFrame:
    """Return runs of windows, from ``first`` to ``last``, that occur more than once, counting ``copies``."""
    fragments_df = stage(_build_fragments(texts_df, window_bytes, anchor_bytes))
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("long"))
    repeated_anchors_df = (
        fragments_df.groupBy("anchor")
        .agg(occurrences.alias("occurrences"))
        .where("occurrences > 1")
    )
    candidates_df = stage(
        skew_join(
            fragments_df,
            repeated_anchors_df.select("anchor"),
            "anchor",
            how="left_semi",
        )
    )

    distinct_df = candidates_df.groupBy("anchor", *_DIGEST_COLUMNS, "windows").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("place"),
    )
    distinct_df = stage(distinct_df.select("*", "place.*").drop("place"))
    is_hot = (F.col("count") > max_fragments) & F.lit(anchor_bytes < window_bytes)
    hot_anchors_df = stage(
        distinct_df.groupBy("anchor").count().where(is_hot).select("anchor")
    )

    unskewed_df, skewed_df = (
        skew_join(distinct_df, hot_anchors_df, "anchor", how=how)
        for how in ("left_anti", "left_semi")
    )
    runs_df = stage(
        _search_shards(
            _extract_fragment_data(
                skew_join(texts_df.drop("copies"), unskewed_df, *DOC_KEY_COLUMNS),
                window_bytes,
            ),
            window_bytes,
        )
    )
    if not hot_anchors_df.isEmpty():
        skewed_df = _extract_fragment_data(
            lookup_join(texts_df.drop("copies"), skewed_df, *DOC_KEY_COLUMNS),
            window_bytes,
        )
        skewed_texts_df = stage(
            skewed_df.select(*_DIGEST_COLUMNS, "data", "copies").toDF(
                *DOC_KEY_COLUMNS, "data", "copies"
            )
        )
        skewed_runs_df = _find_duplicate_windows(
            skewed_texts_df,
            window_bytes,
            window_bytes - (window_bytes - anchor_bytes) // 8,
            max_fragments,
        )
        runs_df = runs_df.unionByName(skewed_runs_df.toDF(*runs_df.columns))
    return skew_join(candidates_df, runs_df, *_DIGEST_COLUMNS).select(
        *DOC_KEY_COLUMNS,
        *((F.col("start") + F.col(bound)).alias(bound) for bound in ("first", "last")),
    )


def _build_fragments(
    texts_df: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["data"])
        ):
            fragments = split_into_fragments(chunk["data"], window_bytes, anchor_bytes)
            row_indices, digests = fragments.pop("row"), fragments.pop("digest")
            doc_columns = {
                name: chunk[name].take(row_indices)
                for name in (*DOC_KEY_COLUMNS, "copies")
            }
            yield pa.record_batch(
                doc_columns | fragments | dict(zip(_DIGEST_COLUMNS, digests.T))
            )

    return texts_df.where(F.length("data") >= window_bytes).mapInArrow(
        split_texts,
        "doc_key long, text_hash long, copies long, start long, windows long, anchor long, recurs boolean, "
        "digest_high long, digest_low long",
    )


def _extract_fragment_data(joined_df: DataFrame, window_bytes: int) -> DataFrame:
    """Extract each fragment's ``data`` from the text of its representative occurrence."""
    data = F.substring("data", F.col("start") + 1, F.col("windows") + window_bytes - 1)
    return joined_df.select("anchor", *_DIGEST_COLUMNS, "copies", data.alias("data"))


def _search_shards(fragments_df: DataFrame, window_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            yield _find_duplicates_in_shard(shard, window_bytes)

    partitioned_df = fragments_df.repartition(
        get_shuffle_partitions(fragments_df.sparkSession), "anchor"
    )
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        search_partition, "digest_high long, digest_low long, first long, last long"
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted fragments into shards of about ``SHARD_BYTES``, keeping each anchor in one shard."""
    buffered = []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["data"], SHARD_BYTES // 4)
    ):
        buffered.append(chunk)
        if (
            sum(buffered_chunk["data"].nbytes for buffered_chunk in buffered)
            >= SHARD_BYTES
        ):
            shard = pa.concat_batches(buffered)
            anchors = shard["anchor"].to_numpy()
            last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
            buffered = [shard[last_anchor_start:]]
            yield shard[:last_anchor_start]
    if buffered:
        yield pa.concat_batches(buffered)


def _find_duplicates_in_shard(
    shard: pa.RecordBatch, window_bytes: int
) -> pa.RecordBatch:
    """Find runs of duplicate windows by grouping adjacent sorted suffixes that share a ``window_bytes`` prefix."""
    data, offsets = to_ragged_bytes(
        pc.binary_join_element_wise(shard["data"].cast(pa.binary()), b"", _SEPARATOR)
    )
    window_counts = np.diff(offsets) - len(_SEPARATOR) - window_bytes + 1
    weights = np.zeros(len(data), np.int8)
    weights[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2), window_counts
    )

    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        (build_plcp_array(data, suffix_array) < window_bytes)[suffix_array]
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = (np.bincount(group_ids, weights[suffix_array]) > 1)[
        group_ids
    ]

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate & (weights > 0), prepend=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    runs = {
        "first": starts - offsets[row_indices],
        "last": stops - 1 - offsets[row_indices],
    }
    return pa.record_batch(
        {name: shard[name].take(row_indices) for name in _DIGEST_COLUMNS} | runs
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        opening_spans,
        closing_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    # Casts between binary and string preserve every byte, so the segments need not be valid UTF-8.
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
