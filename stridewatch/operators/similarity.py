"""Edit-distance similarity self-join that uses segment signatures to avoid a cross join.

Split the shorter string into segments. ``k`` edits affect at most ``k`` segments, and the rest appear
unchanged in the longer string, shifted by any preceding insertions or deletions. Each string is
therefore indexed under every combination of ``k`` omitted segments, and probes the index with every
such combination and shift. No pair is missed, and only strings that match on all retained segments
are compared.
"""

import itertools
import json
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewatch.operators.joins import lookup_join
from stridewatch.session import get_shuffle_partitions
from stridewatch.sources.scratch import stage

# Retaining more segments produces more signatures per string but fewer false positives.
KEPT_SEGMENT_CHOICES = (1, 3, 6, 10, 18, 30)
SIGNATURES_PER_TASK = 2**20

# The probe string's extra length, and each segment's shift (None if the segment is omitted).
_Pattern = tuple[int, tuple[int | None, ...]]


def find_similar_pairs(
    df: DataFrame, block: str, text: str, max_edits: int
) -> DataFrame:
    """Return the distinct pairs in each block that are at most ``max_edits`` apart, with their ``distance``.

    Pairs are ordered so that ``text_a`` <= ``text_b``. Self-pairs are included.
    """
    texts = stage(
        df.select(F.col(block).alias("block"), F.col(text).alias("text")).distinct()
    )
    index_df, probe_df = (
        reduce(DataFrame.union, side)
        for side in zip(*iter_adaptive_signatures(texts, max_edits))
    )
    fuzzy_matches = (
        _find_candidate_pairs(index_df, probe_df)
        .where(
            (F.col("text") != F.col("partner"))
            & (F.levenshtein("text", "partner", max_edits) >= 0)
        )
        .select(
            F.col("block").alias(block),
            F.least("text", "partner").alias("text_a"),
            F.greatest("text", "partner").alias("text_b"),
        )
        .distinct()
        .withColumn("distance", F.levenshtein("text_a", "text_b", max_edits))
    )
    return fuzzy_matches.union(texts.select("block", "text", "text", F.lit(0)))


def iter_adaptive_signatures(
    texts: DataFrame, max_edits: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield index and probe signatures for the blocks at each segmentation level, coarsest first.

    A block moves to a finer level only while the comparisons saved outnumber the signatures
    added, so a skewed block adds no cost to the other blocks.
    """
    segment_counts = [num_kept + max_edits for num_kept in KEPT_SEGMENT_CHOICES]
    for num_segments, next_count in itertools.zip_longest(
        segment_counts, segment_counts[1:]
    ):
        patterns = _index_patterns(num_segments, max_edits), _probe_patterns(
            num_segments, max_edits
        )
        # Each row explodes into many signatures, so partition by output size rather than input size.
        texts = _repartition_by_signature_count(
            texts, texts.count() * len(patterns[1]), "block", "text"
        )
        skewed = next_count and _find_skewed_blocks(
            texts, patterns[0], len(_probe_patterns(next_count, max_edits))
        )
        if skewed is None or skewed.isEmpty():
            yield tuple(
                _build_signatures(texts, side_patterns) for side_patterns in patterns
            )
            return
        non_skewed = lookup_join(texts, skewed, "block", how="left_anti")
        yield tuple(
            _build_signatures(non_skewed, side_patterns) for side_patterns in patterns
        )
        texts = stage(lookup_join(texts, skewed, "block", how="left_semi"))


def _find_candidate_pairs(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Join each probe ``text`` to every indexed ``partner`` with the same signature and block.

    Force a sort-merge join: Spark estimates the signatures to be no larger than their source strings
    and would otherwise broadcast them.
    """
    keys = ["signature", "block"]
    num_signatures = probe_df.count()
    partners = _repartition_by_signature_count(
        index_df.withColumnRenamed("text", "partner"), num_signatures, *keys
    )
    return _repartition_by_signature_count(probe_df, num_signatures, *keys).join(
        partners.hint("merge"), keys
    )


def _repartition_by_signature_count(
    df: DataFrame, num_signatures: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` so that each task handles at most roughly ``SIGNATURES_PER_TASK`` signatures."""
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(num_signatures / SIGNATURES_PER_TASK),
    )
    return df.repartition(num_partitions, *keys)


def _find_skewed_blocks(
    texts: DataFrame, index_patterns: list[_Pattern], max_comparisons_per_text: int
) -> DataFrame:
    bucket_sizes = (
        _build_signatures(texts, index_patterns).groupBy("block", "signature").count()
    )
    comparisons_per_text = (
        F.sum(F.pow("count", 2)) / F.sum("count") * len(index_patterns)
    )
    blocks = bucket_sizes.groupBy("block").agg(
        comparisons_per_text.alias("comparisons")
    )
    return stage(
        blocks.where(F.col("comparisons") > max_comparisons_per_text).select("block")
    )


def _probe_patterns(num_segments: int, max_edits: int) -> list[_Pattern]:
    length_deltas = [
        deltas
        for deltas in itertools.product(
            range(-max_edits, max_edits + 1), repeat=max_edits
        )
        if sum(deltas) >= 0 and sum(map(abs, deltas)) <= max_edits
    ]
    patterns = []
    for omitted_segments in itertools.combinations(range(num_segments), max_edits):
        for deltas in length_deltas:
            delta_by_segment = dict(zip(omitted_segments, deltas))
            shifts = itertools.accumulate(
                delta_by_segment.get(segment, 0) for segment in range(num_segments)
            )
            masked_shifts = (
                None if segment in delta_by_segment else shift
                for segment, shift in enumerate(shifts)
            )
            patterns.append((sum(deltas), tuple(masked_shifts)))
    return list(dict.fromkeys(patterns))


def _index_patterns(num_segments: int, max_edits: int) -> list[_Pattern]:
    patterns = _probe_patterns(num_segments, max_edits)
    return [
        (length_delta, shifts)
        for length_delta, shifts in patterns
        if not length_delta and not any(shifts)
    ]


def _build_signatures(texts: DataFrame, patterns: list[_Pattern]) -> DataFrame:
    """Return one row per string and pattern, with a hash of the segments that the pattern retains."""
    num_segments = len(patterns[0][1])
    # Encode the thousands of patterns as JSON so the optimizer sees one literal, not one expression per number.
    patterns_json = json.dumps(
        [
            {"growth": length_delta, "shifts": shifts}
            for length_delta, shifts in patterns
        ]
    )
    patterns_array = F.from_json(
        F.lit(patterns_json), "array<struct<growth int, shifts array<int>>>"
    )
    length = F.col("length") - F.col("growth")
    bounds = [
        (length * segment / num_segments).cast("int")
        for segment in range(num_segments + 1)
    ]
    hash_inputs = []
    for segment, (start, end) in enumerate(itertools.pairwise(bounds)):
        shift = F.col("shifts")[segment]
        hash_inputs += [
            shift.isNull(),
            F.substring("text", start + shift + 1, end - start),
        ]
    return (
        texts.withColumn("length", F.length("text"))
        .select("*", F.inline(patterns_array))
        .where(length >= 0)
        .select(
            "block",
            "text",
            F.xxhash64("block", length, *hash_inputs).alias("signature"),
        )
    )
