"""Edit-distance similarity self-join on lines, using segment partitioning (Li, Deng, Wang and Feng, 2011).

Each line is indexed by ``max_edits + 1`` disjoint segments. By the pigeonhole principle, one segment must be
unedited, with no more edits before it than there are segments before it, and likewise after it. A line that
is at least as long can therefore find its matches by probing the index with a few of its own substrings.
Lines of similar length share a segment width, so one probe covers all candidate lengths.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.functions.payloads import evaluate_once
from stridewatch.llm.edit_distance import banded_edit_distance, common_prefix_length
from stridewatch.operators.joins import lookup_join, skew_join
from stridewatch.sources.scratch import stage

MAX_BUCKET_LINES = 16
BLOCK_LINES = 256

_WIDTH_BITS = 5
_PIVOT_CANDIDATES = 12
_LINE_COLUMNS = ("line", "digest", "length", "parities")
# Parity bitmap of character counts. A substitution flips two of these bits and an insertion flips one.
_PARITIES_SQL = "aggregate(split(line, ''), 0L, (bits, c) -> IF(c = '', bits, bits ^ shiftleft(1L, ascii(c) % 64)))"


def line_digest(line: Column) -> Column:
    return F.unhex(F.substring(F.sha2(line, 256), 1, 32))


def find_similar_lines(
    lines: DataFrame,
    max_edits: int,
    max_bucket_lines: int = MAX_BUCKET_LINES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return each pair of distinct lines within ``max_edits`` once, as digests ``a`` and ``b`` plus ``distance``.

    Duplicate lines count once, and nulls are ignored. A segment bucket with more than ``max_bucket_lines``
    lines on both the index and probe sides is split, first by where the lines diverge and then by the text
    that differs. If either side is smaller, the pair count is already linear in the number of lines. Buckets
    that remain large are spread across tasks in blocks of ``block_lines``. None of these steps loses a pair.
    """
    candidates = _find_candidate_lines(lines.select("line").dropna(), max_edits)
    entries = _explode_segments(candidates, "line", max_edits).withColumn(
        "probing", F.lit(True)
    )
    entries = _filter_candidate_buckets(entries)
    small_buckets = []
    is_oversized = F.least("index_size", "probe_size") > max_bucket_lines
    for split in (_split_by_pivot_divergence, _split_by_trimmed_text):
        oversized = entries.where(is_oversized).drop("index_size", "probe_size")
        if oversized.isEmpty():
            break
        small_buckets.append(entries.where(~is_oversized))
        entries = _filter_candidate_buckets(split(oversized, max_edits))
    entries = reduce(DataFrame.unionByName, small_buckets, entries)

    def build_line_struct(name: str) -> Column:
        return F.struct(*_LINE_COLUMNS).alias(name)

    num_blocks = F.ceil(F.col("index_size") / block_lines)
    block_id = F.pmod(F.xxhash64("digest"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    index = entries.where("indexed").select(
        "key", block_id.alias("block"), build_line_struct("a")
    )
    probes = entries.where("probing").select(
        "key", all_block_ids.alias("block"), build_line_struct("b")
    )
    length_diff = F.col("b.length") - F.col("a.length")
    is_ordered = length_diff.between(1, max_edits) | (
        (length_diff == 0) & (F.col("a.digest") < F.col("b.digest"))
    )
    distance = banded_edit_distance(F.col("a.line"), F.col("b.line"), max_edits)
    return (
        skew_join(probes, index, "key", "block")
        .where(
            is_ordered
            & (
                F.expr("bit_count(a.parities ^ b.parities)")
                <= 2 * max_edits - length_diff
            )
        )
        .select(
            F.col("a.digest").alias("a"),
            F.col("b.digest").alias("b"),
            evaluate_once(distance=distance),
        )
        .where(F.col("distance") <= max_edits)
        .distinct()
    )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct lines that share a segment key with another line. The search shuffles hashes, not text."""
    lines = lines.withColumn("tag", F.xxhash64("line"))
    keys = stage(_explode_segments(lines, "line", max_edits).select("key", "tag"))
    shared_keys = (
        keys.groupBy("key")
        .agg((F.min("tag") != F.max("tag")).alias("shared"))
        .where("shared")
    )
    candidate_hashes = (
        lookup_join(keys, shared_keys.select("key"), "key", how="left_semi")
        .select("tag")
        .distinct()
    )
    candidates = (
        lookup_join(lines, candidate_hashes, "tag", how="left_semi")
        .select("line")
        .distinct()
    )
    enriched = candidates.select(
        "line", line_digest(F.col("line")), F.length("line"), F.expr(_PARITIES_SQL)
    )
    return stage(enriched.toDF(*_LINE_COLUMNS))


def _explode_segments(df: DataFrame, column: str, max_edits: int) -> DataFrame:
    """Return one row per probe substring, with its ``key``, ``start``, ``width`` and ``indexed`` flag.

    The last segment is aligned with the end of the text, so like the first it never shifts.
    """
    size, width = F.col("size"), F.col("width")
    segment_shifts = [
        (i, shift)
        for i in range(max_edits)
        for shift in range(-min(i, max_edits - i), i + 1)
    ]
    segments = (
        F.struct(
            F.lit(segment).alias("segment"),
            (size - width if segment == max_edits else segment * width + shift).alias(
                "start"
            ),
            (F.lit(shift == 0) & (F.col("width_no") == 0)).alias("indexed"),
        )
        for segment, shift in [*segment_shifts, (max_edits, 0)]
    )
    widths = F.array(
        *(_segment_width(length, max_edits) for length in (size, size - max_edits))
    )
    key = F.xxhash64(width, "segment", F.substring(column, F.col("start") + 1, width))
    return (
        df.withColumn("size", F.length(column))
        .select("*", F.posexplode(F.array_distinct(widths)).alias("width_no", "width"))
        .select("*", F.inline(F.array(*segments)))
        .select(*df.columns, key.alias("key"), "start", "width", "indexed")
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return ``length / (max_edits + 1)``, rounded down to its ``_WIDTH_BITS`` most significant bits."""
    width = (length / (max_edits + 1)).cast("int")
    return width - width % F.pow(
        2, F.greatest(F.length(F.bin(width)) - _WIDTH_BITS, F.lit(0))
    ).cast("int")


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket can produce a pair, adding the bucket's ``index_size`` and ``probe_size``."""
    entries = entries.where("indexed OR probing")
    has_pairs = (F.count("*") > 1) & F.bool_or("probing") & F.bool_or("indexed")
    buckets = entries.groupBy("key").agg(
        has_pairs.alias("is_live"),
        F.count_if("indexed").alias("index_size"),
        F.count_if("probing").alias("probe_size"),
    )
    return stage(lookup_join(entries, buckets.where("is_live").drop("is_live"), "key"))


def _split_by_pivot_divergence(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split each bucket by the offset where its lines first differ from a representative line, the pivot.

    A line is divergent if it cannot match the pivot within ``max_edits`` over one window from that offset. It
    cannot be similar to a line that agrees with the pivot that far. Two divergent lines are therefore compared
    only if they diverge in the same window, or if one diverges in the next window and the other can match the
    pivot up to its start. Non-divergent lines are compared with every line.
    """
    window_size = 4 * max_edits + 1
    sampled_lines = (
        F.min_by("line", F.xxhash64("digest", F.lit(seed)))
        for seed in range(_PIVOT_CANDIDATES)
    )

    def score_pivot(line: Column) -> Column:
        prefix_overlap = F.aggregate(
            "drawn",
            F.lit(0.0),
            lambda acc, other: acc + common_prefix_length(line, other),
        )
        return F.struct(prefix_overlap.alias("shared"), line.alias("line"))

    pivots = entries.groupBy("key").agg(F.array(*sampled_lines).alias("drawn"))
    pivots = pivots.select(
        "key", F.array_max(F.transform("drawn", score_pivot))["line"].alias("pivot")
    )

    def get_window(column: str, length: Column | int) -> Column:
        return F.substring(column, F.col("departure") + 1, length)

    def build_role(group: Column, indexed: bool = True, probing: bool = True) -> Column:
        return F.struct(
            group.alias("group"),
            F.lit(indexed).alias("indexed"),
            F.lit(probing).alias("probing"),
        )

    def matches_pivot(span: Column) -> Column:
        return F.exists(
            F.sequence(span - max_edits, span + max_edits),
            lambda length: banded_edit_distance(
                get_window("pivot", span), get_window("line", length), max_edits
            )
            <= max_edits,
        )

    window_group = (F.col("departure") / window_size).cast("int")
    global_group = F.lit(-1)
    matching_group = F.lit(-2)
    matching_roles = F.array(
        build_role(global_group), build_role(matching_group, probing=False)
    )
    divergent_roles = F.array(
        build_role(window_group),
        build_role(global_group, probing=False),
        build_role(matching_group, indexed=False),
    )
    roles = (
        F.when(matches_pivot(F.lit(window_size)), matching_roles)
        .when(
            matches_pivot(window_size - F.col("departure") % window_size),
            F.array_append(divergent_roles, build_role(window_group + 1)),
        )
        .otherwise(divergent_roles)
    )
    divergence_offset = common_prefix_length(F.col("line"), F.col("pivot"))
    assigned = (
        lookup_join(entries, pivots, "key")
        .withColumn("departure", divergence_offset)
        .withColumn("roles", roles)
    )
    sub_bucket_flags = {
        flag: F.col(flag) & F.col("role")[flag] for flag in ("indexed", "probing")
    }
    return (
        stage(assigned.drop("pivot", "departure"))
        .withColumn("role", F.explode("roles"))
        .withColumns(sub_bucket_flags | {"key": F.xxhash64("key", "role.group")})
        .drop("roles", "role")
    )


def _split_by_trimmed_text(entries: DataFrame, max_edits: int) -> DataFrame:
    """Re-segment each bucket's lines after removing the shared segment and the common prefix and suffix.

    The removed parts contain no edits. For templated lines, only the variable part remains.
    """
    remainders = entries.withColumn(
        "rest", F.overlay("line", F.lit(""), F.col("start") + 1, F.col("width"))
    )
    reversed_remainder = F.reverse("rest")
    affix_lengths = remainders.groupBy("key").agg(
        common_prefix_length(F.min("rest"), F.max("rest")).alias("head"),
        common_prefix_length(
            F.min(reversed_remainder), F.max(reversed_remainder)
        ).alias("tail"),
    )
    trimmed_text = F.substring(
        "rest", F.col("head") + 1, F.length("rest") - F.col("head") - F.col("tail")
    )
    trimmed = lookup_join(remainders, affix_lengths, "key").select(
        *_LINE_COLUMNS,
        "probing",
        F.struct("key", "indexed").alias("parent"),
        trimmed_text.alias("core")
    )
    sub_bucket_columns = {
        "key": F.xxhash64("parent.key", "key"),
        "indexed": F.col("parent.indexed") & F.col("indexed"),
    }
    return (
        _explode_segments(stage(trimmed), "core", max_edits)
        .withColumns(sub_bucket_columns)
        .drop("parent", "core")
    )
