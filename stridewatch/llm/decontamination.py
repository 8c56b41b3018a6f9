"""Benchmark decontamination: detect test items that have leaked into training documents.

Strided windows of roughly an item's size slide over each document. Their SimHash fingerprints, computed
over word bigrams, are looked up in an index of item windows at every offset. A window is at least one
stride shorter than its item, so a verbatim item always contains a window with an identical fingerprint.
The Hamming radius also lets edited items match. Each hit is then verified against the aligned passage of
exactly the item's length. The corpus is only scanned; just the hits are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    text_or_empty,
    exclude_documents,
    drop_duplicate_rows,
)
from stridewatch.llm.simhash import (
    block_keys,
    keys_per_fingerprint,
    multi_probe_keys,
    with_fingerprints,
)
from stridewatch.operators.joins import lookup_join, skew_join
from stridewatch.sources.scratch import stage

MAX_STRIDE = 4
# Measured in word bigrams, and odd to avoid ties in SimHash bit votes. Longer items use the largest size.
WINDOW_SIZES = (1, 3, 5, 9, 15, 23, 33, 45, 63)
# An index row is six numbers, so this keeps a broadcast below about 100 MB.
MAX_INDEX_ROWS = 1_500_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 9,
    max_index_rows: int = MAX_INDEX_ROWS,
) -> DataFrame:
    """Return one row for each benchmark item found in each document.

    Output columns are ``doc_id``, ``DOC_KEY_COLUMNS``, ``item_id``, ``start`` and ``similarity``.
    Words are lowercased runs of letters and digits, and ``start`` is a word offset. Similarity is the
    weighted Jaccard index between the shingles of the item and the best passage found. Shingles shared by
    several items, such as those from a question template, are down-weighted. If the benchmark index exceeds
    ``max_index_rows``, it is split into shards and the corpus is scanned once per shard.

    Null or empty texts and items shorter than a shingle never match. Long texts are not truncated.
    Duplicate rows in either table count once, and items with identical words are all reported. Ties go to
    the earliest passage. Ids may be null, empty input produces no rows, and other columns are ignored.
    """
    if shingle_words < 2:
        raise ValueError("A shingle must have at least two words.")
    items = benchmark.select("item_id", _split_words(text_or_empty()).alias("words"))
    items = items.where(F.size("words") >= shingle_words).distinct()
    items = stage(items.withColumn("item", F.xxhash64("words")))
    unique_items = items.select("item", "words").distinct()

    passages = stage(
        _find_candidate_passages(
            select_keyed_text(docs), unique_items, radius, max_index_rows
        )
    )
    shingled = passages.withColumn(
        "shingles", _build_shingles(F.col("passage"), shingle_words)
    ).drop("passage")
    candidates = lookup_join(
        shingled, _compute_shingle_weights(unique_items, shingle_words), "item"
    )
    best_match = F.max(
        F.struct(
            _weighted_jaccard().alias("similarity"),
            (-F.col("start")).alias("earliness"),
        )
    )
    leaks = candidates.groupBy("doc_id", *DOC_KEY_COLUMNS, "item").agg(
        best_match.alias("best")
    )
    leaks = leaks.where(F.col("best.similarity") >= min_similarity)
    return lookup_join(leaks, items.drop("words"), "item").select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "item_id",
        (-F.col("best.earliness")).alias("start"),
        "best.similarity",
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching ``item_ids`` and maximum ``similarity``."""
    docs = drop_duplicate_rows(docs)
    leaks_by_doc = find_leaks(docs, benchmark).groupBy(*DOC_KEY_COLUMNS)
    leaks_by_doc = leaks_by_doc.agg(
        F.collect_set("item_id").alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return skew_join(
        select_keyed_text(docs).drop("text"), leaks_by_doc, *DOC_KEY_COLUMNS, how="left"
    ).select(
        "doc_id",
        F.isnotnull("similarity").alias("contaminated"),
        F.array_sort(F.coalesce("item_ids", F.array())).alias("item_ids"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, preserving duplicates and all input columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark))


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, radius: int, max_index_rows: int
) -> DataFrame:
    """Return the aligned ``passage`` and ``start`` wherever a window is within ``radius`` bits of an item's."""
    min_bigrams = items.agg(F.min(F.size("words") - 1)).first()[0] or 0
    stride = min(MAX_STRIDE, max(1, min_bigrams // 3))
    eligible_sizes = F.filter(
        F.lit(list(WINDOW_SIZES)), lambda size: size + stride <= F.size("words")
    )
    items = items.select(
        "*",
        F.size("words").alias("item_words"),
        F.array_max(eligible_sizes).alias("own_size"),
    )
    window_counts = dict(
        items.groupBy("own_size").agg(F.expr("sum(item_words - own_size)")).collect()
    )
    sizes = sorted(window_counts) or [WINDOW_SIZES[0]]
    num_shards = (
        sum(window_counts.values()) * keys_per_fingerprint(radius) // max_index_rows + 1
    )

    join_key = F.explode(block_keys(F.col("fingerprint"), F.col("size"), radius)).alias(
        "key"
    )
    tokenized = docs.select(
        "doc_id", *DOC_KEY_COLUMNS, _split_words(F.col("text")).alias("words")
    )
    probes = _windows(tokenized, sizes, stride).select("*", join_key)
    item_windows = stage(
        _windows(items, sizes, stride=1).where("size = own_size").drop("words")
    )
    index = item_windows.select("*", join_key).select(
        "item",
        "item_words",
        F.col("start").alias("offset"),
        F.col("fingerprint").alias("target"),
        F.explode(multi_probe_keys(F.col("key"), radius)).alias("key"),
    )

    def search_shard(shard_id: int) -> DataFrame:
        index_shard = index.where(
            F.pmod(F.xxhash64("item", "offset"), num_shards) == shard_id
        )
        hits = probes.join(F.broadcast(index_shard), "key").where(
            f"bit_count(fingerprint ^ target) <= {radius}"
        )
        aligned_start = F.col("start") - F.col("offset")
        start = F.greatest(aligned_start, F.lit(0))
        passage = F.slice(
            "words", start + 1, aligned_start + F.col("item_words") - start
        )
        return hits.select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "item",
            start.alias("start"),
            passage.alias("passage"),
        )

    return reduce(
        DataFrame.unionByName, map(search_shard, range(num_shards))
    ).distinct()


def _windows(texts: DataFrame, sizes: list[int], stride: int) -> DataFrame:
    """Return a row with ``start``, ``size`` and ``fingerprint`` for each sliding window that fits in ``words``."""
    words = F.col("words")
    bigram_hashes = F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
    )
    last_start = F.greatest(F.size("features") - 1 - sizes[0], F.lit(0))
    starts = texts.withColumn("features", bigram_hashes).select(
        "*", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride))).alias("start")
    )
    # A non-outer explode would infer a filter on the array, and predicate pushdown would inline every adder.
    windows = with_fingerprints(starts, sizes).select(
        *texts.columns,
        "start",
        F.posexplode_outer("fingerprints").alias("size_no", "fingerprint"),
    )
    sized_windows = windows.withColumn("size", F.lit(sizes)[F.col("size_no")]).drop(
        "size_no"
    )
    return sized_windows.where(F.col("start") + F.col("size") < F.size(words))


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Build each item's ``weights`` map from shingle to 1 / sqrt(number of items containing the shingle)."""
    shingles = items.select(
        "item",
        F.explode(_build_shingles(F.col("words"), shingle_words)).alias("shingle"),
    )
    weights = shingles.groupBy("shingle").agg(
        (1 / F.sqrt(F.count("*"))).alias("weight")
    )
    entries = F.array_sort(F.collect_list(F.struct("shingle", "weight")))
    return (
        skew_join(shingles, weights, "shingle")
        .groupBy("item")
        .agg(F.map_from_entries(entries).alias("weights"))
    )


def _weighted_jaccard() -> Column:
    """Compute the weighted Jaccard index of ``shingles`` and ``weights``. Shingles not in the item have weight 1."""

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(
            F.map_values(weights), F.lit(0.0), lambda acc, weight: acc + weight
        )

    indicators = F.map_from_arrays(
        "shingles", F.array_repeat(F.lit(1), F.size("shingles"))
    )
    intersection = F.map_zip_with(
        "weights",
        indicators,
        lambda _, weight, flag: F.coalesce(weight * flag, F.lit(0.0)),
    )
    num_unmatched = F.size(F.array_except("shingles", F.map_keys("weights")))
    return sum_weights(intersection) / (sum_weights(F.col("weights")) + num_unmatched)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _build_shingles(words: Column, length: int) -> Column:
    ngrams = F.transform(
        words, lambda _, i: F.array_join(F.slice(words, i + 1, length), " ")
    )
    return F.array_distinct(
        F.slice(ngrams, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
    )
