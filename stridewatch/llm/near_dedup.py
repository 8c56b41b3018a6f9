"""Near-duplicate clustering with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Documents with the same shingle set collapse into one node. Within an LSH bucket, every node is first
compared with the bucket leader, which links large clusters in linear time. Buckets that still hold several
components are split into tiles of bounded size, after pruning nodes that cannot reach the threshold from
oversized buckets. Each tile compares only unconnected nodes and returns a spanning forest, preserving
connectivity without materializing all pairs. Text is shuffled only for nodes that pass the sketch filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewatch.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    slices,
)
from stridewatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    exclude_documents,
    drop_duplicate_rows,
)
from stridewatch.llm.minhash import (
    SKETCH_BITS,
    SimilarityConfig,
    minhash,
    build_odd_sketches,
    hamming_distances,
)
from stridewatch.operators.components import connected_components
from stridewatch.operators.joins import lookup_join, skew_join
from stridewatch.sources.scratch import stage

BLOCK_NODES = 512
# Long documents count as several nodes when sizing blocks, which also bounds a tile's size in bytes.
SHINGLES_PER_NODE = 2048


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``DOC_KEY_COLUMNS``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Similar pairs form connected components. Each component is identified by its smallest document id, and
    that document is kept. There are no false positives, and the false-negative rate for a pair exactly at
    the threshold is about one in a million.

    Null, empty and blank texts never match. Long texts are not truncated. Duplicate rows count as one
    document, and only one document is kept when several tie for the smallest id. A null id is kept only if
    its component has no non-null id. Empty input gives empty output, and other columns are ignored.
    """
    docs = select_keyed_text(drop_duplicate_rows(docs))
    sketches = stage(
        _compute_sketches(docs, similarity).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    node_ids = (
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("serial").alias("node"))
    )
    sketches = stage(
        skew_join(sketches, node_ids, "set_digest", how="left").drop("set_digest")
    )
    nodes = sketches.where("node = serial")

    followers = _assign_bucket_leaders(nodes)
    leader_edges = _verify_candidates(
        _find_leader_candidates(followers, nodes, similarity), nodes, docs, similarity
    )
    leader_components = _compute_components(leader_edges)
    unresolved = _find_unresolved_members(
        stage(_with_component(followers, "node", leader_components)), block_nodes
    )
    tiles = _tiles(
        _prune_isolated_nodes(unresolved, nodes, docs, similarity), nodes, block_nodes
    )
    tile_components = _compute_components(
        _verify_candidates(
            _find_tile_candidates(tiles, similarity), nodes, docs, similarity
        )
    )

    members = sketches.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "n_shingles",
        F.coalesce("node", "serial").alias("node"),
    )
    members = _with_component(
        _with_component(members, "node", leader_components),
        "component",
        tile_components,
    )
    members = stage(members.withColumn("rank", F.struct(*DOC_KEY_COLUMNS, "doc_id")))
    representatives = members.groupBy("component").agg(F.min("rank").alias("first"))
    return skew_join(members, representatives, "component").select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("rank") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the distinct rows kept by ``find_near_duplicates``, preserving all columns."""
    docs = drop_duplicate_rows(docs)
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).where("NOT kept")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            shingle_sets = list(similarity.shingle_sets(chunk["text"]))
            signatures = np.array([minhash(shingles) for shingles in shingle_sets])
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": list(similarity.band_keys(signatures)),
                    "sketch": list(build_odd_sketches(signatures)),
                }
            )

    sketch_schema = (
        "n_shingles long, set_digest binary, bands array<long>, sketch array<long>"
    )
    return limit_arrow_batch_size(docs).mapInArrow(
        sketch_batches, f"doc_id long, doc_key long, text_hash long, {sketch_schema}"
    )


def _assign_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Return each non-leader ``node`` in a ``bucket``, with its ``n_shingles`` and the bucket's ``leader``."""
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("nodes")
    )
    shared_buckets = leaders.where("nodes > 1").drop("nodes")
    return stage(lookup_join(members, shared_buckets, "bucket").where("node != leader"))


def _find_leader_candidates(
    followers: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return follower-leader pairs within the sketch distance threshold, in the ``suspects`` column."""
    sketches = nodes.select("node", "sketch")
    # A node has at most one leader per band, so there is no key skew and the groupBy and join share a shuffle.
    leaders = followers.groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    pairs = leaders.join(sketches, "node").select(
        "node", "sketch", F.explode("leaders").alias("leader")
    )
    pairs = skew_join(pairs, sketches.toDF("leader", "leader_sketch"), "leader")
    bit_differences = (
        F.expr(f"bit_count(sketch[{i}] ^ leader_sketch[{i}])")
        for i in range(SKETCH_BITS // 64)
    )
    endpoints = (
        F.struct(F.col(name).alias("node"), F.col(name).alias("component"))
        for name in ("node", "leader")
    )
    return pairs.where(sum(bit_differences) <= similarity.max_sketch_distance).select(
        F.array(*endpoints).alias("suspects")
    )


def _find_unresolved_members(followers: DataFrame, block_nodes: int) -> DataFrame:
    """Return the followers in buckets that still contain multiple components.

    ``is_stray`` flags nodes outside the bucket's largest component (the core). ``crowded`` flags buckets with
    more than ``block_nodes`` non-core nodes. ``least`` is the size of the bucket's smallest shingle set.
    """
    component_stats = followers.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"), F.min("n_shingles").alias("least")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("core"),
        (F.sum("nodes") - F.max("nodes")).alias("strays"),
        F.min("least").alias("least"),
    )
    flags = {
        "is_stray": F.col("component") != F.col("core"),
        "crowded": F.col("strays") > block_nodes,
    }
    members = skew_join(followers, bucket_stats.where("strays > 0"), "bucket")
    return stage(members.withColumns(flags).drop("leader", "core", "strays"))


def _prune_isolated_nodes(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes from oversized buckets if their Jaccard upper bound is below the threshold.

    A shingle unique to one of those nodes cannot be in any intersection. Counting such shingles takes
    linear time and prunes documents that only share boilerplate.
    """
    oversized_members = members.where("crowded")
    if oversized_members.isEmpty():
        return members

    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in similarity.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    texts = _lookup_node_texts(oversized_members, nodes, docs)
    shingles = texts.select(
        "node", F.explode_outer(extract_shingles("text")).alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("owners")
    )
    unique_counts = (
        frequencies.where("owners = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_intersection = F.col("n_shingles") - F.col("private")
    min_union = F.col("private") + F.greatest("least", max_intersection)
    is_isolated = F.col("crowded") & (
        100 * max_intersection < similarity.min_percent * min_union
    )
    with_counts = members.join(unique_counts, "node", "left")
    return stage(
        with_counts.where(~is_isolated.eqNullSafe(True)).select(members.columns)
    )


def _tiles(members: DataFrame, nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Build tiles of ``members`` that cover every pair in a bucket, except pairs within its core component.

    Non-core and core nodes are hash-partitioned into separate blocks, with non-core blocks numbered first.
    Each tile pairs a non-core block with a later block.
    """
    is_non_core = F.col("is_stray")
    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_NODE)
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(is_non_core, weight)) / block_nodes).alias("stray_blocks"),
        F.coalesce(
            F.ceil(F.sum(F.when(~is_non_core, weight)) / block_nodes), F.lit(1)
        ).alias("core_blocks"),
    )
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_non_core, F.pmod(node_hash, non_core_blocks)).otherwise(
        non_core_blocks + F.pmod(node_hash, core_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks)
        - 1,
    )
    return (
        skew_join(
            members.join(nodes.select("node", "sketch"), "node"), block_counts, "bucket"
        )
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .where("block != partner")
        .groupBy("bucket", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.collect_list(F.struct("node", "component", "sketch")).alias("members"))
        .select("members")
    )


def _find_tile_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each tile's ``suspects``: members within the sketch threshold of a node in another component."""

    @releasing_memory
    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = []
            for members in (tile.values for tile in batch["members"]):
                components, sketches = _unpack_components_and_sketches(members)
                is_candidate = np.zeros(len(members), bool)
                for i in _indices_outside_largest_component(components):
                    is_close = (
                        hamming_distances(sketches[i], sketches)
                        <= similarity.max_sketch_distance
                    )
                    is_close &= components != components[i]
                    is_candidate |= is_close
                    is_candidate[i] |= is_close.any()
                if is_candidate.any():
                    candidates.append(
                        sorted(
                            zip(
                                members.field("node").to_numpy()[is_candidate],
                                components[is_candidate],
                            )
                        )
                    )
            candidates_type = pa.list_(
                pa.struct({"node": pa.int64(), "component": pa.int64()})
            )
            yield pa.record_batch({"suspects": pa.array(candidates, candidates_type)})

    return tiles.mapInArrow(
        filter_candidates, "suspects array<struct<node long, component long>>"
    ).distinct()


def _verify_candidates(
    groups: DataFrame, nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each group's ``suspects`` by exact Jaccard similarity and return component edges (``a``, ``b``)."""

    @releasing_memory
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = similarity.shingle_sets(
                batch["members"].flatten().field("text")
            )
            edges = []
            for members in (group.values for group in batch["members"]):
                edges += _iter_spanning_edges(
                    members,
                    [next(shingle_sets) for _ in range(len(members))],
                    similarity,
                )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    indexed_groups = groups.withColumn("group", F.monotonically_increasing_id())
    candidates = stage(indexed_groups.select("group", F.inline("suspects")))
    return (
        skew_join(candidates, _lookup_node_texts(candidates, nodes, docs), "node")
        .groupBy("group")
        .agg(F.collect_list(F.struct("component", "sketch", "text")).alias("members"))
        .select("members")
        .mapInArrow(verify_batches, "a long, b long")
    )


def _lookup_node_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Look up the ``text`` and ``sketch`` of each distinct ``node`` in ``members``."""
    member_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "node", "sketch", *DOC_KEY_COLUMNS
    )
    return lookup_join(docs, member_nodes, *DOC_KEY_COLUMNS)


def _iter_spanning_edges(
    members: pa.StructArray,
    shingle_sets: list[np.ndarray],
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    components, sketches = _unpack_components_and_sketches(members)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    for i in _indices_outside_largest_component(components):
        is_close = (
            hamming_distances(sketches[i], sketches) <= similarity.max_sketch_distance
        )
        candidates = np.flatnonzero(is_close & (components != components[i]))
        if not len(candidates):
            continue
        in_current_set = np.zeros(len(vocabulary), bool)
        in_current_set[shingle_ids[offsets[i] : offsets[i + 1]]] = True
        hits = in_current_set[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_similar = 100 * intersection >= similarity.min_percent * (
            sizes[i] + sizes[candidates] - intersection
        )
        to_merge = np.unique(components[candidates[is_similar]])
        yield from ((components[i], other) for other in to_merge)
        components = np.where(np.isin(components, to_merge), components[i], components)


def _unpack_components_and_sketches(
    members: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray]:
    sketches = members.field("sketch").flatten().to_numpy().reshape(len(members), -1)
    return members.field("component").to_numpy(), sketches


def _indices_outside_largest_component(components: np.ndarray) -> np.ndarray:
    """Return the indices outside the largest component. Every cross-component pair includes at least one."""
    component_ids, sizes = np.unique(components, return_counts=True)
    return np.flatnonzero(components != component_ids[sizes.argmax()])


def _compute_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.select(F.col("a").cast("string"), F.col("b").cast("string"))
    )
    return components.select(
        F.col("node").cast("long"), F.col("component").cast("long")
    )


def _with_component(df: DataFrame, member: str, components: DataFrame) -> DataFrame:
    """Set ``component`` by looking up the ``member`` column in ``components``, defaulting to its own value."""
    joined = lookup_join(df, components.toDF(member, "group"), member, how="left")
    return joined.withColumn("component", F.coalesce("group", member)).drop("group")
