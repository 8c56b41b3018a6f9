"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewatch.operators.joins import skew_join
from stridewatch.sources.scratch import stage

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for each ``node`` linked to another by an edge (``a``, ``b``).

    Node IDs are strings. Each iteration splits the edges into partitions of bounded size, regardless
    of node degree, and merges nodes that are connected within a partition. Representatives are chosen
    by a hash that is reseeded every iteration, so even a path graph shrinks by a constant factor and
    the number of iterations is logarithmic. There is no iteration limit. Once at most ``edges_per_task``
    edges remain, a single task processes them all, so its representatives need no further contraction.
    """
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while (num_edges := edges.count()) > edges_per_task:
        roots = stage(
            _find_representatives(
                edges, math.ceil(num_edges / edges_per_task), seed=len(contractions)
            )
        )
        contractions.append(roots)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, roots.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _normalize_edges(edges)

    final_roots = (
        stage(
            _find_partition_components(edges.repartition(1), len(contractions)).drop(
                "rank"
            )
        )
        if num_edges
        else edges
    )
    labels = final_roots.toDF("node", "component")
    for roots in reversed(contractions):
        labeled_roots = skew_join(
            roots, labels.toDF("leader", "component"), "leader", how="left"
        )
        labels = stage(
            labeled_roots.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(canonical_edges.where(F.col("a") != F.col("b")).distinct())


def _find_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within any partition."""
    partitioned_edges = edges.repartition(
        num_partitions, F.xxhash64(F.lit(seed), "a", "b")
    )
    min_rank_root = F.min(F.struct("rank", "leader"))["leader"]
    return (
        _find_partition_components(partitioned_edges, seed)
        .groupBy("node")
        .agg(min_rank_root.alias("leader"))
    )


def _find_partition_components(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find per partition, mapping each ``node`` to the connected ``leader`` with the lowest ``rank``."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[tuple[int, str], tuple[int, str]] = {}

        def find_root(node: tuple[int, str]) -> tuple[int, str]:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a_rank, a, b_rank, b in batch.itertuples(index=False):
                root, child = sorted((find_root((a_rank, a)), find_root((b_rank, b))))
                parent[child] = root
        if parent:
            assignments = [(node[1], *find_root(node)) for node in parent]
            yield pd.DataFrame(assignments, columns=["node", "rank", "leader"])

    a_rank, b_rank = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("a", "b")
    )
    return edges.select(a_rank, "a", b_rank, "b").mapInPandas(
        union_find, "node string, rank long, leader string"
    )
