import itertools
import random
from unittest import mock

import numpy as np

from stridewatch.llm import near_dedup, queries
from stridewatch.llm.minhash import (
    NUM_PERMUTATIONS,
    SKETCH_BITS,
    SimilarityConfig,
    minhash,
    build_odd_sketches,
    hamming_distances,
)
from stridewatch.llm.near_dedup import find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    corpus,
    deduplicate_documents,
    make_edge_case_rows,
    generate_text,
    stored,
)


def shingles(text: str, shingle_size: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force(rows, shingle_size):
    docs = deduplicate_documents(rows)
    shingle_sets = [shingles(text, shingle_size) for _, text in docs]
    components = [{index} for index in range(len(docs))]
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (
            len(a) + len(b) - overlap
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    for (doc_id, _), shingle_set, component in zip(docs, shingle_sets, components):
        component_id = min(
            (docs[index][0] for index in component if docs[index][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_set), component_id, doc_id == component_id


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force(stored(sample_dir, "documents", "doc_id", "text"), 4)
    assert_same_rows(queries.near_copy_groups(spark, sample_dir), expected)


def test_large_cluster_near_threshold_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    base_words = generate_text("crowd", 100).split()
    texts = []
    for n in range(120):
        words = rng.choice(texts).split() if n % 3 == 2 else list(base_words)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(100)] = generate_text(rng.random(), 1)
        texts.append(" ".join(words))
    boundary_words = generate_text("edge", 14).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[:10]),
        "Two WORDS",
        "two\twords",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), (None, texts[0]), *make_edge_case_rows()]
    groups = find_near_duplicates(corpus(spark, rows), block_nodes=8)
    assert_same_rows(
        groups.select("doc_id", "n_shingles", "component_id", "kept"),
        brute_force(rows, 5),
    )


def test_tiled_comparison_links_pairs_that_are_never_bucket_leaders(spark, monkeypatch):
    monkeypatch.setattr(SimilarityConfig, "banding", (1, 0))
    rows = [(n, f"{generate_text(n // 2, 60)} {n}") for n in range(24)]
    groups = find_near_duplicates(
        corpus(spark, rows), SimilarityConfig(), block_nodes=3
    )
    assert_same_rows(
        groups.select("doc_id", "component_id"), [(n, n - n % 2) for n in range(24)]
    )


def test_skips_pairwise_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(SimilarityConfig, "banding", (1, 0))
    rows = [
        (n, f"{generate_text('passage', 60)} {generate_text(n, 40)}")
        for n in range(100)
    ]
    rows += [(100 + n, f"{rows[n][1]} more") for n in (40, 50, 60)]
    with mock.patch.object(near_dedup, "_tiles", wraps=near_dedup._tiles) as tiles_spy:
        groups = find_near_duplicates(
            corpus(spark, rows), SimilarityConfig(), block_nodes=8
        )
    assert tiles_spy.call_args.args[0].count() <= 6
    assert_same_rows(
        groups.select("doc_id", "n_shingles", "component_id", "kept"),
        brute_force(rows, 5),
    )


def test_odd_sketches_estimate_similarity_and_accept_pairs_at_threshold():
    hashes = np.random.default_rng(0).integers(2**63, size=(300, 200), dtype=np.uint64)
    left, right = (
        np.array([minhash(row) for row in subset])
        for subset in (hashes[:, :180], hashes[:, 20:])
    )
    distances = hamming_distances(build_odd_sketches(left), build_odd_sketches(right))
    config = SimilarityConfig()
    estimates = 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        1 - 2 * distances / SKETCH_BITS
    )
    assert abs(estimates.mean() - 0.8) < 0.01 and estimates.std() < 0.035
    assert distances.max() <= config.max_sketch_distance
    assert (config.band_keys(left) == config.band_keys(right)).any(axis=1).all()
    unrelated_distances = hamming_distances(
        build_odd_sketches(left[1:]), build_odd_sketches(right[:-1])
    )
    assert unrelated_distances.min() > config.max_sketch_distance


def test_empty_corpus(spark):
    assert find_near_duplicates(corpus(spark, [])).isEmpty()
