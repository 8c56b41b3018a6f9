import random
import re

import pytest
from pyspark.sql import functions as F

from stridewatch.llm import queries
from stridewatch.llm.decontamination import WINDOW_SIZES, find_leaks, flag_contaminated
from stridewatch.llm.simhash import block_keys, multi_probe_keys, with_fingerprints
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import corpus, make_edge_case_rows, generate_text, stored
from tests.made_up import make_df

ITEMS_DDL = "item_id long, text string"


def make_shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[n : n + 5]) for n in range(len(words) - 4)]


def contains(doc_shingles: list[tuple], item_shingles: list[tuple]) -> bool:
    item_set = set(item_shingles)
    windows = (
        set(doc_shingles[n : n + len(item_shingles)]) for n in range(len(doc_shingles))
    )
    return not item_set.isdisjoint(doc_shingles) and any(
        len(w & item_set) >= 0.8 * len(w | item_set) for w in windows
    )


def test_fingerprints_match_bitwise_majority(spark):
    rng = random.Random(0)
    features = [rng.randrange(-(2**63), 2**63) for _ in range(70)]
    windows = make_df(
        spark,
        [(features, start) for start in range(7)],
        "features array<long>, start int",
    )
    for row in with_fingerprints(windows, WINDOW_SIZES).collect():
        for size, fingerprint in zip(WINDOW_SIZES, row.fingerprints, strict=True):
            bit_counts = [
                sum(f >> bit & 1 for f in features[row.start : row.start + size])
                for bit in range(64)
            ]
            assert [fingerprint >> bit & 1 for bit in range(64)] == [
                2 * count > size for count in bit_counts
            ]


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_probe_keys_cover_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(3000)
    ]
    rows = [
        (rng.randrange(-(2**63), 2**63), mask - (mask >> 63 << 64))
        for mask in flip_masks
    ]
    original_keys, flipped_keys = (
        block_keys(F.expr(expr), F.lit(15), radius) for expr in ("a", "a ^ flips")
    )
    probe_keys = F.flatten(
        F.transform(original_keys, lambda key: multi_probe_keys(key, radius))
    )
    assert (
        make_df(spark, rows, "a long, flips long")
        .where(~F.arrays_overlap(probe_keys, flipped_keys))
        .isEmpty()
    )


def test_report_matches_brute_force(spark, sample_dir):
    items = [
        (item_id, make_shingles(text))
        for item_id, text in stored(sample_dir, "benchmark", "item_id", "text")
    ]
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        doc_shingles = make_shingles(text)
        matched_ids = [
            str(item_id)
            for item_id, item in sorted(items)
            if contains(doc_shingles, item)
        ]
        expected.append((doc_id, bool(matched_ids), ",".join(matched_ids)))
    assert any(contaminated for _, contaminated, _ in expected)
    report = queries.benchmark_leaks(spark, sample_dir)
    assert_same_rows(report.select("doc_id", "contaminated", "item_ids"), expected)


def test_finds_items_at_every_offset_with_edge_case_rows_and_split_index(spark):
    items = {length: generate_text(("item", length), length) for length in (13, 18, 19)}
    rows = [
        (
            100 * length + offset,
            f"{generate_text(offset, offset)} ({item.upper().replace('SS', 'ss')}), {generate_text(0, offset % 2 * 9)}",
        )
        for length, item in (
            (length, item.replace("ß", "ss")) for length, item in items.items()
        )
        for offset in range(6)
    ]
    benchmark = [
        (length, item.replace("ß", "ss")) for length, item in items.items()
    ] * 2
    benchmark += [
        (1, None),
        (2, ""),
        (3, generate_text(0, 4)),
        (None, generate_text("no id", 15)),
        (4, generate_text("twice", 15)),
    ]
    leaks = find_leaks(
        corpus(spark, rows + make_edge_case_rows()),
        make_df(spark, benchmark, ITEMS_DDL),
        max_index_rows=1500,
    )
    expected = [(doc_id, *divmod(doc_id, 100), 1.0) for doc_id, _ in rows]
    expected += [(None, None, 0, 1.0), (9005, 4, 0, 1.0)]
    assert_same_rows(leaks.select("doc_id", "item_id", "start", "similarity"), expected)


def test_detects_most_edited_items_and_ignores_shared_template(spark):
    item = generate_text("long item", 54).split()
    template = generate_text("template", 44)
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 9),
                    *item[:n],
                    "changed",
                    *item[n + 1 :],
                    generate_text(-n, 9),
                ]
            ),
        )
        for n in range(54)
    ]
    rows += [
        (100, " ".join(item[:35])),
        (101, f"{template} with another ending altogether"),
    ]
    benchmark = [
        (0, " ".join(item)),
        *((n, f"{template} {generate_text(n, 4)}") for n in range(1, 10)),
    ]
    similarities = dict(
        collect_sorted_rows(
            find_leaks(corpus(spark, rows), make_df(spark, benchmark, ITEMS_DDL)),
            "doc_id",
            "similarity",
        )
    )
    assert len(similarities) >= 50 and max(similarities) < 100
    assert all(
        similarities[n] == pytest.approx(45 / 55)
        for n in similarities.keys() & range(4, 50)
    )


def test_empty_benchmark_or_corpus(spark):
    flags = flag_contaminated(
        corpus(spark, [(1, generate_text(1, 20))]), make_df(spark, [], ITEMS_DDL)
    )
    assert collect_sorted_rows(flags) == [(1, False, [], 0.0)]
    assert flag_contaminated(
        corpus(spark, []), make_df(spark, [(1, generate_text(1, 5))], ITEMS_DDL)
    ).isEmpty()
