import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from stridewatch.llm import edit_join, queries
from stridewatch.llm.edit_distance import banded_edit_distance
from stridewatch.llm.edit_join import find_similar_lines
from stridewatch.llm.line_dedup import dedup_lines
from stridewatch.operators.joins import lookup_join
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    corpus,
    deduplicate_documents,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tests.made_up import make_df


def distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance, capped at ``limit + 1``, by recursively trying each edit at the first mismatch."""
    if a == b or abs(len(a) - len(b)) > limit or not limit:
        return 0 if a == b else limit + 1
    prefix_len = next(
        n for n, (x, y) in enumerate(itertools.zip_longest(a, b)) if x != y
    )
    return 1 + min(
        distance(a[prefix_len + i :], b[prefix_len + j :], limit - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "é", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_banded_edit_distance_matches_full_levenshtein(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("aaé😀", k=rng.choice([0, 1, 4, 12, 150])))
        for _ in range(3000)
    ]
    pairs = make_df(
        spark,
        [(t, apply_random_edits(rng, t, rng.randint(0, 8))) for t in texts],
        "a string, b string",
    )
    expected = F.least(F.levenshtein("a", "b"), F.lit(limit + 1))
    assert pairs.where(
        ~banded_edit_distance(pairs.a, pairs.b, limit).eqNullSafe(expected)
    ).isEmpty()


@pytest.mark.parametrize("max_edits, crowd_lines", [(1, 2), (2, 3), (3, 1000)])
def test_similarity_join_returns_exactly_the_pairs_within_max_edits(
    spark, max_edits, crowd_lines
):
    rng = random.Random(max_edits)
    bases = [
        generate_text(length, 99)[:length]
        for length in (0, 2, 9, 30, 101, 192, 203, 272)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in bases
        for _ in range(25)
    ]
    lines += [
        f"This page was last changed by user {rng.randrange(10**4)} of the site."
        for _ in range(60)
    ]
    lines += [
        apply_random_edits(rng, f"{bases[4][:n]}QWXYZ{bases[4][n:]}", edits)
        for n in range(101)
        for edits in (0, 2)
    ]
    line_by_digest = {
        hashlib.sha256(line.encode()).digest()[:16]: line for line in lines
    }
    matches = find_similar_lines(
        make_df(spark, [(None,), *zip(lines)], "line string"), max_edits, crowd_lines, 4
    )
    actual = [
        (*sorted([line_by_digest[a], line_by_digest[b]]), edits)
        for a, b, edits in matches.collect()
    ]
    pairs = (
        (a, b, distance(a, b, max_edits))
        for a, b in itertools.combinations(sorted(set(lines)), 2)
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= max_edits])


def test_splitting_large_near_duplicate_bucket_bounds_join_fanout(spark, monkeypatch):
    # Generate synthetic near-duplicates by inserting a few random letters at a random position in one line.
    rng = random.Random(0)
    base = generate_text("crowd", 60)
    join_row_counts = []
    positions = rng.choices(range(len(base)), k=400)
    lines = {
        base[:n] + "".join(rng.choices("QWXYZ", k=rng.randint(3, 4))) + base[n:]
        for n in positions
    } | {base}

    def counting_join(facts, lookup, *keys, how="inner"):
        joined = lookup_join(facts, lookup, *keys, how=how)
        if how == "inner":
            join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(edit_join, "lookup_join", counting_join)
    matches = find_similar_lines(make_df(spark, zip(sorted(lines)), "line string"), 2)
    line_by_digest = {
        hashlib.sha256(line.encode()).digest()[:16]: line for line in lines
    }
    actual = [
        tuple(sorted([line_by_digest[a], line_by_digest[b]]))
        for a, b, _ in matches.collect()
    ]
    assert_same_rows(
        actual,
        [
            pair
            for pair in itertools.combinations(sorted(lines), 2)
            if distance(*pair, 2) <= 2
        ],
    )
    assert sum(join_row_counts) < 20 * len(lines)


def test_report_matches_brute_force(spark, small_dir):
    seen, expected = set(), []
    for doc_id, text in sorted(stored(small_dir, "documents", "doc_id", "text")):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            is_near_dup = len(line) >= 20 and any(
                len(other) >= 20 and distance(line, other, 2) <= 2 for other in seen
            )
            if not line.strip() or not (is_near_dup or line in seen):
                retained_lines.append(line)
            seen.add(line)
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    report = queries.deduplicated_lines(spark, small_dir)
    assert_same_rows(report.select("doc_id", "n_lines", "n_removed", "text"), expected)


def test_removed_lines_reference_their_match_and_edge_case_rows_are_preserved(spark):
    notice = "All rights reserved by the authors."
    similar = notice.replace("All", "Al") + "!"
    dissimilar = notice.replace("All", "Few")
    rows = [
        (1, f"{notice}\n\nYes.\n\nYes."),
        (2, f"Yet.\n{similar}\n{dissimilar}"),
        (None, similar),
        *make_edge_case_rows(),
    ]
    actual = [
        (r.doc_id, list(map(tuple, r.removed)), r.text)
        for r in dedup_lines(corpus(spark, rows)).collect()
    ]
    expected_changed = [
        (1, [(4, 1, 2, 0)], f"{notice}\n\nYes.\n"),
        (2, [(1, 1, 0, 2)], f"Yet.\n{dissimilar}"),
        (None, [(0, 2, 1, 0)], ""),
    ]
    assert_same_rows(
        actual,
        expected_changed
        + [(i, [], text) for i, text in deduplicate_documents(make_edge_case_rows())],
    )


def test_empty_corpus(spark):
    assert dedup_lines(corpus(spark, [])).isEmpty()
