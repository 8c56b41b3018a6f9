import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stridewatch.llm import queries, substring_dedup
from stridewatch.llm.substring_dedup import remove_duplicate_substrings
from stridewatch.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    corpus,
    deduplicate_documents,
    make_edge_case_rows,
    generate_text,
    stored,
)


def brute_force(rows, length):
    docs = [(doc_id, text.encode()) for doc_id, text in deduplicate_documents(rows)]
    counts = Counter(
        hash(data[n : n + length])
        for _, data in docs
        for n in range(len(data) - length + 1)
    )
    for doc_id, data in docs:
        mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if counts[hash(data[n : n + length])] > 1:
                mask[n : n + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def collect_results(deduped_df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in deduped_df.collect()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 97, 255]), max_size=40), st.integers(1, 5))
def test_suffix_and_plcp_arrays_match_naive_sort(pattern, repeats):
    text = bytes(pattern * repeats)
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data)
    sorted_suffixes = [text[start:] for start in suffixes]
    assert sorted_suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert list(build_plcp_array(data, suffixes)[suffixes]) == expected


def test_repeated_passages_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(
            stored(small_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_handles_boundaries_overlaps_and_edge_cases_across_shards(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 4000)
    letters = "".join(random.Random(0).choices("abcdefgh", k=3000))
    exact = letters[:400]
    short = letters[400:799]
    split = letters[800:1300]
    inner = letters[1300:]
    texts = [
        f"1{exact}2",
        exact,
        f"3{short}4",
        f"5{short}6",
        split,
        split[:250],
        split[250:],
    ]
    texts += [
        f"é{inner}é-{inner}è",
        "z" * 401,
        "y" * 400,
        "abc" * 134 + "a",
        "def" * 134,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        collect_results(remove_duplicate_substrings(corpus(spark, rows))),
        brute_force(rows, 400),
    )


def test_resplitting_skewed_anchors_preserves_results(spark):
    rng = random.Random(2)
    passage = generate_text("passage", 12)
    noise = ["".join(rng.choices("ab", k=40)) for _ in range(120)]
    rows = [(n, noise[n] + passage[rng.randrange(30) :] + noise[-n]) for n in range(60)]
    deduped_df = remove_duplicate_substrings(
        corpus(spark, rows), min_bytes=48, max_fragments_per_anchor=2
    )
    assert_same_rows(collect_results(deduped_df), brute_force(rows, 48))


def test_empty_input(spark):
    assert remove_duplicate_substrings(corpus(spark, [])).isEmpty()
