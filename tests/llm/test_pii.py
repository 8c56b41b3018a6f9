"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from stridewatch.llm import queries
from stridewatch.llm.label_model import estimate_reliabilities, fit_logistic
from stridewatch.llm.pii import detect_pii, redact_spans
from tests.compare import assert_same_rows
from tests.llm.made_up import corpus, deduplicate_documents, make_edge_case_rows, stored


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_pii_spans(text: str) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_report_matches_reference_regexes_and_adds_only_secrets(spark, sample_dir):
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        spans = find_valid_pii_spans(text)
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token\W+(\w{40})"', text)
        ]
        rule_spans_csv, all_spans_csv = (
            ",".join("%s:%d:%d" % span for span in group)
            for group in (spans, spans + secrets)
        )
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PII_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(rule_spans_csv.encode()).hexdigest(),
                all_spans_csv,
            )
        )
    assert_same_rows(queries.personal_data(spark, sample_dir), expected)


def test_fuzzed_texts_and_edge_case_rows_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@@...+ -(1a😀\n",
        "0",
        "007",
        "256",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 (555) 010",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(600)]
    detections = detect_pii(corpus(spark, rows + make_edge_case_rows())).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in detections
    ]
    expected = [(doc_id, find_valid_pii_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == PII_RULES.keys()
    assert_same_rows(
        actual,
        expected
        + [(doc_id, []) for doc_id, _ in deduplicate_documents(make_edge_case_rows())],
    )


def test_heuristic_votes_detect_ambiguous_pii_without_false_positives(spark):
    expected_redactions = {
        "Call me at (415) 555-0134 today.": "Call me at [phone] today.",
        "Phone: 415-555-0199": "Phone: [phone]",
        "Dial +1 (415) 555-0134 or ann@example.com.": "Dial [phone] or [email].",
        "Write to ann [at] example [dot] com soon.": "Write to [email] soon.",
        "Their SSN is 123-45-6789.": "Their SSN is [national_id].",
        'token = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'token = "[secret]"',
        "We live at 12 Maple Street now.": "We live at [address] now.",
        "Ask Dr. Maria Invented or Peter Madeup.": "Ask Dr. [name] or [name].",
    }
    non_pii_texts = [
        "See order 415-555-0100 for details.",
        "Fixed in commit 9f8e7d6c5b4a39281706f5e4.",
        "Part 987-00-4321 fits.",
        "The parcel 4111111111111112 left New Town with 3 Large Boxes.",
        "Version 300.1.2.3 is out.",
    ]
    detections = detect_pii(
        corpus(spark, enumerate([*expected_redactions, *non_pii_texts]))
    )
    redacted = dict(
        detections.select("text", redact_spans(F.col("text"), F.col("spans"))).collect()
    )
    assert redacted == expected_redactions | {text: text for text in non_pii_texts}


def test_label_model_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.8, 0.6, 0.6])
    labels = np.where(rng.random(30_000) < 0.4, 1, -1)
    votes = labels[:, None] * np.where(
        rng.random((30_000, 4)) < true_reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes[:20_000], axis=0, return_counts=True)
    reliabilities, posteriors = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert np.abs(reliabilities - true_reliabilities).max() < 0.04
    weights = fit_logistic(
        np.column_stack([np.ones(len(counts)), patterns]), counts, posteriors
    )
    test_votes = votes[20_000:]
    test_labels = labels[20_000:] > 0
    model_accuracy = np.mean((weights[0] + test_votes @ weights[1:] > 0) == test_labels)
    assert model_accuracy > np.mean((test_votes.sum(axis=1) > 0) == test_labels) + 0.05


def test_empty_corpus(spark):
    assert detect_pii(corpus(spark, [])).isEmpty()
