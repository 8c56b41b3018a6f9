import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stridewatch.llm import queries
from stridewatch.llm.additive_model import fit_additive_model
from stridewatch.llm.quality import drop_low_quality, quality_score, train_quality_model
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import corpus, make_edge_case_rows, generate_text, stored
from tests.made_up import make_df, write_tables

LABELS_DDL = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_per_class_recall_is_high_on_held_out_documents(spark, large_sample_dir):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, large_sample_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(i) and row.predicted == (row.score >= 0.3)
        for i, row in scores.items()
    )
    labels = stored(large_sample_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        is_correct = [
            scores[i].predicted == label
            for i, quality in labels
            if quality == label and is_held_out(i)
        ]
        assert np.mean(is_correct) >= 0.97


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = stored(small_dir, "labels", "doc_id", "quality")
    flipped_labels = pa.Table.from_pylist(
        [{"doc_id": i, "quality": q ^ is_held_out(i)} for i, q in labels]
    )
    write_tables(
        tmp_path,
        {
            "labels": flipped_labels,
            "documents": pq.read_table(f"{small_dir}/documents.parquet"),
        },
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, small_dir),
    )


def test_interaction_term_captures_signal_missed_by_main_effects():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    accuracy = {}
    for interactions in (0, 1):
        model = fit_additive_model(
            features[:3000], labels[:3000], interactions=interactions
        )
        accuracy[interactions] = np.mean(
            model.probabilities(features[3000:]).round() == labels[3000:]
        )
    assert (1, 3) in model.tables
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95


def test_handles_edge_case_rows_and_labels(spark):
    # The low-quality documents are synthetic: a single repeated word.
    rows = [
        (n, generate_text(n, 80) if n % 2 else "BUY!! " * (60 + n)) for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(60)] + [(1, 1), (2, None), (None, 0), (777, 0)]
    docs = corpus(spark, rows + make_edge_case_rows())
    model = train_quality_model(
        docs, make_df(spark, labels, LABELS_DDL), max_training_rows=40
    )
    scores = collect_sorted_rows(docs.select("doc_id", quality_score(model)))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]
    filtered_docs = drop_low_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(
        filtered_docs.where("doc_id < 80").select("doc_id"),
        [(n,) for n in range(1, 80, 2)],
    )


def test_empty_labels_or_corpus(spark):
    docs = corpus(spark, [(1, "text")])
    empty_docs = corpus(spark, [])
    model = train_quality_model(empty_docs, make_df(spark, [], LABELS_DDL))
    assert collect_sorted_rows(docs.select(quality_score(model))) == [(0.5,)]
    assert drop_low_quality(empty_docs, model).isEmpty()
