import pyarrow as pa
import pytest

import corpus_pipeline
from stridewatch.sources.scratch import stage
from tests.compare import collect_sorted_rows
from tests.llm.made_up import corpus, make_edge_case_rows, generate_text
from tests.made_up import write_tables

BENCHMARK_ITEM = generate_text("item", 14)
FOOTER = "Subscribe to our made-up newsletter today."
CLEAN_ROWS = [(n, f"{generate_text(n, 80)}\n{FOOTER}") for n in range(40)]
SPAM_ROWS = [(100 + n, "BUY!! " * (60 + n)) for n in range(20)]
COPY = (200, CLEAN_ROWS[3][1])
NEAR_COPY = (201, f"{generate_text(4, 80)} and more")
CONTAMINATED_ROW = (
    202,
    f"{generate_text('before', 40)} {BENCHMARK_ITEM} {generate_text('after', 40)}",
)
ROWS = [*CLEAN_ROWS, *SPAM_ROWS, COPY, NEAR_COPY, CONTAMINATED_ROW]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    labelled_ids = [doc_id for doc_id, _ in CLEAN_ROWS + SPAM_ROWS]
    tables = {
        "documents": corpus(spark, ROWS).toArrow(),
        "labels": pa.table(
            {
                "doc_id": labelled_ids,
                "quality": [int(doc_id < 100) for doc_id in labelled_ids],
            }
        ),
        "benchmark": pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


def test_pipeline_packs_exactly_the_clean_documents(spark, data_dir):
    pieces = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {doc_id for doc_id, _ in CLEAN_ROWS}


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", SPAM_ROWS),
        ("line_dedup", [COPY]),
        ("minhash_near_dedup", [*SPAM_ROWS[1:], COPY, NEAR_COPY]),
        ("benchmark_decontamination", [CONTAMINATED_ROW]),
    ],
)
def test_filter_stage_drops_expected_rows_and_handles_edge_cases(
    spark, data_dir, name, dropped
):
    docs = corpus(spark, ROWS + make_edge_case_rows())
    filtered_docs = stage(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    assert filtered_docs.dtypes == docs.dtypes
    expected = {doc_id: text for doc_id, text in ROWS if (doc_id, text) not in dropped}
    if name == "line_dedup":
        expected = {
            doc_id: text.removesuffix(f"\n{FOOTER}") if doc_id else text
            for doc_id, text in expected.items()
        }
    actual = collect_sorted_rows(
        filtered_docs.where("doc_id < 9000"), "doc_id", "text", "n_chars"
    )
    assert sorted(actual) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    assert filtered_docs.where("doc_id = 9005").count() == (
        1 if name.endswith("dedup") else 2
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_corpus(spark, data_dir, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, corpus(spark, []), data_dir
    ).isEmpty()
