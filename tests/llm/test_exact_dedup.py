import re
from importlib import resources

import duckdb
from pyspark.sql import functions as F

from stridewatch import llm
from stridewatch.llm import queries
from stridewatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import corpus, make_edge_case_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
WHITESPACE_ROWS = list(
    enumerate(["a b", "a\t\n b", "a\vb", "a  b", " a b", "a b", "A b"] + ["crowd"] * 40)
)


def brute_force(rows):
    normalized = [
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id


def test_report_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        (resources.files(llm) / "sql/exact_copy_groups.sql").read_text()
    ).fetchall()
    assert_same_rows(queries.exact_copy_groups(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(spark):
    rows = WHITESPACE_ROWS + make_edge_case_rows()
    assert_same_rows(
        find_exact_duplicates(corpus(spark, rows)).select(*RESULT_COLUMNS),
        brute_force(rows),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    actual = find_exact_duplicates(
        corpus(spark, WHITESPACE_ROWS), salts=2, digest=F.length
    )
    assert_same_rows(actual.select(*RESULT_COLUMNS), brute_force(WHITESPACE_ROWS))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = corpus(
        spark, [(2, "a b"), (1, "a  b"), (1, "a  b"), (None, "a b"), (None, "c")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "a  b"),
        (None, "c"),
    ]


def test_empty_corpus(spark):
    assert find_exact_duplicates(corpus(spark, [])).isEmpty()
