import itertools
import zlib
from importlib import resources

import duckdb
from pyspark.sql import functions as F

from stridewatch import llm
from stridewatch.llm import queries
from stridewatch.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import corpus, make_edge_case_rows, stored


def test_report_matches_reference_sql_and_shards_are_balanced(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        (resources.files(llm) / "sql/shard_slots.sql").read_text()
    ).fetchall()
    report = queries.balanced_shards(spark, sample_dir).toPandas()
    assert_same_rows(
        report[["doc_id", "size", "shard", "slot"]].to_numpy().tolist(), expected
    )
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    assert list(report.text_crc32) == [
        zlib.crc32(texts[doc_id].encode()) for doc_id in report.doc_id
    ]
    shard_sizes = report.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(24))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= report["size"].max()


def test_writes_edge_case_rows_in_order_with_contiguous_slots(spark, tmp_path):
    rows = make_edge_case_rows() + [(n, "y" * 5000) for n in range(60)]
    write_shards(corpus(spark, rows), 6, f"{tmp_path}/shards")
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards").orderBy("shard", "slot").collect()
    )
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], rows)
    assert [row.doc_id for row in written_rows] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i or 0)
    )
    assert {(row["row"], row["a.b"]) for row in written_rows} == {("extra", "extra")}
    for _, shard_rows in itertools.groupby(written_rows, lambda row: row.shard):
        assert all(row.slot == index for index, row in enumerate(shard_rows))


def test_distributes_duplicate_rows_evenly_across_shards(spark):
    sharded_docs = assign_shards(corpus(spark, [(1, "same")] * 40), 4)
    assert collect_sorted_rows(
        sharded_docs.groupBy("shard").agg(F.count_distinct("slot"))
    ) == [(n, 10) for n in range(4)]


def test_empty_corpus(spark):
    assert assign_shards(corpus(spark, []), 24).isEmpty()
