"""Tests for WARC round trips and for reading deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io

import pytest

from stridewatch.llm import queries
from stridewatch.llm.warc import index_records, read_archives, write_archives
from stridewatch.llm.warc_format import encode_record, read_records
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import corpus, make_edge_case_rows, generate_text, stored
from tests.made_up import make_df

REPORT = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    generate_text("block", 20_000).encode(),
]
GZIP_MEMBERS = [encode_record({"WARC-Type": "resource"}, block) for block in BLOCKS]


def brute_force(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    for page_id, payload in payloads:
        canonical_id = max(
            (i for i, other in payloads if other == payload and i is not None),
            default=None,
        )
        record = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record


def make_pages(spark, rows):
    url_expr = (
        "IF(doc_id % 2 = 0, 'http://example.com/é\\r\\nContent-Length: 1', NULL) AS url"
    )
    return corpus(spark, rows).selectExpr(
        "*", "doc_id AS page_id", "text AS html", url_expr
    )


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new, 1))


def test_archived_pages_matches_brute_force(spark, small_dir):
    expected = brute_force(stored(small_dir, "pages", "page_id", "html"))
    assert_same_rows(queries.archived_pages(spark, small_dir), expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = make_edge_case_rows() + [(n, "<p>same\r\n\r\n</p>") for n in range(20)]
    archives = write_archives(
        make_pages(spark, rows), f"{tmp_path}/some archives", archive_bytes=2000
    )
    records = read_archives(archives)
    assert archives.count() > 3 and set(collect_sorted_rows(records, "problem")) == {
        (None,)
    }
    assert_same_rows(index_records(records).select(*REPORT), brute_force(rows))
    payloads = {
        row.payload.decode()
        for row in records.where("record_type = 'response'").collect()
    }
    assert payloads == {html or "" for _, html in rows}
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "some archives").iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)


def test_small_payloads_are_not_deduplicated_and_missing_response_is_reported(
    spark, tmp_path
):
    pages = make_pages(spark, [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")])
    records = read_archives(
        write_archives(pages, f"{tmp_path}/archives", min_revisit_bytes=3)
    )
    assert collect_sorted_rows(
        index_records(records.where("page_id < 4")), "page_id", "record_type", "problem"
    ) == [
        (1, "response", None),
        (2, "response", None),
        (3, "revisit", "the revisited response is missing"),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**15])
def test_read_records_is_independent_of_chunk_size(chunk_bytes):
    records = list(read_records(io.BytesIO(b"".join(GZIP_MEMBERS)), chunk_bytes))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in BLOCKS
    ]
    assert [record.offset for record in records] == [
        0,
        len(GZIP_MEMBERS[0]),
        len(GZIP_MEMBERS[0] + GZIP_MEMBERS[1]),
    ]


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (
            replace_in_gzip_member(GZIP_MEMBERS[1], b"Length: 3\r", b"Length: 4\r"),
            "block digest",
        ),
        (
            replace_in_gzip_member(GZIP_MEMBERS[1], b"Length: 35", b"Length: 34"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(GZIP_MEMBERS[1], b"Length: 35", b"Length: 99"),
            "Content-Length",
        ),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"text"),
            "payload digest",
        ),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"not a record"), "not a WARC record"),
        (b"stray bytes", "incorrect header"),
    ],
    ids=["block", "short", "long", "payload", "checksum", "foreign", "stray"],
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    first, corrupt, last = read_records(
        io.BytesIO(GZIP_MEMBERS[0] + damaged + GZIP_MEMBERS[2])
    )
    assert complaint in corrupt.problem
    assert (first.problem, last.problem, last.payload) == (None, None, BLOCKS[2])


def test_truncated_archive_is_reported():
    problems = [
        record.problem
        for record in read_records(io.BytesIO(b"".join(GZIP_MEMBERS)[:-20]))
    ]
    assert problems == [None, None, "the archive ends inside a record"]


def test_empty_input(spark, tmp_path):
    archives = write_archives(make_pages(spark, []), f"{tmp_path}/archives").select(
        "path"
    )
    assert index_records(
        read_archives(archives.union(make_df(spark, [(None,)], "path string")))
    ).isEmpty()
