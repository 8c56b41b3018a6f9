"""Read and write web pages as WARC archives.

Tasks stream archives through Arrow's filesystem API, so they can be stored on a shared mount, HDFS,
S3 or GCS. The unit of work is one archive.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stridewatch.llm.batches import SLICE_BYTES, slices
from stridewatch.llm.corpus import text_or_empty
from stridewatch.llm.warc_format import (
    WarcRecord,
    encode_record,
    read_records,
    sha1_base32,
)
from stridewatch.operators.joins import lookup_join, skew_join
from stridewatch.sources.files import Folder
from stridewatch.sources.scratch import stage

ARCHIVE_BYTES = 2**30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROW_OVERHEAD_BYTES = 256
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Returns the ``path`` and number of ``records`` of each archive. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record and the
    others become revisit records. Archives are renamed to their final paths only when complete, and a
    retried task writes the same filenames.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids rank lowest.
    Each duplicate row gets a record, and rows tied for the largest id are all responses. Records are
    never split, regardless of size. Empty input produces no archives, and other columns are ignored.
    """
    output_dir = Folder(pages_df.sparkSession, output_dir).create().uri
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["payload"])
        )
        gzip_members = (
            _encode_page_record(page, written_at)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive_idx, first_member in enumerate(gzip_members):
            filename = (
                f"pages-{TaskContext.get().partitionId():06d}-{archive_idx:03d}.warc.gz"
            )
            num_records = _write_archive(
                output_dir,
                filename,
                itertools.chain([first_member], gzip_members),
                archive_bytes,
            )
            yield pa.record_batch(
                {"path": [f"{output_dir}/{filename}"], "records": [num_records]}
            )

    sorted_df = lookup_join(
        hashed_df, originals_df, "content", how="left"
    ).sortWithinPartitions("page_id", "content")
    return stage(sorted_df.mapInArrow(write_partition, "path string, records long"))


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Read the archives in the ``path`` column, returning one row per record with its ``payload``.

    ``problem`` is null if the framing, gzip checksum and declared digests are valid. Corruption affects
    only the records it overlaps. ``payload_digest`` is the base32 SHA-1 of the payload as read, or the
    declared digest for a revisit record. Null paths are skipped, and duplicate paths are read once.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, fs_path = _resolve_filesystem(path)
            with file_system.open_input_file(fs_path) as archive:
                yield from _to_record_batches(
                    _record_to_row(path, record) for record in read_records(archive)
                )

    paths_df = archives_df.select("path").dropna().distinct()
    records_df = paths_df.repartition(max(1, paths_df.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def index_records(records_df: DataFrame) -> DataFrame:
    """Build a record index that replaces ``payload`` with ``payload_bytes`` and resolves revisits.

    A revisit takes its length and ``refers_to`` page id from the response it references. Its ``problem``
    is set if no valid response matches that record id and digest.
    """
    index_df = stage(
        records_df.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses_df = index_df.where(
        "record_type = 'response' AND problem IS NULL"
    ).select(
        F.col("record_id").alias("refers_to_record"),
        "payload_digest",
        "payload_bytes",
        F.col("page_id").alias("refers_to"),
    )
    revisits_df = index_df.where(is_revisit).drop("payload_bytes")
    resolved_df = skew_join(
        revisits_df,
        responses_df.distinct(),
        "refers_to_record",
        "payload_digest",
        how="left",
    )
    missing_response_error = F.when(
        F.isnull("payload_bytes"), "the revisited response is missing"
    )
    resolved_df = resolved_df.withColumn(
        "problem", F.coalesce("problem", missing_response_error)
    )
    return index_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _encode_page_record(page: dict, written_at: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{page['content'].hex()}').urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": written_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return encode_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original_id"]),
    }
    return encode_record(headers | revisit_headers, http_header)


def _write_archive(
    output_dir: str, filename: str, gzip_members: Iterator[bytes], archive_bytes: int
) -> int:
    """Write gzip members until the archive reaches ``archive_bytes``, and return the number written."""
    file_system, fs_path = _resolve_filesystem(output_dir)
    temp_path = f"{fs_path}/.{filename}.{uuid.uuid4().hex}"
    num_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        while archive.tell() < archive_bytes and (member := next(gzip_members, None)):
            archive.write(member)
            num_records += 1
    file_system.move(temp_path, f"{fs_path}/{filename}")
    return num_records


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record_to_row(path: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    if get_header("warc-type") == "revisit":
        digest = get_header("warc-payload-digest", "").partition(":")[2].upper()
    else:
        digest = None if record.payload is None else sha1_base32(record.payload)
    return {
        "path": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "page_id": get_header("page-id"),
        "url": get_header("warc-target-uri"),
        "payload": record.payload,
        "payload_digest": digest,
        "problem": record.problem,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ROW_OVERHEAD_BYTES + len(row["payload"] or b"")
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
