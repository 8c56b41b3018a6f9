"""Read and write WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 2**15
MAX_HEADER_BYTES = 2**22
COMPRESSION_LEVEL = 3

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A WARC record and its byte ``offset`` in the archive. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


class FramingError(Exception):
    """Raised when a gzip member does not contain exactly one WARC record."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest and omitting null headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    record = b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(
    archive: BinaryIO, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[WarcRecord]:
    """Yield records in archive order, holding only one in memory at a time.

    A digest mismatch is reported in the record's ``problem`` field. A corrupt byte range that cannot be
    decompressed or parsed yields a single record with ``problem`` set and no content, and reading
    resumes at the next valid member.
    """
    reader = _GzipMemberReader(archive, chunk_bytes)
    in_corrupt_range = False
    while reader.open_next():
        try:
            headers, block = _parse_member(reader)
        except (FramingError, zlib.error) as error:
            if not in_corrupt_range:
                yield WarcRecord(reader.offset, {}, None, str(error))
            in_corrupt_range = True
            reader.skip_damage()
            continue
        in_corrupt_range = False
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        yield WarcRecord(
            reader.offset, headers, payload, _check_digests(headers, block, payload)
        )


class _GzipMemberReader:
    """Streaming reader that decompresses a file's gzip members sequentially and on demand."""

    def __init__(self, file: BinaryIO, chunk_bytes: int):
        self._file = file
        self._chunk_bytes = chunk_bytes
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = 0

    def open_next(self) -> bool:
        self._pending = self._pending or self._file.read(self._chunk_bytes)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = self._file.tell() - len(self._pending)
        return bool(self._pending)

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes from the current member, or fewer if it ends first."""
        parts = []
        while size > 0 and not self._inflater.eof:
            compressed = self._pending or self._file.read(self._chunk_bytes)
            parts.append(
                self._inflater.decompress(compressed, min(size, self._chunk_bytes))
            )
            at_member_end = self._inflater.eof
            if not (compressed or parts[-1] or at_member_end):
                raise FramingError("the archive ends inside a record")
            self._pending = (
                self._inflater.unused_data
                if at_member_end
                else self._inflater.unconsumed_tail
            )
            size -= len(parts[-1])
        return b"".join(parts)

    def skip_damage(self) -> None:
        """Advance to the first gzip magic number after the start of the current member."""
        self._file.seek(self.offset + 1)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (
            chunk := self._file.read(self._chunk_bytes)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = b"".join(buffer.partition(_GZIP_MAGIC)[1:])


def _parse_member(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    buffer = reader.read(CHUNK_BYTES)
    if not buffer.startswith(b"WARC/"):
        raise FramingError("the member is not a WARC record")
    while _BLANK_LINE not in buffer:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := reader.read(CHUNK_BYTES)):
            raise FramingError("the headers do not end")
        buffer += chunk
    raw_headers, _, body = buffer.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}

    if not headers.get("content-length", "").isdecimal():
        raise FramingError("Content-Length is missing")
    length = int(headers["content-length"])
    # Request one extra byte to reach the end of the member, where zlib verifies the checksum.
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise FramingError("Content-Length does not match the record")
    return headers, body[:length]


def _check_digests(headers: dict[str, str], block: bytes, payload: bytes) -> str | None:
    parts_to_verify = {"block": block}
    # A revisit record's payload digest refers to a payload stored elsewhere.
    if headers.get("warc-type") != "revisit":
        parts_to_verify["payload"] = payload
    for part, data in parts_to_verify.items():
        if digest_header := headers.get(f"warc-{part}-digest"):
            algorithm, _, expected = digest_header.lower().partition(":")
            if algorithm not in ("md5", "sha1", "sha256", "sha512"):
                return f"the {part} digest uses an unknown algorithm"
            digest = hashlib.new(algorithm, data).digest()
            if expected.rstrip("=") not in (
                base64.b32encode(digest).decode().lower().rstrip("="),
                digest.hex(),
            ):
                return f"the {part} digest does not match"
    return None
