"""Read and write individual WARC records, either uncompressed or as one gzip member each."""

import io
import struct
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with the extra field "sl", where crawlers store the member's compressed and
# uncompressed sizes. It lets a reader skip a record without decompressing it.
_SIZED_GZIP_HEADER = struct.Struct("<4s6xH2sHII")
_GZIP_FEXTRA_PREFIX = GZIP_MAGIC + b"\x08\x04"

_COMPRESSION_LEVEL = 1
_MAX_FIRST_LINE_BYTES = 2**10
_ESCAPES = {code: quote(chr(code)) for code in (*range(0x20), 0x7F)}


class MalformedArchive(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and parts not requested are None."""

    offset: int
    headers: dict[str, str]
    http_status: int | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None


def format_record(
    headers: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    if not "".join(lines).isprintable():
        lines = [line.translate(_ESCAPES) for line in lines]
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    record = b"".join([warc_header, CRLF * 2, block, CRLF * 2])
    if not compress:
        return record
    compressed = zlib.compress(record, _COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    member_size = _SIZED_GZIP_HEADER.size + len(compressed) + 8
    gzip_header = _SIZED_GZIP_HEADER.pack(
        _GZIP_FEXTRA_PREFIX, 12, b"sl", 8, member_size, len(record)
    )
    return (
        gzip_header + compressed + struct.pack("<II", zlib.crc32(record), len(record))
    )


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict[str, str]], bool],
    with_payload: bool = True,
) -> Iterator[Record]:
    """Yield the records whose WARC headers match `predicate`, skipping the blocks of the rest."""
    while True:
        offset = file.tell()
        prefix = file.read(_SIZED_GZIP_HEADER.size)
        file.seek(offset)
        if not prefix.startswith(GZIP_MAGIC):
            yield from _records(file, None, predicate, with_payload)
            return
        member = io.BufferedReader(_GzipMemberReader(file), 2048)
        member_size = _parse_member_size(prefix)
        if member_size is None:
            yield from _records(member, offset, predicate, with_payload)
            continue
        if (headers := _read_warc_headers(member)) and predicate(headers):
            yield _parse_block(member, offset, headers, with_payload)[0]
            if with_payload:
                member.read()
        if file.seek(offset + member_size - 1) and not file.read(1):
            raise MalformedArchive("the file ends inside a record")


def _records(
    stream: BinaryIO, member_offset: int | None, predicate: Callable, with_payload: bool
) -> Iterator[Record]:
    while True:
        record_offset = stream.tell() if member_offset is None else member_offset
        if not (headers := _read_warc_headers(stream)):
            return
        remaining = int(headers["content-length"])
        if predicate(headers):
            record, remaining = _parse_block(
                stream, record_offset, headers, with_payload
            )
            yield record
        _skip(stream, remaining)
        stream.readline()
        stream.readline()


def _read_warc_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (line := stream.readline(_MAX_FIRST_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"expected a record, found {line[:40]!r}")
    headers, _ = _fields(stream, sys.maxsize)
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchive("a record has no Content-Length")
    return headers


def _fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to an empty line or `limit` bytes; return them and the remaining limit."""
    fields, name = {}, ""
    while limit and (raw_line := stream.readline(limit)):
        limit -= len(raw_line)
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields, limit


def _parse_block(
    stream: BinaryIO, offset: int, headers: dict[str, str], with_payload: bool
) -> tuple[Record, int]:
    """Parse a content block, and return the record and the number of unread bytes in the block."""
    remaining = int(headers["content-length"])
    status = None
    http_headers = None
    if remaining and headers.get("content-type", "").lower().startswith(
        "application/http"
    ):
        start_line = stream.readline(remaining)
        tokens = start_line.split()
        status = (
            int(tokens[1])
            if tokens[1:] and len(tokens[1]) == 3 and tokens[1].isdigit()
            else None
        )
        http_headers, remaining = _fields(stream, remaining - len(start_line))
    if not with_payload:
        return Record(offset, headers, status, http_headers), remaining
    payload = stream.read(remaining)
    if len(payload) < remaining:
        raise MalformedArchive("the file ends inside a record")
    if http_headers and "chunked" in http_headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked_body(payload)
    return Record(offset, headers, status, http_headers, payload), 0


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be parsed as chunks.

    Some crawlers keep the Transfer-Encoding header but store the body already decoded.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while (chunk_size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(chunk_size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _skip(stream: BinaryIO, num_bytes: int) -> None:
    if num_bytes > 1 and stream.seekable():
        stream.seek(num_bytes - 1, io.SEEK_CUR)
        num_bytes = 1
    while num_bytes:
        if not (skipped := stream.read(min(num_bytes, 2**20))):
            raise MalformedArchive("the file ends inside a record")
        num_bytes -= len(skipped)


def _parse_member_size(prefix: bytes) -> int | None:
    if len(prefix) < _SIZED_GZIP_HEADER.size:
        return None
    magic, _, field_id, field_length, size, _ = _SIZED_GZIP_HEADER.unpack(prefix)
    return (
        size
        if (magic, field_id, field_length) == (_GZIP_FEXTRA_PREFIX, b"sl", 8) and size
        else None
    )


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress one gzip member. Once fully read, the file is positioned just after it."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, decompressed = self._inflater, b""
        while not decompressed and not inflater.eof:
            if not (compressed := inflater.unconsumed_tail or self._file.read(8192)):
                raise MalformedArchive("the file ends inside a record")
            decompressed = inflater.decompress(compressed, len(buffer))
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
