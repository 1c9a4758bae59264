"""Serialise and parse WARC 1.1 records (ISO 28500), uncompressed or one gzip member per record."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the "sl" extra field, which holds the member's compressed and uncompressed sizes.
MEMBER_START = GZIP_MAGIC + b"\x08\x04"
SKIP_FIELD = b"\x0c\x00sl\x08\x00"
MEMBER_HEADER_FORMAT = "<4s6x6sII"
HEADER_LINE_BYTES = 1 << 20
READ_BYTES = 1 << 14

Headers = dict[str, str]


def pack_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member that stores its length, so readers can seek past it."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    warc_header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    record = warc_header.encode() + block + b"\r\n\r\n"
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    length = struct.calcsize(MEMBER_HEADER_FORMAT) + len(body)
    return (
        struct.pack(MEMBER_HEADER_FORMAT, MEMBER_START, SKIP_FIELD, length, len(record))
        + body
    )


def read_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its block.

    Blocks are read lazily, and skipped unless requested before advancing to the next record. In
    gzip data without member lengths, a skipped block must still be decompressed to find its end.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    header_bytes = struct.calcsize(MEMBER_HEADER_FORMAT)
    while offset < file_size:
        header = file.read(header_bytes).ljust(header_bytes)
        prefix, extra_field, length, _ = struct.unpack(MEMBER_HEADER_FORMAT, header)
        file.seek(offset)
        if (prefix, extra_field) != (MEMBER_START, SKIP_FIELD):
            is_gzipped = prefix.startswith(GZIP_MAGIC)
            yield from _read_unframed_records(
                gzip.GzipFile(fileobj=file) if is_gzipped else file
            )
            return
        if not header_bytes < length <= file_size - offset:
            raise EOFError("the archive ends inside a record")
        member = io.BufferedReader(_GzipMember(file, length), 512)
        if headers := _read_headers(member):
            yield headers, _make_block_reader(member, headers)
        offset = file.seek(offset + length)


def parse_http_message(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (``None`` if not a response) and its dechunked body."""
    stream = io.BytesIO(block)
    version, code, *_ = *stream.readline().split(), b"", b""
    is_response = version.startswith(b"HTTP/") and len(code) == 3 and code.isdigit()
    status = int(code) if is_response else None
    is_chunked = "chunked" in _read_fields(stream).get("transfer-encoding", "").lower()
    body = stream.read()
    return status, _decode_chunked_body(body) if is_chunked else body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while (chunk_size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(chunk_size))
            stream.readline()
    except (ValueError, OverflowError):
        # Some crawlers dechunk the body but keep the Transfer-Encoding header.
        return body
    return b"".join(chunks)


def _read_unframed_records(
    stream: BinaryIO,
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    while headers := _read_headers(stream):
        block_end = stream.tell() + int(headers["content-length"])
        yield headers, _make_block_reader(stream, headers)
        if stream.tell() < block_end:
            stream.seek(block_end - 1)
            if not stream.read(1):
                raise EOFError("the archive ends inside a record")


def _make_block_reader(stream: BinaryIO, headers: Headers) -> Callable[[], bytes]:
    def read_block() -> bytes:
        block = stream.read(length := int(headers["content-length"]))
        if len(block) < length:
            raise EOFError("the archive ends inside a record")
        return block

    return read_block


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (line := stream.readline(HEADER_LINE_BYTES)).isspace():
        continue
    if not line:
        return None
    headers = _read_fields(stream) if line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("expected a WARC record with a Content-Length")
    return headers


def _read_fields(stream: BinaryIO) -> Headers:
    """Parse header fields up to the first blank line.

    Folded lines are joined with a space, and repeated fields with a comma.
    """
    fields, name = {}, None
    while (
        line := stream.readline(HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member of known length."""

    def __init__(self, file: BinaryIO, length: int):
        self._file, self._unread = file, length
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._unread, READ_BYTES))
                self._unread -= len(compressed)
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise EOFError("the archive ends inside a record")
        return 0
