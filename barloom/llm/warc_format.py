"""Serialize and parse WARC records. Headers are read eagerly and content blocks lazily."""

import io
import re
import struct
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from barloom.errors import InputError

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | \Z")

# A gzip header whose 'sl' extra field holds the member's compressed and uncompressed lengths.
# Crawlers write it so that readers can skip a record without decompressing it.
_GZIP_HEADER_FORMAT = "<4s6xH2sHII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = b"\x1f\x8b\x08\x04"
_SKIP_LENGTH_SUBFIELD_ID = b"sl"


class MalformedArchiveError(InputError, ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


class WarcRecord(NamedTuple):
    """A WARC record with ``headers`` keyed by lowercase name.

    ``read_block`` can be called only once, and only before advancing to the next record.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record. Omits null headers and percent-encodes control characters."""
    lines = [
        f"{name}: {_UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), str(value))}".encode()
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return _CRLF.join([b"WARC/1.1", *lines, b"", block, b"", b""])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member with its length in the header."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    length = _GZIP_HEADER_BYTES + len(compressed) + len(trailer)
    header = struct.pack(
        _GZIP_HEADER_FORMAT,
        _GZIP_FEXTRA_PREFIX,
        12,
        _SKIP_LENGTH_SUBFIELD_ID,
        8,
        length,
        len(record),
    )
    return header + compressed + trailer


def read_records(
    file: BinaryIO, start: int = 0, end: int | None = None
) -> Iterator[WarcRecord]:
    """Yield the records between two record boundaries of a seekable plain or gzipped archive.

    Unread blocks are skipped, which requires decompression only for gzip members without a
    skip-length field. The offset of a gzipped record is that of its gzip member.
    """
    end = file.seek(0, io.SEEK_END) if end is None else end
    offset = file.seek(start)
    while offset < end:
        prefix = file.read(_GZIP_HEADER_BYTES)
        file.seek(offset)
        if prefix.startswith(_GZIP_FEXTRA_PREFIX[:2]):
            yield from _read_member_records(file, offset, prefix)
        elif headers := _read_headers(file):
            block = _BlockReader(file, headers)
            yield WarcRecord(offset, headers, block.read)
            file.seek(block.unread + 2 * len(_CRLF), io.SEEK_CUR)
        offset = file.tell()
    if offset > end:
        raise MalformedArchiveError("the last record is cut short")


def get_split_index_path(archive_path: str) -> str:
    """Return the path of the index listing record boundaries at which an archive can be split.

    Boundaries cannot be found by scanning, because a payload may itself contain an archive. The
    index holds ascending little-endian int64 offsets, from 0 to the archive size.
    """
    return f"{archive_path}.borders"


def serialize_split_index(offsets: Sequence[int]) -> bytes:
    """Serialize record boundary offsets as little-endian int64 values."""
    return struct.pack(f"<{len(offsets)}q", *offsets)


def align_to_record_boundaries(
    split_index: bytes, file_size: int, start: int, end: int
) -> tuple[int, int]:
    """Round both ends of a byte range up to an indexed boundary, keeping ranges contiguous.

    An index that does not match the file size is ignored, so the first range gets the whole file.
    """
    boundaries = struct.unpack_from(f"<{len(split_index) // 8}q", split_index)
    if boundaries[:1] + boundaries[-1:] != (0, file_size):
        boundaries = (0, file_size)
    return (
        boundaries[bisect_left(boundaries, start)],
        boundaries[bisect_left(boundaries, end)],
    )


def parse_http_response(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code, if any, and the body, decoding chunked transfer encoding."""
    http_headers, *rest = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", http_headers)
    body = b"".join(rest)
    if re.search(rb"(?im)^transfer-encoding:.*chunked", http_headers):
        body = _decode_chunked_body(body)
    return int(status_match[1]) if status_match else None, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})[ \t]*(;.*)?\r\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body


def _read_member_records(
    file: BinaryIO, offset: int, gzip_header: bytes
) -> Iterator[WarcRecord]:
    prefix, _, subfield_id, _, length, _ = struct.unpack(
        _GZIP_HEADER_FORMAT, gzip_header.ljust(_GZIP_HEADER_BYTES)
    )
    has_skip_length = (prefix, subfield_id) == (
        _GZIP_FEXTRA_PREFIX,
        _SKIP_LENGTH_SUBFIELD_ID,
    ) and length > 0
    member = io.BufferedReader(_GzipMemberReader(file), buffer_size=1024)
    while headers := _read_headers(member):
        block = _BlockReader(member, headers)
        yield WarcRecord(offset, headers, block.read)
        if has_skip_length and block.unread:
            file.seek(offset + length)
            return
        while block.unread:
            block.read(1 << 20)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read the next record's headers, or return ``{}`` at EOF. Repeated ones are comma-joined."""
    while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version:
        return {}
    if not version.startswith(b"WARC/"):
        raise MalformedArchiveError(f"expected a record, found {version[:20]!r}")
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).rstrip(_CRLF).decode(errors="replace")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchiveError("a record has no Content-Length")
    return headers


class _BlockReader:
    def __init__(self, stream: BinaryIO, headers: Mapping[str, str]) -> None:
        self._stream = stream
        self.unread = int(headers["content-length"])

    def read(self, max_bytes: int | None = None) -> bytes:
        n_bytes = min(self.unread, max_bytes or self.unread)
        if len(data := self._stream.read(n_bytes)) < n_bytes:
            raise MalformedArchiveError("a record is cut short")
        self.unread -= n_bytes
        return data


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned just past the member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            if not (
                compressed := self._inflater.unconsumed_tail or self._file.read(1 << 13)
            ):
                raise MalformedArchiveError("a gzip member is cut short")
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
