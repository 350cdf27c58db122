"""Parse and serialize WARC records (ISO 28500). Headers are read first so blocks can be skipped."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

# Guards against decompression bombs, which can expand 1000x and exhaust a task's memory.
MAX_INFLATED_BYTES = 128 * 1024 * 1024

_GZIP_MAGIC = b"\x1f\x8b"
# Header of a gzip member whose "sl" extra field holds its compressed and uncompressed sizes.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS_HEADER = b"\x0c\x00sl\x08\x00"

_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_COMPRESSION_LEVEL = 4
_AUTO_DETECT_WBITS = 32 + zlib.MAX_WBITS


class RecordContent(NamedTuple):
    """Parsed content of a record block. For non-HTTP records, the whole block is the payload."""

    http_status: int | None
    http_headers: dict[str, str] | None
    payload: bytes | None


@dataclass(frozen=True)
class WarcRecord:
    """A record's headers, keyed by lowercase name, and a stream positioned at its block."""

    headers: dict[str, str]
    stream: BinaryIO
    end: int

    def content(self, with_payload: bool) -> RecordContent:
        """Read the block. If ``with_payload`` is false, parse only the HTTP status and headers."""
        status, http_headers = None, None
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        if is_http and self.stream.tell() < self.end:
            status_line, *lines = list(_read_header_lines(self.stream, self.end)) or [
                ""
            ]
            version, code, *_ = [*status_line.split(), "", ""]
            status = (
                int(code) if version.startswith("HTTP/") and code.isdecimal() else None
            )
            http_headers = _fields(lines)
        if not with_payload:
            return RecordContent(status, http_headers, None)
        length = self.end - self.stream.tell()
        body = self.stream.read(length)
        if len(body) < length:
            raise ValueError("A record ends before its stated length.")
        return RecordContent(status, http_headers, _decode(body, http_headers or {}))


def read_records(file: io.BufferedReader) -> Iterator[WarcRecord]:
    """Yield records from a plain or gzipped archive. Each is valid until the iterator advances.

    Unread blocks are never decoded. Plain archives seek past them, and gzip members that declare
    their size are skipped without decompressing the block.
    """
    while header := file.read(_MEMBER_HEADER_BYTES):
        magic, extra, member_size, _ = struct.unpack(
            _MEMBER_HEADER_FORMAT, header.ljust(_MEMBER_HEADER_BYTES)
        )
        if (
            magic == _GZIP_FEXTRA_PREFIX
            and extra == _SKIP_LENGTHS_HEADER
            and member_size > len(header)
        ):
            member = header + file.read(member_size - len(header))
            if len(member) < member_size:
                raise ValueError("A gzip member ends before its stated length.")
            if record := _read_next_record(gzip.GzipFile(fileobj=io.BytesIO(member))):
                yield record
        else:
            file.seek(-len(header), io.SEEK_CUR)
            is_gzipped = header.startswith(_GZIP_MAGIC)
            yield from _iter_records(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
            )


def serialize_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record as one gzip member that declares its size, escaping header line breaks."""
    fields = "".join(
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}\r\n" for name, value in headers
    )
    warc_header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    record = warc_header.encode() + block + b"\r\n\r\n"
    deflated = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_size = _MEMBER_HEADER_BYTES + len(deflated) + len(trailer)
    gzip_header = struct.pack(
        _MEMBER_HEADER_FORMAT,
        _GZIP_FEXTRA_PREFIX,
        _SKIP_LENGTHS_HEADER,
        member_size,
        len(record),
    )
    return gzip_header + deflated + trailer


def _iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while record := _read_next_record(stream):
        yield record
        stream.seek(record.end)
        if stream.read(1) not in (b"\r", b"\n"):
            raise ValueError("A record does not end at its stated length.")


def _read_next_record(stream: BinaryIO) -> WarcRecord | None:
    version = next((line for line in iter(stream.readline, b"") if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"A record begins with {version[:40]!r}.")
    headers = _fields(_read_header_lines(stream))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record states no length.")
    return WarcRecord(headers, stream, stream.tell() + int(headers["content-length"]))


def _read_header_lines(stream: BinaryIO, end: int = 2**62) -> Iterator[str]:
    """Yield lines until the next empty line or byte offset ``end``."""
    remaining = end - stream.tell()
    while (line := stream.readline(remaining)).strip(b"\r\n"):
        remaining -= len(line)
        yield line.decode(errors="replace")


def _fields(lines: Iterable[str]) -> dict[str, str]:
    """Parse headers by lowercase name, unfolding continuation lines and comma-joining repeats."""
    fields, name = {}, None
    for line in lines:
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r\n")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode(body: bytes, http_headers: dict[str, str]) -> bytes:
    """Dechunk and decompress a body, ignoring failures because crawlers often store it decoded."""
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        with suppress(ValueError):
            body = _decode_chunked(body)
    if http_headers.get("content-encoding", "").lower() in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        body = _decompress(body)
    return body


def _decompress(body: bytes) -> bytes:
    """Inflate gzip, zlib or raw deflate, unless the output would exceed ``MAX_INFLATED_BYTES``."""
    for wbits in (_AUTO_DETECT_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            inflater = zlib.decompressobj(wbits)
            inflated = inflater.decompress(body, MAX_INFLATED_BYTES)
            # Raw deflate has no checksum, so a plain text prefix can decode as valid by chance.
            if inflater.eof and (
                wbits == _AUTO_DETECT_WBITS or not inflater.unused_data
            ):
                return inflated
    return body


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)
