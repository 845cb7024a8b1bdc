"""Encode, locate and parse WARC 1.1 (ISO 28500) records, stored one per gzip member."""

import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 2**14
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"\ntransfer-encoding:[ \t]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")

# Deflate stores incompressible data, such as an archive in a payload, verbatim in blocks of at most
# this size. A longer run of consecutive members therefore cannot be nested in another member.
_MAX_STORED_BLOCK = 65_535


class CorruptArchiveError(ValueError):
    """Raised when no valid record starts at an offset where one is expected."""


@dataclass(frozen=True)
class WarcRecord:
    """A record spanning bytes ``[offset, end)`` of its file. Field names are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers and chunked transfer encoding removed."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        headers, _, body = self.block.partition(_HEADER_TERMINATOR)
        return (
            _decode_chunked_body(body)
            if _CHUNKED_HEADER_PATTERN.search(headers)
            else body
        )

    @property
    def url(self) -> str | None:
        """The target URI, without the angle brackets that WARC 1.0 puts around it."""
        url = self.fields.get("warc-target-uri")
        return url[1:-1] if url and url[0] + url[-1] == "<>" else url


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a possibly truncated chunked body. Return it as is if the crawler already decoded it."""
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : end])
        pos = end + len(b"\r\n")
    return b"".join(chunks) if chunks else body


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member, omitting null fields and escaping control characters."""
    lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR)
        + compressor.flush()
    )


def read_records_in_range(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in ``[start, end)``, even if they extend past ``end``.

    Ranges that partition a file yield each record exactly once. Corruption anywhere in the file
    raises :class:`CorruptArchiveError` in at least one of the ranges.
    """
    for offset in _find_gzip_magic_offsets(file, start, end) if start else [0]:
        records = _read_validated_records(file, offset, end)
        try:
            first_record = next(records)
        except CorruptArchiveError:
            if offset == 0:
                raise
            continue
        yield first_record
        yield from records
        return


def _find_gzip_magic_offsets(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        data = file.read_at(
            min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1, offset
        )
        yield from (offset + match.start() for match in re.finditer(_GZIP_MAGIC, data))


def _read_validated_records(
    file: pa.NativeFile, offset: int, end: int
) -> Iterator[WarcRecord]:
    """Read records from ``offset``, yielding each once lookahead confirms that it is not nested.

    The first record of the next range is also validated, because that range would silently skip it
    if it were corrupt.
    """
    pending: deque[WarcRecord] = deque()
    for record in _read_consecutive_records(file, offset):
        pending.append(record)
        while pending and record.end - pending[0].offset > _MAX_STORED_BLOCK:
            if pending[0].offset >= end:
                return
            yield pending.popleft()
    yield from (record for record in pending if record.offset < end)


def _read_consecutive_records(file: pa.NativeFile, offset: int) -> Iterator[WarcRecord]:
    file_size, unused_data = file.size(), b""
    stream = pa.BufferedInputStream(file.get_stream(offset, file_size - offset), 2**20)
    while offset < file_size:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        end = offset
        try:
            while not decompressor.eof:
                data, unused_data = unused_data or stream.read(_READ_BYTES), b""
                chunks.append(decompressor.decompress(data))
                end += len(data)
                if not data or not _VERSION_PREFIX.startswith(
                    chunks[0][: len(_VERSION_PREFIX)]
                ):
                    raise ValueError("cut off, or no WARC record")
            unused_data = decompressor.unused_data
            record = WarcRecord(
                offset, end - len(unused_data), *_parse_record(b"".join(chunks))
            )
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(f"at byte {offset}: {error}") from error
        yield record
        offset = record.end


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = member.partition(_HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.split(":", 1) for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, value in pairs}
    if not header.startswith(_VERSION_PREFIX) or not _MANDATORY_FIELDS <= fields.keys():
        raise ValueError("the header is incomplete")
    content_length = int(fields["content-length"])
    if rest[content_length:] != _HEADER_TERMINATOR:
        raise ValueError("the member does not hold exactly one record")
    return fields, rest[:content_length]
