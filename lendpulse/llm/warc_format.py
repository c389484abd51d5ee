"""Byte-level handling of WARC records, stored uncompressed or as one gzip member each."""

import os
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"

_MAGIC_RE = re.compile(rb"WARC/\d\.\d+\r\n")
_MAGIC_BYTES = 32
_FIELDS_PATTERN = rb"(?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)*+"
_HEADER_RE = re.compile(_MAGIC_RE.pattern + _FIELDS_PATTERN + rb"\r\n")
_PARTIAL_HEADER_RE = re.compile(
    _MAGIC_RE.pattern + _FIELDS_PATTERN + rb"[\w.-]*+(?:[: \t][^\r\n]*+)?\r?"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", re.IGNORECASE
)
_LINE_FOLD_RE = re.compile(r"\r\n[ \t]+")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 8192


def compress_gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A member ends with the high byte of its uncompressed size. If that is nonzero (16 MiB+), append an empty member.
    """
    member = zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS)
    return member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member


def candidates(file: BinaryIO, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield `(offset, next_offset)` for each candidate record that starts in the byte range, in file order.

    A candidate's size must match its Content-Length. Payload content can produce false positives, which can only be
    ruled out by following the offset chain from the start of the file.
    """
    file.seek(0)
    is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(start)
    data = file.read(end - start + (len(GZIP_MAGIC) if is_gzip else _MAGIC_BYTES) - 1)
    if is_gzip:
        for magic in re.finditer(GZIP_MAGIC, data):
            if size := _gzip_member_size(
                _iter_chunks(file, data, start, magic.start())
            ):
                yield start + magic.start(), start + magic.start() + size
        return
    positions = [
        magic.start()
        for magic in _MAGIC_RE.finditer(data)
        if start + magic.start() < end
    ]
    # Extend the buffer only to complete a header, so that ranges inside a huge payload do not each read to its end.
    while positions and _PARTIAL_HEADER_RE.fullmatch(data, positions[-1]):
        if not (chunk := file.read(_CHUNK_BYTES + len(data) - positions[-1])):
            break
        data += chunk
    for position in positions:
        if size := _record_size(data, position):
            terminator = data[position + size - len(RECORD_END) : position + size]
            if position + size > len(data) and start + position + size <= file.seek(
                0, os.SEEK_END
            ):
                file.seek(start + position + size - len(RECORD_END))
                terminator = file.read(len(RECORD_END))
            if terminator == RECORD_END:
                yield start + position, start + position + size


def _record_size(data: bytes, position: int = 0) -> int | None:
    """Return an uncompressed record's size from the header at `position`, or None if there is no valid header."""
    if (header := _HEADER_RE.match(data, position)) and (
        lengths := _CONTENT_LENGTH_RE.findall(header[0])
    ):
        return len(header[0]) + int(lengths[-1]) + len(RECORD_END)
    return None


def _iter_chunks(
    file: BinaryIO, data: bytes, start: int, position: int
) -> Iterator[bytes]:
    """Yield file chunks from `start + position` onward. `data` buffers the bytes already read from `start`."""
    for chunk_start in range(position, len(data), _CHUNK_BYTES):
        yield data[chunk_start : chunk_start + _CHUNK_BYTES]
    file.seek(start + len(data))
    yield from iter(lambda: file.read(_CHUNK_BYTES), b"")


def _gzip_member_size(chunks: Iterator[bytes]) -> int | None:
    """Return the leading gzip member's compressed size if it is empty or holds exactly one record, else None."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    bytes_read = 0
    record = bytearray()
    for chunk in chunks:
        try:
            record += decompressor.decompress(chunk)
        except zlib.error:
            return None
        bytes_read += len(chunk)
        if decompressor.eof:
            is_valid = not record or (
                _record_size(record) == len(record) and record.endswith(RECORD_END)
            )
            return bytes_read - len(decompressor.unused_data) if is_valid else None
    return None


def parse_record(
    raw_record: bytes,
) -> tuple[dict[str, str], bytes | None, bytes] | None:
    """Parse a record into its header fields (keyed by lowercase name), optional HTTP header, and payload.

    Return None for an empty gzip member. If a field is repeated, the last value is used.
    """
    record = (
        zlib.decompress(raw_record, _GZIP_WBITS)
        if raw_record.startswith(GZIP_MAGIC)
        else raw_record
    )
    if not record:
        return None
    header, _, rest = record.partition(RECORD_END)
    lines = (
        line.partition(":")
        for line in _LINE_FOLD_RE.sub(" ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    length = fields.get("content-length", "")
    if not (
        _MAGIC_RE.match(record)
        and length.isdecimal()
        and rest[int(length) :] == RECORD_END
    ):
        raise ValueError("the record does not end where its Content-Length says")
    block = rest[: int(length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_header, _, payload = block.partition(RECORD_END)
    return fields, http_header, payload
