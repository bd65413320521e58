"""Locate and decode records in a gzipped WARC file, starting from any byte offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# The two gzip magic bytes, followed by the compression method byte for deflate.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
_STORED_BLOCK_BYTES = 65_535


class WarcMember(NamedTuple):
    """A WARC record with its byte range in the compressed file and its header fields keyed by lowercase name."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def iter_members_in_range(
    archive: pa.NativeFile, start: int, end: int
) -> Iterator[WarcMember]:
    """Yield the records that start in ``[start, end)``. The last one may extend past ``end``."""
    end = min(end, archive.size())
    boundaries = (
        candidate
        for candidate in _find_magic_offsets(archive, start, end)
        if _is_record_boundary(archive, candidate)
    )
    offset = next(boundaries, None) if start else 0
    if offset is None:
        return
    while offset < end and (member := _decode_member(archive, offset)):
        yield member
        offset = member.end
    # The next split would silently skip records it cannot validate, so report corruption just ahead from here.
    if not _is_record_boundary(archive, offset):
        raise ValueError(f"the WARC file is damaged at or shortly after byte {offset}")


def _find_magic_offsets(archive: pa.NativeFile, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        chunk = archive.read_at(
            min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1, chunk_start
        )
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _is_record_boundary(archive: pa.NativeFile, start: int) -> bool:
    """Check that consecutive valid records run from ``start`` to EOF, or for more than one stored block.

    One valid record could be a false positive: a downloaded archive is stored verbatim in its enclosing record.
    Such a nested sequence always breaks at the outer member's next block header or trailer.
    """
    offset = start
    while offset < archive.size() and offset - start <= _STORED_BLOCK_BYTES:
        member = _decode_member(archive, offset)
        if member is None:
            return False
        offset = member.end
    return True


def _decode_member(archive: pa.NativeFile, start: int) -> WarcMember | None:
    """Decode the record at ``start``. Return None if its gzip header, checksum, WARC header or length is invalid."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    record = bytearray()
    offset = start
    while not decompressor.eof:
        chunk = archive.read_at(_READ_BYTES, offset)
        offset += len(chunk)
        try:
            record += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not _VERSION_PREFIX.startswith(record[: len(_VERSION_PREFIX)]):
            return None
    header, _, body = bytes(record).partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if (
        "warc-type" not in fields
        or not content_length.isdecimal()
        or body[int(content_length) :] != _BLANK_LINE
    ):
        return None
    return WarcMember(
        start,
        offset - len(decompressor.unused_data),
        fields,
        body[: int(content_length)],
    )
