"""Read a single WARC file, recovering from corrupt data.

A gzip member must pass its checksum. A record must have a version line, a valid length, its trailing blank lines
and a block that matches any declared digest. After a failed check, the reader resynchronizes by trying each later
offset that looks like the start of a member or a version line. The bytes before the first valid one are reported
as a single gap.

A member's content is scanned the same way, as a stream, so only one record has to fit in memory. If a multi-record
member fails its checksum, the records that can be verified by their own block digest are kept.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = 11
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 2**13
_MAX_HEADER_BYTES = 2**22
_BUFFER_BYTES = 2**22
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class ArchiveEntry(NamedTuple):
    """A record, or a gap if `problem` is set. Entries from the same gzip member share its offset and length."""

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    http_head: bytes | None = None
    payload: bytes | None = None


class _CorruptDataError(Exception):
    """Raised when a validation check fails. The message becomes the gap's `problem`."""


def salvage_records(
    archive: pa.NativeFile, max_record_bytes: int
) -> Iterator[ArchiveEntry]:
    """Yield the records and gaps of an uncompressed, compressed or mixed archive in file order."""
    reader, offset, gap = _BufferedReader(archive), 0, None
    while offset < reader.size:
        try:
            if reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                length, entries = _read_gzip_member(reader, offset, max_record_bytes)
            else:
                record = _read_record(reader, offset, max_record_bytes)
                length, entries = record.length, [record]
        except _CorruptDataError as error:
            gap = gap or ArchiveEntry(offset, 0, str(error))
            offset = _find_next_start(reader, offset + 1, _RECORD_START_PATTERN)
            continue
        if gap:
            yield from _recover_records_from_gap(
                reader, gap._replace(length=offset - gap.offset), max_record_bytes
            )
        yield from (entry._replace(offset=offset, length=length) for entry in entries)
        offset, gap = offset + length, None
    if gap:
        yield from _recover_records_from_gap(
            reader, gap._replace(length=reader.size - gap.offset), max_record_bytes
        )


class _BufferedReader:
    """Buffered random-access file reader that avoids one object store request per record."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                max(end - offset, _BUFFER_BYTES), offset
            )
        return self._buffer[offset - self._start : end - self._start]


class _GzipMember:
    """Reader for the decompressed content of the gzip member at `offset`, stopping at file offset `limit`.

    A first pass determines the decompressed `size`, the `end` offset in the file and any `problem`. Content too
    large for the buffer is decompressed again on demand; reads can then seek back by at most `lookback_bytes`.
    """

    def __init__(
        self, reader: _BufferedReader, offset: int, limit: int, lookback_bytes: int
    ):
        self.size = 0
        self.end = offset
        self.problem = None
        self._start = 0
        self._buffer = bytearray()
        self._reach = lookback_bytes
        for chunk in self._inflate(reader, offset, limit):
            self.size += len(chunk)
            if self.size <= _BUFFER_BYTES:
                self._buffer += chunk
        if self.size > _BUFFER_BYTES:
            self._buffer.clear()
        self._pieces = (
            self._inflate(reader, offset, limit)
            if self.size > _BUFFER_BYTES
            else iter(())
        )

    def read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self.size)
        while self._start + len(self._buffer) < end:
            discard_bytes = min(
                max(offset - self._reach - self._start, 0), len(self._buffer)
            )
            del self._buffer[:discard_bytes]
            self._start += discard_bytes
            self._buffer += next(self._pieces)
        return bytes(memoryview(self._buffer)[offset - self._start : end - self._start])

    def release(self, offset: int) -> None:
        """Discard the buffered content before `offset`, which must already have been read."""
        del self._buffer[: offset - self._start]
        self._start = offset

    def _inflate(
        self, reader: _BufferedReader, offset: int, limit: int
    ) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            if not (chunk := reader.read(offset, min(_CHUNK_BYTES, limit - offset))):
                self.problem = "truncated"
                return
            snapshot = decompressor.copy()
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                self.problem = "bad_gzip_member"
                # A failed call returns no output, so replay byte by byte to recover the data before the corruption.
                with suppress(zlib.error):
                    yield from (
                        snapshot.decompress(chunk[i : i + 1]) for i in range(len(chunk))
                    )
                return
            offset += len(chunk) - len(decompressor.unused_data)
        self.end = offset


def _find_next_start(
    reader: _BufferedReader | _GzipMember, offset: int, pattern: re.Pattern
) -> int:
    for start in range(offset, reader.size, _CHUNK_BYTES):
        if match := pattern.search(
            reader.read(start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return reader.size


def _read_gzip_member(
    reader: _BufferedReader, offset: int, max_bytes: int
) -> tuple[int, Iterator[ArchiveEntry]]:
    """Return a member's compressed length and entries. Raise if it fails its checksum or has no valid record."""
    member = _GzipMember(reader, offset, reader.size, max_bytes)
    if member.problem or not member.size:
        raise _CorruptDataError(member.problem or "no_version_line")
    entries = _iter_member_entries(member, max_bytes)
    first_entries = list(islice(entries, 2))
    if all(entry.problem for entry in first_entries):
        raise _CorruptDataError(first_entries[0].problem)
    return member.end - offset, chain(first_entries, entries)


def _iter_member_entries(member: _GzipMember, max_bytes: int) -> Iterator[ArchiveEntry]:
    """Yield the records in a member, plus a zero-length entry at the start of each gap."""
    offset, in_gap = 0, False
    while offset < member.size:
        try:
            record = _read_record(member, offset, max_bytes)
        except _CorruptDataError as error:
            if not in_gap:
                yield ArchiveEntry(offset, 0, str(error))
            offset, in_gap = _find_next_start(member, offset + 1, _VERSION_LINE), True
        else:
            yield record
            offset, in_gap = offset + record.length, False
        member.release(offset)


def _recover_records_from_gap(
    reader: _BufferedReader, gap: ArchiveEntry, max_bytes: int
) -> Iterator[ArchiveEntry]:
    """Yield the records recoverable from a gap's corrupt members, then the gap. All share the gap's byte range."""
    offset, end = gap.offset, gap.offset + gap.length
    while offset < end:
        member = _GzipMember(reader, offset, end, max_bytes)
        for entry in _iter_member_entries(member, max_bytes) if member.problem else ():
            if not entry.problem and (
                member.problem == "truncated"
                or _is_recoverable_despite_checksum(entry, member)
            ):
                yield entry._replace(offset=gap.offset, length=gap.length)
        offset = _find_next_start(reader, offset + 1, _RECORD_START_PATTERN)
    yield gap


def _is_recoverable_despite_checksum(record: ArchiveEntry, member: _GzipMember) -> bool:
    """Check for a verifiable block digest. A record that fills the member is rejected, as the bad checksum is its own."""
    algorithm = record.headers.get("warc-block-digest", "").lower().partition(":")[0]
    return record.length < member.size and algorithm in _DIGEST_ALGORITHMS


def _read_record(
    reader: _BufferedReader | _GzipMember, offset: int, max_bytes: int
) -> ArchiveEntry:
    headers, block_start = _read_warc_headers(reader, offset)
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptDataError("bad_header")
    content_length = int(headers["content-length"])
    end = block_start + content_length + len(_HEADER_TERMINATOR)
    if end > reader.size:
        raise _CorruptDataError("truncated")
    if end - offset > max_bytes:
        raise _CorruptDataError("oversized")
    block = reader.read(block_start, content_length)
    if (
        reader.read(block_start + content_length, len(_HEADER_TERMINATOR))
        != _HEADER_TERMINATOR
    ):
        raise _CorruptDataError("wrong_length")
    if not _verify_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptDataError("wrong_digest")
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return ArchiveEntry(offset, end - offset, None, headers, None, block)
    http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    return ArchiveEntry(offset, end - offset, None, headers, http_header, payload)


def _read_warc_headers(
    reader: _BufferedReader | _GzipMember, offset: int
) -> tuple[dict[str, str], int]:
    """Return the header fields and the block's start offset. Values of a repeated field are joined with commas."""
    chunk = reader.read(offset, _CHUNK_BYTES)
    if not _VERSION_LINE.match(chunk):
        raise _CorruptDataError("no_version_line")
    if _HEADER_TERMINATOR not in chunk:
        chunk = reader.read(offset, _MAX_HEADER_BYTES)
    raw_header, terminator, _ = chunk.partition(_HEADER_TERMINATOR)
    if (
        not terminator
        or _VERSION_LINE.search(raw_header, 1)
        or _GZIP_MAGIC in raw_header
    ):
        raise _CorruptDataError("truncated")
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = (part.strip(" \t") for part in line.partition(":"))
        if not colon:
            raise _CorruptDataError("bad_header")
        name = name.lower()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers, offset + len(raw_header) + len(_HEADER_TERMINATOR)


def _verify_digest(block: bytes, declared_digest: str) -> bool:
    """Verify a base16 or base32 digest. A missing digest or unknown algorithm can't be checked, so it passes."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == b32encode(
        digest
    ).decode().lower().rstrip("=")
