"""Read a single WARC file, uncompressed or stored as gzip members, recovering from corrupt records."""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_VERSION_BYTES = 10
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 13


class ArchiveEntry(NamedTuple):
    """A record, or an unreadable gap if ``problem`` is set. Offset and length are in on-disk bytes."""

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    block: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when the data at the current position fails validation."""


def recover_records(
    file: BinaryIO, max_block_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[ArchiveEntry]:
    """Yield valid records and the gaps between them, without loading the file into memory.

    Validation covers the gzip checksum, version line, header syntax, mandatory headers, content
    length, trailing blank lines and block digest. After a failure, each subsequent gzip signature and
    version line is tried until one starts a valid record. Header names are lowercased.

    Only records that begin in ``[start, end)`` are returned, each with any gap that follows it,
    so adjacent ranges cover the whole file. Scanning begins more than the maximum record size before
    ``start``, so that an archive embedded in a payload is not mistaken for top-level records.
    """
    position = max(0, start - (max_block_bytes + _MAX_HEADER_BYTES) * 9 // 8)
    file_size = file.seek(0, io.SEEK_END)
    gap = None
    in_range = start == 0
    while position < file_size and (in_range or position < end):
        try:
            for record in _read_records_at(file, position, max_block_bytes):
                if gap and in_range:
                    yield gap._replace(length=position - gap.offset)
                if position >= end:
                    return
                gap, in_range = None, position >= start
                if in_range:
                    yield record
            position += record.length
        except (_CorruptRecordError, zlib.error) as error:
            gap = gap or ArchiveEntry(position, 0, str(error))
            position = _find_next_record_start(file, position + 1)
    if gap and in_range:
        yield gap._replace(length=file_size - gap.offset)


def _read_records_at(
    file: BinaryIO, position: int, max_block_bytes: int
) -> Iterator[ArchiveEntry]:
    """Yield the uncompressed record at ``position``, or the records of the gzip member that starts there."""
    file.seek(position)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(position)
    stream = io.BufferedReader(_GzipMemberReader(file)) if is_compressed else file
    record = _read_record(stream, max_block_bytes)
    # Yield a gzipped record only after the next one is read, or after zlib verifies the member's trailing checksum.
    while is_compressed and stream.peek(1):
        previous = record
        record = _read_record(stream, max_block_bytes)
        yield ArchiveEntry(position, file.tell() - position, None, *previous)
    yield ArchiveEntry(position, file.tell() - position, None, *record)


def _read_record(
    stream: BinaryIO, max_block_bytes: int
) -> tuple[dict[str, str], bytes]:
    if not _VERSION_LINE.fullmatch(stream.read(_VERSION_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        text = line.decode(errors="replace")
        remaining_bytes = remaining_bytes - len(line)
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip()
        elif field := re.fullmatch(r"([\w.-]+):(.*)\r\n", text):
            name = field[1].lower()
            headers[name] = field[2].strip()
        else:
            raise _CorruptRecordError("malformed header")
    length = headers.get("content-length", "")
    if not (
        re.fullmatch(r"[0-9]{1,18}", length)
        and {"warc-type", "warc-record-id"} <= headers.keys()
    ):
        raise _CorruptRecordError("mandatory header missing")
    if int(length) > max_block_bytes:
        raise _CorruptRecordError("block too large")
    block = stream.read(int(length))
    if stream.read(4) != b"\r\n\r\n":
        raise _CorruptRecordError("block does not end at its stated length")
    if not _digest_matches(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("block digest differs")
    return headers, block


def _digest_matches(block: bytes, declared_digest: str) -> bool:
    """Verify the block against a hex or Base32 digest. A missing digest or an unknown algorithm counts as a match."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _find_next_record_start(file: BinaryIO, position: int) -> int:
    """Return the offset of the next candidate record, or the end of the file if there is none."""
    while True:
        file.seek(position)
        data = file.read(_READ_BYTES + _VERSION_BYTES)
        if match := _RECORD_START.search(data):
            return position + match.start()
        if len(data) <= _READ_BYTES:
            return position + len(data)
        position += _READ_BYTES


class _GzipMemberReader(io.RawIOBase):
    """Decompress a single gzip member. At EOF, the underlying file is positioned just after the member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise _CorruptRecordError("gzip member cut off")
        buffer[: len(data)] = data
        return len(data)
