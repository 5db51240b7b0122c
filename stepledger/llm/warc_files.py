"""Finding the records in a WARC file inside a task, whether it is plain or gzip-compressed."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_BYTES = 8 << 10
_MAX_HEADER_BYTES = 1 << 20
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_HEADER = re.compile(r"\n([^\s:]+):([^\r\n]*)")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_WARC_FIELDS = ("record-id", "type", "target-uri", "date", "profile", "truncated")
_BLANK_LINES = (b"\r\n", b"\n")


class Record(NamedTuple):
    """A record's fields. Its payload lies ``skip`` bytes into the gzip member at ``offset``."""

    offset: int
    skip: int | None = None
    length: int | None = None
    record_id: str | None = None
    warc_type: str | None = None
    url: str | None = None
    date: str | None = None
    profile: str | None = None
    truncated: str | None = None
    status: int | None = None
    headers: list[tuple[str, str]] | None = None
    fault: str | None = None


def gzip_member(record: bytes) -> bytes:
    """One record compressed by itself, so that a reader can seek to it."""
    return zlib.compress(record, 1, _GZIP_WBITS)


def iter_records(file: BinaryIO) -> Iterator[Record]:
    """Each record of a file, and one with a ``fault`` for each damaged stretch between them."""
    if not _is_compressed(file, 0):
        yield from (
            found._replace(offset=found.skip, skip=None)
            for found in _iter_stream_records(file, 0)
        )
        return
    offset, size = 0, file.seek(0, io.SEEK_END)
    while offset < size:
        member = _GzipMemberReader(file, offset)
        try:
            yield from _iter_stream_records(io.BufferedReader(member), offset)
            offset = member.end
        except (zlib.error, EOFError):
            yield Record(offset, fault="damaged gzip member")
            offset = _find_next_member(file, offset + 1, size)


def read_payload(file: BinaryIO, offset: int, skip: int | None, length: int) -> bytes:
    """The payload at the place that ``records_in`` gave; a plain file has no ``skip``."""
    if skip is None:
        file.seek(offset)
        return file.read(length)
    stream = io.BufferedReader(_GzipMemberReader(file, offset))
    _skip_bytes(stream, skip)
    return stream.read(length)


def _iter_stream_records(stream: BinaryIO, offset: int) -> Iterator[Record]:
    in_damage = False
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            record = _parse_record(stream, offset)
            in_damage = record.fault is not None
            yield record
        elif line not in _BLANK_LINES and not in_damage:
            in_damage = True
            yield Record(offset, stream.tell() - len(line), fault="not a record")


def _parse_record(stream: BinaryIO, offset: int) -> Record:
    warc_head = _head(stream, _MAX_HEADER_BYTES).decode(errors="replace")
    named = {name.lower(): value for name, value in _parse_headers(f"\n{warc_head}")}
    fields = [named.get(f"warc-{name}") or None for name in _WARC_FIELDS]
    if not named.get("content-length", "").isdecimal():
        return Record(offset, stream.tell(), None, *fields, fault="no length")
    start = stream.tell()
    length = int(named["content-length"])
    opening = stream.readline(min(length, _MAX_HEADER_BYTES))
    status = None
    headers = None
    if status_line := _STATUS.match(opening):
        opening += _head(stream, min(length, _MAX_HEADER_BYTES) - len(opening))
        status = int(status_line[1])
        headers = _parse_headers(opening.decode("latin-1"))
    fault = None if _skip_bytes(stream, length - len(opening)) else "cut off"
    http_head = len(opening) if status_line else 0
    return Record(
        offset, start + http_head, length - http_head, *fields, status, headers, fault
    )


def _parse_headers(head: str) -> list[tuple[str, str]]:
    return [
        (name, value.strip(" \t"))
        for name, value in _HEADER.findall(_HEADER_CONTINUATION.sub(" ", head))
    ]


def _head(stream: BinaryIO, limit: int) -> bytes:
    """The lines up to and including the next blank one."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in _BLANK_LINES:
            break
    return b"".join(lines)


def _skip_bytes(stream: BinaryIO, count: int) -> bool:
    while count and (data := stream.read(min(count, _MAX_HEADER_BYTES))):
        count -= len(data)
    return count == 0


def _is_compressed(file: BinaryIO, offset: int) -> bool:
    file.seek(offset)
    opening = file.read(len(_GZIP_MAGIC))
    file.seek(offset)
    return opening == _GZIP_MAGIC


def _find_next_member(file: BinaryIO, start: int, size: int) -> int:
    for offset in range(start, size, _READ_BYTES):
        file.seek(offset)
        if (found := file.read(_READ_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)) >= 0:
            return offset + found
    return size


class _GzipMemberReader(io.RawIOBase):
    """The content of the gzip member at an offset; once it is read, ``end`` is the next one's."""

    def __init__(self, file: BinaryIO, offset: int):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._given = 0
        file.seek(offset)

    @property
    def end(self) -> int:
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._given

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data and not self._inflater.eof:
                raise EOFError
        buffer[: len(data)] = data
        self._given += len(data)
        return len(data)
