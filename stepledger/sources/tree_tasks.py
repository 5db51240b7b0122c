"""File I/O that runs inside Spark tasks, one Arrow batch of paths at a time.

This module is shipped to the executors with each job, so it must not import from the package.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]
SplitFn = Callable[..., bytes | None]
RewriteFn = Callable[[Iterator[bytes]], Iterator[bytes]]

# Name prefix for the library's internal files and directories at the root of a tree.
OWN_PREFIX = ".stepledger-"
# Files are written here first and then renamed, so a failed task leaves no partial output file.
PARTIAL_FOLDER = f"{OWN_PREFIX}partial"

_BATCH_ROWS = 4_096
_BATCH_BYTES = 16 << 20
_READ_BYTES = 64 << 10

# A file is treated as unreadable if a JSON record does not end within this many bytes.
_LONGEST_RECORD = 256 << 20


def walk(
    root: str, skip: str | None, folders_per_task: int, batches: Batches
) -> Batches:
    """List input directories and a bounded number of subdirectories; emit the rest as pending."""
    filesystem, base = open_root(root)

    def iter_entries() -> Iterator[tuple]:
        pending_dirs = deque(path for (path,) in _rows(batches))
        remaining_listings = len(pending_dirs) + folders_per_task
        while pending_dirs and remaining_listings:
            remaining_listings -= 1
            directory = pending_dirs.popleft()
            for entry in filesystem.get_file_info(
                fs.FileSelector(posixpath.join(base, directory))
            ):
                path = posixpath.join(directory, entry.base_name)
                if path.startswith(OWN_PREFIX) or (
                    skip and re.fullmatch(skip, entry.base_name)
                ):
                    continue
                if entry.is_file:
                    yield path, entry.size, entry.mtime_ns
                elif entry.type == fs.FileType.Directory:
                    pending_dirs.append(path)
        yield from ((directory, None, None) for directory in pending_dirs)

    return _to_record_batches(
        iter_entries(),
        file_path=pa.string(),
        size_bytes=pa.int64(),
        changed_ns=pa.int64(),
    )


def read_whole(root: str, batches: Batches) -> Batches:
    """Read the full contents of each input file."""
    filesystem, base = open_root(root)

    def iter_contents() -> Iterator[tuple]:
        for (path,) in _rows(batches):
            with filesystem.open_input_file(f"{base}/{path}") as file:
                yield path, file.read()

    return _to_record_batches(
        iter_contents(), file_path=pa.string(), file_bytes=pa.binary()
    )


def read_pieces(root: str, cut: SplitFn, batches: Batches) -> Batches:
    """Read a self-contained chunk for each byte range using the split function ``cut``."""
    filesystem, base = open_root(root)

    def iter_chunks() -> Iterator[tuple]:
        for path, start, end, *parser_state in _rows(batches):
            with filesystem.open_input_file(f"{base}/{path}") as file:
                chunk = cut(file, start, end, *parser_state)
            if chunk is not None:
                yield path, start, chunk

    return _to_record_batches(
        iter_chunks(), file_path=pa.string(), start=pa.int64(), file_bytes=pa.binary()
    )


def csv_piece(file: pa.NativeFile, start: int, end: int) -> bytes | None:
    """Read a byte range aligned to line boundaries, prefixed with the file's header line."""
    if start == 0 and end >= file.size():
        return file.read()
    header_end = 0
    while header_end < file.size() and not file.read_at(header_end, 0).strip(b" \r\n"):
        header_end = _find_next_line_start(file, header_end)
    chunk_start = max(header_end, _find_next_line_start(file, start) if start else 0)
    chunk_end = max(header_end, _find_next_line_start(file, end))
    if start and chunk_start == chunk_end:
        return None
    return file.read_at(header_end, 0) + file.read_at(
        chunk_end - chunk_start, chunk_start
    )


def utf8_piece(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read a range aligned to UTF-8 boundaries; a file is valid if and only if all chunks are."""

    def find_char_boundary(offset: int) -> int:
        offset = min(offset, file.size())
        return offset + re.match(rb"[\x80-\xbf]*", file.read_at(3, offset)).end()

    chunk_start = find_char_boundary(start) if start else 0
    return file.read_at(find_char_boundary(end) - chunk_start, chunk_start)


def without_invalid_utf8(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Drop invalid UTF-8 bytes, preserving valid sequences that span chunk boundaries."""
    return (text.encode() for text in codecs.iterdecode(chunks, "utf-8", "ignore"))


def tally_json(root: str, batches: Batches) -> Batches:
    """Compute each range's quote count and depth change if it starts outside or inside a string."""
    filesystem, base = open_root(root)

    def iter_delimiter_counts() -> Iterator[tuple]:
        for path, start, end in _rows(batches):
            with filesystem.open_input_file(f"{base}/{path}") as file:
                _, is_quote, depth_deltas = _scan_json_delimiters(file, start, end)
            odd_parity = np.cumsum(is_quote) % 2 == 1
            yield path, start, end, is_quote.sum(), depth_deltas[
                ~odd_parity
            ].sum(), depth_deltas[odd_parity].sum()

    int_cols = ("start", "end", "quotes", "opened_if_outside", "opened_if_inside")
    return _to_record_batches(
        iter_delimiter_counts(),
        file_path=pa.string(),
        **dict.fromkeys(int_cols, pa.int64()),
    )


def json_piece(
    file: pa.NativeFile, start: int, end: int, quoted: int, depth: int
) -> bytes | None:
    """Read the elements that follow a byte range's top-level commas as a standalone JSON array.

    ``quoted`` is whether the range starts inside a string; ``depth`` is its initial nesting depth.
    """
    comma_offsets, quoted, depth = _find_top_level_commas(
        file, start, end, quoted, depth
    )
    if start and not len(comma_offsets):
        return None
    chunk_start, prefix = (int(comma_offsets[0]) + 1, b"[") if start else (0, b"")
    for offset in range(end, file.size(), _READ_BYTES):
        comma_offsets, quoted, depth = _find_top_level_commas(
            file, offset, offset + _READ_BYTES, quoted, depth
        )
        if len(comma_offsets):
            return (
                prefix
                + file.read_at(int(comma_offsets[0]) - chunk_start, chunk_start)
                + b"]"
            )
        if offset - end > _LONGEST_RECORD:
            return b""
    return prefix + file.read_at(file.size() - chunk_start, chunk_start)


def _find_top_level_commas(
    file: pa.NativeFile, start: int, end: int, quoted: int, depth: int
) -> tuple[np.ndarray, int, int]:
    """Return the offsets of top-level array commas in a byte range and the final parser state."""
    offsets, is_quote, depth_deltas = _scan_json_delimiters(file, start, end)
    is_unquoted = ((quoted + np.cumsum(is_quote)) % 2 == 0) & ~is_quote
    is_top_level = depth + np.cumsum(depth_deltas * is_unquoted) == 1
    comma_offsets = offsets[is_unquoted & is_top_level & (depth_deltas == 0)]
    return (
        comma_offsets,
        (quoted + is_quote.sum()) % 2,
        depth + depth_deltas[is_unquoted].sum(),
    )


def _scan_json_delimiters(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, ...]:
    """Return offsets, a quote mask and depth deltas for unescaped quotes, brackets and commas.

    Non-ASCII bytes are skipped because invalid bytes can occur even inside an escape sequence.
    """
    scan_start = start
    while (
        scan_start
        and (byte := file.read_at(1, scan_start - 1))
        and (byte == b"\\" or not byte.isascii())
    ):
        scan_start -= 1
    data = file.read_at(min(end, file.size()) - scan_start, scan_start)
    masked_data = re.sub(
        rb"(?s)\\[\x80-\xff]*+.", lambda escape: b" " * len(escape[0]), data
    )
    masked_data = masked_data[start - scan_start :]
    delimiter_table = bytes(byte in b'"[]{},' for byte in range(256))
    offsets = np.flatnonzero(
        np.frombuffer(masked_data.translate(delimiter_table), bool)
    )
    delimiters = np.frombuffer(masked_data, np.uint8)[offsets]
    depth_deltas = np.isin(delimiters, list(b"[{")).astype(np.int64) - np.isin(
        delimiters, list(b"]}")
    )
    return start + offsets, delimiters == ord('"'), depth_deltas


def drop_records(root: str, batches: Batches) -> Batches:
    """Rewrite CSV files with deleted records and return every file's resulting size and checksum.

    Each file has a deletion mask: a string with ``x`` for each record to delete and ``-`` for
    each record to keep. A null mask keeps all records.
    """
    filesystem, base = open_root(root)

    def iter_retained_lines(path: str, deletion_mask: str) -> Iterator[bytes]:
        line_flags = iter(f"-{deletion_mask}")
        with io.BufferedReader(
            filesystem.open_input_file(f"{base}/{path}"), _READ_BYTES
        ) as file:
            for line in file:
                is_blank = not line.removesuffix(b"\n").removesuffix(b"\r").strip(b" ")
                if is_blank or next(line_flags) == "-":
                    yield line

    def apply_deletions(
        path: str, original_size: int, deletion_mask: str | None
    ) -> tuple:
        with filesystem.open_input_file(f"{base}/{path}") as file:
            # A size mismatch means a previous attempt of this task already rewrote the file.
            if deletion_mask is None or file.size() != original_size:
                return (
                    path,
                    file.size(),
                    hashlib.file_digest(file, "sha256").hexdigest(),
                )
        # Hadoop would reject the new file over its stale checksum file, but ignores an empty one.
        checksum_path = posixpath.join(
            posixpath.dirname(path), f".{posixpath.basename(path)}.crc"
        )
        if filesystem.get_file_info(f"{base}/{checksum_path}").is_file:
            _write_file(filesystem, base, checksum_path, [])
        return _write_file(
            filesystem, base, path, iter_retained_lines(path, deletion_mask)
        )

    return _to_manifest_batches(apply_deletions(*row) for row in _rows(batches))


def write(root: str, batches: Batches) -> Batches:
    """Write each row's bytes to its path under ``root``."""
    filesystem, base = open_root(root)
    return _to_manifest_batches(
        _write_file(filesystem, base, path, [content])
        for path, content in _rows(batches)
    )


def copy(
    source: str, destination: str, rewrite: RewriteFn, batches: Batches
) -> Batches:
    """Stream the input files from ``source`` to the same relative paths under ``destination``."""
    source_fs, source_base = open_root(source)
    dest_fs, dest_base = open_root(destination)

    def iter_chunks(path: str) -> Iterator[bytes]:
        with source_fs.open_input_file(f"{source_base}/{path}") as file:
            yield from iter(lambda: file.read(16 * _READ_BYTES), b"")

    return _to_manifest_batches(
        _write_file(dest_fs, dest_base, path, rewrite(iter_chunks(path)))
        for (path,) in _rows(batches)
    )


def _write_file(
    filesystem: fs.FileSystem, base: str, path: str, chunks: Iterable[bytes]
) -> tuple:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} lies outside the tree")
    temp_path = f"{base}/{PARTIAL_FOLDER}/{uuid.uuid4().hex}"
    final_path = f"{base}/{path}"
    for directory in map(posixpath.dirname, (temp_path, final_path)):
        filesystem.create_dir(directory)
    digest, size = hashlib.sha256(), 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as file:
        for chunk in chunks:
            size += file.write(chunk)
            digest.update(chunk)
    filesystem.move(temp_path, final_path)
    return path, size, digest.hexdigest()


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position just past the first newline at or after ``offset``, or the file size."""
    size = file.size()
    for block_start in range(offset, size, _READ_BYTES):
        if (newline_index := file.read_at(_READ_BYTES, block_start).find(b"\n")) >= 0:
            return block_start + newline_index + 1
    return size


def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_manifest_batches(rows: Iterable[tuple]) -> Batches:
    return _to_record_batches(
        rows, file_path=pa.string(), size_bytes=pa.int64(), sha256=pa.string()
    )


def _to_record_batches(rows: Iterable[tuple], **columns: pa.DataType) -> Batches:
    """Group rows into Arrow record batches bounded by row count and byte size."""
    schema = pa.schema(columns)
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if len(buffered_rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows, strict=True)), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows, strict=True)), schema=schema)
