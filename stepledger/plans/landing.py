"""Ingestion and recovery jobs for raw landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from stepledger.functions.utf8 import is_utf8
from stepledger.sources import tree_tasks
from stepledger.sources.exports import is_json, parse_tree
from stepledger.sources.tree import FILE_CHUNK_BYTES, FileTree
from stepledger.storage.scratch import materialize


def ingest_tree(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Copy every file under ``source``, unchanged, to the same relative path in ``destination``.

    Existing files are overwritten. Returns each copied file's path, size and SHA-256.
    """
    return FileTree.scan(spark, source).copy_to(destination)


def recover_utf8(
    spark: SparkSession,
    source: str,
    destination: str,
    piece_bytes: int = FILE_CHUNK_BYTES,
) -> DataFrame:
    """Write a cleaned copy of each JSON file under ``source`` that contains invalid UTF-8.

    Returns the dropped byte count, checksum and record count of each cleaned file. The record
    count is null if the file still cannot be parsed. Files are validated and counted in chunks
    and copied as streams, so they can be of any size.
    """
    tree = FileTree.scan(spark, source).where(is_json())
    chunks = tree.read_pieces(tree_tasks.utf8_piece, tree.ranges(piece_bytes))
    invalid_paths = (
        chunks.where(~is_utf8(col("file_bytes"))).select("file_path").distinct()
    )
    corrupt = FileTree.of(
        tree.root, materialize(tree.listing.join(invalid_paths, "file_path"))
    )
    record_counts = materialize(
        parse_tree(corrupt, piece_bytes=piece_bytes)
        .groupBy("file_path")
        .agg(F.sum(array_size("records")).alias("records"))
    )
    copies = corrupt.copy_to(destination, tree_tasks.without_invalid_utf8)
    bytes_dropped = (col("size_bytes") - col("clean_bytes")).alias("bytes_dropped")
    return (
        copies.toDF("file_path", "clean_bytes", "clean_sha256")
        .join(corrupt.listing, "file_path")
        .join(record_counts, "file_path")
        .select("file_path", bytes_dropped, "clean_sha256", "records")
    )
