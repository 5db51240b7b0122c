"""Read directories of CSV files whose schemas may differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    trim,
)

from stepledger.functions.columns import evaluate_once, last_index_of
from stepledger.functions.csv_text import split_csv_cells, split_csv_lines
from stepledger.functions.numbers import blank_to_null
from stepledger.operators.records import validate_records
from stepledger.operators.wide import explode_typed_cells
from stepledger.schemas import RECORD_FIELDS
from stepledger.sources import tree_tasks
from stepledger.sources.tree import FILE_CHUNK_BYTES, FileTree, file_name
from stepledger.storage import outputs
from stepledger.storage.location import Location
from stepledger.storage.scratch import materialize

_CHECKSUM_NAME = r"\..*\.crc"
_CHECKSUM_OPENING = "crc\0"
# Non-CSV entries and unpublished subdirectories in directories managed by this library.
_NON_CSV_PATTERN = f"{outputs.REJECTED}|{outputs.INDEX}|_SUCCESS|{_CHECKSUM_NAME}|{tree_tasks.OWN_PREFIX}.*"
_UNPUBLISHED_PATTERN = f"{outputs.STAGING}|{outputs.REPLACED}"


def list_csv_files(
    spark: SparkSession, root: str, *, unpublished: bool = False
) -> FileTree:
    """List the files to read under ``root``, raising an error if it does not exist.

    For outputs and archives written by this library, only published CSV files are listed, and an
    output with none is treated as missing. Set ``unpublished`` to include staged and replaced
    files. Any other directory is listed in full, regardless of file names.
    """
    root_dir = Location(spark, root)
    is_output = (root_dir / outputs.OUTPUT_MARKER).exists()
    if not is_output and not (root_dir / outputs.ARCHIVE_MARKER).exists():
        return FileTree.scan(spark, root)
    if unpublished:
        return FileTree.scan(spark, root, skip=_NON_CSV_PATTERN)
    published_path = outputs.current_folder(root) if is_output else root
    return FileTree.scan(
        spark, published_path, skip=f"{_NON_CSV_PATTERN}|{_UNPUBLISHED_PATTERN}"
    )


def read_csv_chunks(tree: FileTree, chunk_bytes: int = FILE_CHUNK_BYTES) -> DataFrame:
    """Read chunks as ``file_path``, ``start`` and ``file_text``, each led by its file's header.

    Hadoop's local checksum files are detected by name and content and filtered out.
    """
    chunks_df = tree.read_pieces(tree_tasks.csv_piece, tree.ranges(chunk_bytes))
    text = col("file_bytes").cast("string")
    is_checksum = file_name().rlike(f"^{_CHECKSUM_NAME}$") & text.startswith(
        _CHECKSUM_OPENING
    )
    return chunks_df.where(~is_checksum).select(
        "file_path", "start", text.alias("file_text")
    )


def read_csv_files(
    spark: SparkSession, root: str, chunk_bytes: int = FILE_CHUNK_BYTES
) -> DataFrame:
    """Read files from ``list_csv_files`` as ``file_path`` and ``file_text``, one row per chunk."""
    return read_csv_chunks(list_csv_files(spark, root), chunk_bytes).drop("start")


def split_header(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with the trimmed ``header`` cells and the remaining data ``lines``."""
    lines = col("lines")
    split_df = files_df.withColumn(
        "lines", evaluate_once(split_csv_lines(col("file_text")))
    )
    return split_df.drop("file_text").withColumns(
        {
            "header": transform(
                split_csv_cells(get(lines, 0)), lambda cell: trim(cell)
            ),
            "lines": F.slice(lines, 2, size(lines)),
        }
    )


def explode_cells(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``split_header`` output to one row per line, with ``keep_cols`` and ``cells``."""
    lines_df = files_df.select(*keep_cols, explode("lines").alias("line"))
    return lines_df.select(
        *keep_cols, evaluate_once(split_csv_cells(col("line"))).alias("cells")
    )


def parse_handoff_records(files_df: DataFrame) -> DataFrame:
    """Parse and validate CSV records, resolving columns against each file's own header."""
    col_indices = array(
        *(last_index_of(col("header"), field.key) for field in RECORD_FIELDS)
    )
    lines_df = explode_cells(
        split_header(files_df).withColumn("places", col_indices), "file_path", "places"
    )
    cells = (
        blank_to_null(get("cells", col("places")[i])).alias(field.key)
        for i, field in enumerate(RECORD_FIELDS)
    )
    return validate_records(lines_df.select("file_path", struct(*cells).alias("raw")))


def infer_typed_cells(chunks_df: DataFrame) -> DataFrame:
    """Parse ``read_csv_chunks`` output into trimmed, typed cells keyed by each file's header."""
    header = col("header")
    keys = array_distinct("header")
    line_count = col("count")
    col_indices = transform(keys, lambda key: last_index_of(header, key))
    indexed_df = materialize(
        split_header(chunks_df).withColumns(
            {"keys": keys, "places": col_indices, "count": size("lines")}
        )
    )
    line_offset = (
        F.sum(line_count).over(Window.partitionBy("file_path").orderBy("start"))
        - line_count
    )
    offsets_df = indexed_df.select("file_path", "start", line_offset.alias("before"))
    lines_df = indexed_df.join(offsets_df, ["file_path", "start"]).select(
        "file_path", "before", "keys", "places", posexplode("lines").alias("at", "line")
    )
    cells = transform("places", lambda index: blank_to_null(get("cells", index)))
    return explode_typed_cells(
        lines_df.withColumn(
            "cells", evaluate_once(split_csv_cells(col("line")))
        ).select(
            "file_path",
            (col("before") + col("at") + 1).alias("position"),
            map_from_arrays("keys", cells).alias("raw"),
        )
    )
