"""Read JSON exports, where each file contains one array of records.

A file is *readable* if, after dropping invalid UTF-8 bytes, it is exactly one standard JSON array
of objects. An unreadable file yields no records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    count,
    lit,
    posexplode_outer,
    size,
    when,
)

from stepledger.functions.columns import evaluate_once
from stepledger.functions.json_text import (
    ALL_KEYS_SCHEMA,
    RECORD_KEYS_SCHEMA,
    json_objects,
    deduplicate_keys,
)
from stepledger.functions.utf8 import drop_invalid_utf8
from stepledger.operators.records import UNREADABLE, validate_records, drop_null_rows
from stepledger.operators.wide import explode_typed_cells
from stepledger.schemas import EXPORT_FILE_NAME
from stepledger.sources import tree_tasks
from stepledger.sources.tree import FILE_CHUNK_BYTES, FileTree, file_name
from stepledger.storage.scratch import materialize


def is_export() -> Column:
    """Return a predicate matching files with the export file name."""
    return file_name() == EXPORT_FILE_NAME


def is_json() -> Column:
    """Return a predicate matching files with a ``.json`` extension."""
    return col("file_path").endswith(".json")


def parse_files(files_df: DataFrame, schema: str = RECORD_KEYS_SCHEMA) -> DataFrame:
    """Replace ``file_bytes`` with a parsed ``records`` array, which is null for unreadable files.

    ``records_before`` is the array's record offset within its file, so it is 0 for a whole file.
    """
    decoded_df = files_df.withColumn("text", drop_invalid_utf8(col("file_bytes")))
    parsed_df = decoded_df.withColumn(
        "records", evaluate_once(json_objects(col("text"), schema))
    )
    return parsed_df.drop("file_bytes", "text").withColumn(
        "records_before", lit(0).cast("bigint")
    )


def read_exports(
    spark: SparkSession,
    root: str,
    schema: str = RECORD_KEYS_SCHEMA,
    piece_bytes: int = FILE_CHUNK_BYTES,
) -> DataFrame:
    """Parse every export under ``root``; see ``parse_tree``."""
    return parse_tree(
        FileTree.scan(spark, root).where(is_export()), schema, piece_bytes
    )


def parse_tree(
    tree: FileTree,
    schema: str = RECORD_KEYS_SCHEMA,
    piece_bytes: int = FILE_CHUNK_BYTES,
) -> DataFrame:
    """Read a tree's files and apply ``parse_files``; large files yield one row per chunk."""
    is_large = col("size_bytes") > piece_bytes
    parsed_df = parse_files(tree.where(~is_large).read(), schema)
    if tree.largest_file <= piece_bytes:
        return parsed_df
    return parsed_df.unionByName(
        _parse_in_chunks(tree.where(is_large), schema, piece_bytes)
    )


def _parse_in_chunks(tree: FileTree, schema: str, piece_bytes: int) -> DataFrame:
    """Split large files into chunks and parse them in parallel.

    Files are split only at top-level array commas. A file is therefore readable if and only if
    every chunk is readable and, when there are several, none is empty (indicating an extra comma).
    """
    ranges_df = _with_json_state(tree, piece_bytes)
    chunks_df = materialize(
        parse_files(tree.read_pieces(tree_tasks.json_piece, ranges_df), schema)
    )
    file_window = Window.partitionBy("file_path")
    record_count = col("count")
    is_valid = record_count.isNotNull() & (
        (record_count > 0) | (count("*").over(file_window) == 1)
    )
    chunk_status_df = materialize(
        chunks_df.select("file_path", "start", array_size("records").alias("count"))
        .withColumn("is_sound", is_valid)
        .select(
            "file_path",
            "start",
            (
                F.sum(record_count).over(file_window.orderBy("start")) - record_count
            ).alias("records_before"),
            bool_and("is_sound").over(file_window).alias("readable"),
        )
    )
    readable_df = chunks_df.drop("records_before").join(
        chunk_status_df.where("readable"), ["file_path", "start"]
    )
    unreadable_df = chunk_status_df.where("NOT readable AND start = 0")
    return readable_df.unionByName(unreadable_df, allowMissingColumns=True).drop(
        "start", "readable"
    )


def _with_json_state(tree: FileTree, piece_bytes: int) -> DataFrame:
    """Return byte ranges with their initial parser state: ``quoted`` flag and nesting ``depth``."""
    delimiter_counts_df = tree.ranges(piece_bytes).mapInArrow(
        partial(tree_tasks.tally_json, tree.root),
        "file_path string, start long, end long, quotes long, "
        "opened_if_outside long, opened_if_inside long",
    )

    def exclusive_prefix_sum(column: Column) -> Column:
        return (
            F.sum(column).over(Window.partitionBy("file_path").orderBy("start"))
            - column
        )

    in_string = col("quoted") == 1
    depth_delta = when(in_string, col("opened_if_inside")).otherwise(
        col("opened_if_outside")
    )
    return tree.spread(
        delimiter_counts_df.withColumn(
            "quoted", exclusive_prefix_sum(col("quotes")) % 2
        ).select(
            "file_path",
            "start",
            "end",
            "quoted",
            exclusive_prefix_sum(depth_delta).alias("depth"),
        )
    )


def explode_raw_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files to one row per record, with a 1-based ``position`` and ``raw`` values.

    An unreadable file yields a single row in which both are null.
    """
    is_unreadable = col("records").isNull()
    records_df = parsed_df.where(is_unreadable | (size("records") > 0)).select(
        "file_path", "records_before", posexplode_outer("records").alias("at", "raw")
    )
    has_all_keys = records_df.schema["raw"].dataType.simpleString() == ALL_KEYS_SCHEMA
    return records_df.select(
        "file_path",
        (col("records_before") + col("at") + 1).alias("position"),
        (deduplicate_keys(col("raw")) if has_all_keys else col("raw")).alias("raw"),
    )


def validate_export_records(parsed_df: DataFrame) -> DataFrame:
    """Validate and cast the rows from ``explode_raw_records``."""
    return validate_records(
        explode_raw_records(parsed_df), status_without_record=UNREADABLE
    )


def explode_export_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode records with arbitrary keys, parsed using ``ALL_KEYS_SCHEMA``, into typed cells."""
    return explode_typed_cells(
        drop_null_rows(explode_raw_records(parsed_df), "position")
    )
