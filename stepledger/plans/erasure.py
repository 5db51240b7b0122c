"""Erase people's records from the warehouse and from files that could be replayed into it."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from stepledger.functions.columns import evaluate_once, last_index_of, let
from stepledger.functions.csv_text import split_csv_cells
from stepledger.functions.numbers import parse_whole_number
from stepledger.sources import tree_tasks
from stepledger.sources.csv_files import read_csv_chunks, list_csv_files, split_header
from stepledger.sources.tree import MANIFEST_SCHEMA, FileTree
from stepledger.storage.scratch import materialize
from stepledger.storage.warehouse import LoadTarget


def erase_people(
    ids: Collection[int], target: LoadTarget, archive_dir: str, handoff_dir: str
) -> DataFrame:
    """Delete all records for the given ids, and return a report on each file and the target.

    Each affected CSV file is rewritten at the same path without the matching lines, preserving all
    other bytes. The target is updated last, in a single commit, so a replay cannot restore the
    deleted records. An interrupted job can be completed by rerunning it.
    """
    stores = {
        "archive": (
            list_csv_files(target.spark, archive_dir, unpublished=True),
            lit(0),
        ),
        "handoff": (
            list_csv_files(target.spark, handoff_dir, unpublished=True),
            last_index_of(col("header"), "Id"),
        ),
    }
    should_erase = _matches_any_id(regexp_replace(trim("id"), r'\A"(.*)"\z', "$1"), ids)
    report = materialize(
        target.read().select(
            lit("target").alias("store"),
            lit(None).cast("string").alias("file_path"),
            count_if(should_erase).alias("removed_records"),
            count_if(~should_erase).alias("kept_records"),
            lit(None).cast("string").alias("sha256"),
        )
    )
    for store, (tree, id_index) in stores.items():
        store_report = _erase_from_files(tree, id_index, ids)
        report = report.unionByName(store_report.withColumn("store", lit(store)))
    target.remove(should_erase)
    return report


def _erase_from_files(
    tree: FileTree, id_index: Column, ids: Collection[int]
) -> DataFrame:
    """Build a per-line deletion mask chunk by chunk, then stream each file and apply its mask."""

    def flag_line(line: Column) -> Column:
        return when(
            _matches_any_id(get(split_csv_cells(line), col("place")), ids), "x"
        ).otherwise("-")

    chunk_masks = (
        split_header(read_csv_chunks(tree))
        .withColumn("place", evaluate_once(id_index))
        .select(
            "file_path",
            "start",
            array_join(transform("lines", flag_line), "").alias("part"),
        )
    )
    sorted_masks = sort_array(collect_list(struct("start", "part")))["part"]
    mask = col("verdicts")
    kept_count = length(replace("verdicts", lit("x"))).cast("long")
    file_masks = materialize(
        chunk_masks.groupBy("file_path")
        .agg(array_join(sorted_masks, "").alias("verdicts"))
        .join(tree.listing, "file_path")
        .select(
            "file_path",
            "size_bytes",
            when(mask.contains("x"), mask).alias("verdicts"),
            (length(mask) - kept_count).alias("removed_records"),
            kept_count.alias("kept_records"),
        )
    )
    manifest = materialize(
        tree.spread(
            file_masks.select("file_path", "size_bytes", "verdicts")
        ).mapInArrow(partial(tree_tasks.drop_records, tree.root), MANIFEST_SCHEMA)
    )
    return file_masks.join(manifest, "file_path").select(
        "file_path", "removed_records", "kept_records", "sha256"
    )


def _matches_any_id(cell: Column, ids: Collection[int]) -> Column:
    return let(trim(cell), parse_whole_number).isin(list(ids)).eqNullSafe(True)
