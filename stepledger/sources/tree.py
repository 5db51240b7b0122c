"""List, read and write directory trees on the executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and keep the entire
listing on the driver. Landing directories contain such files, along with very many small ones.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    substring_index,
)

from stepledger.session import get_core_count, get_shuffle_partitions
from stepledger.sources import tree_tasks
from stepledger.storage.location import Location
from stepledger.storage.scratch import materialize

cloudpickle.register_pickle_by_value(tree_tasks)

LISTING_SCHEMA = "file_path string, size_bytes bigint, changed_ns bigint"
MANIFEST_SCHEMA = "file_path string, size_bytes bigint, sha256 string"

# Files larger than this are split into chunks and read by multiple tasks.
FILE_CHUNK_BYTES = 4 << 20

_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 16 << 10


def file_name(path: Column | str = "file_path") -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


@dataclass(frozen=True)
class FileTree:
    """The files under a root. ``listing`` holds relative paths, sizes and modification times."""

    root: str
    listing: DataFrame
    largest_file: int
    weight: int

    @classmethod
    def of(cls, root: str, listing_df: DataFrame) -> FileTree:
        """Build a tree from an existing file listing."""
        root = Location(listing_df.sparkSession, root).uri
        return cls(root, listing_df, *listing_df.agg(*_sizes()).first())

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        root: str,
        skip: str | None = None,
        folders_per_task: int = 2_000,
    ) -> FileTree:
        """List a directory recursively, or a single file, excluding names that match ``skip``.

        Each pass lists a bounded number of directories per task and repartitions the remainder,
        so a small tree takes one pass and a skewed tree is still distributed across the cluster.
        """
        location = Location(spark, root)
        if not location.exists():
            raise FileNotFoundError(f"there is nothing at {location.uri}")
        root = location.uri
        if location.is_file():
            root, _, name = root.rpartition("/")
            skip = f"(?!{re.escape(name)}$).*"

        listing_dfs, max_file_size, read_cost = [], 0, 0
        pending_dirs_df = spark.range(1, numPartitions=1).select(
            lit("").alias("file_path")
        )
        walk = partial(tree_tasks.walk, root, skip, folders_per_task)
        size = col("size_bytes")
        while True:
            observation = Observation()
            entries_df = pending_dirs_df.mapInArrow(walk, LISTING_SCHEMA).observe(
                observation, count_if(size.isNull()).alias("unlisted"), *_sizes()
            )
            entries_df = materialize(entries_df)
            listing_dfs.append(entries_df.where(size.isNotNull()))
            max_file_size = max(max_file_size, observation.get["largest"])
            read_cost += observation.get["weight"]
            if not observation.get["unlisted"]:
                return cls(
                    root, reduce(DataFrame.union, listing_dfs), max_file_size, read_cost
                )
            pending_dirs_df = entries_df.where(size.isNull()).select("file_path")
            pending_dirs_df = pending_dirs_df.repartition(
                get_shuffle_partitions(spark), "file_path"
            )

    def where(self, condition: Column) -> FileTree:
        """Filter the files by a condition on their path and size."""
        return replace(self, listing=self.listing.where(condition))

    def without(self, excluded_df: DataFrame) -> FileTree:
        """Exclude files that match another listing on path, size and modification time."""
        return FileTree.of(
            self.root, self.listing.join(excluded_df, self.listing.columns, "left_anti")
        )

    @property
    def is_empty(self) -> bool:
        """Whether the listing contained no files when it was created."""
        return self.weight == 0

    def read(self) -> DataFrame:
        """Read each file into one row with ``file_path`` and ``file_bytes``."""
        read = partial(tree_tasks.read_whole, self.root)
        return self._paths().mapInArrow(read, "file_path string, file_bytes binary")

    def ranges(self, chunk_bytes: int = FILE_CHUNK_BYTES) -> DataFrame:
        """Split files into byte ranges (``file_path``, ``start``, ``end``) and repartition them."""
        last_byte = greatest(col("size_bytes") - 1, lit(0))
        start_offsets = sequence(lit(0).cast("bigint"), last_byte, lit(chunk_bytes))
        ranges_df = self.listing.select(
            "file_path", explode(start_offsets).alias("start")
        )
        return self.spread(ranges_df.withColumn("end", col("start") + chunk_bytes))

    def read_pieces(
        self, split_fn: tree_tasks.SplitFn, ranges_df: DataFrame
    ) -> DataFrame:
        """Read each range's chunk with ``split_fn`` as ``file_path``, ``start``, ``file_bytes``."""
        read = partial(tree_tasks.read_pieces, self.root, split_fn)
        return ranges_df.mapInArrow(
            read, "file_path string, start bigint, file_bytes binary"
        )

    def copy_to(
        self, destination: str, rewrite: tree_tasks.RewriteFn = iter
    ) -> DataFrame:
        """Stream the files through ``rewrite`` to the same relative paths under ``destination``.

        Returns a manifest with the size and checksum of each copy.
        """
        output_dir = Location(self.listing.sparkSession, destination)
        output_dir.make_folder()
        copy = partial(tree_tasks.copy, self.root, output_dir.uri, rewrite)
        return materialize(self._paths().mapInArrow(copy, MANIFEST_SCHEMA))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition file or byte-range rows based on the tree's estimated read cost."""
        num_partitions = max(
            get_core_count(df.sparkSession), math.ceil(self.weight / _TASK_BYTES)
        )
        return df.repartition(num_partitions)

    def _paths(self) -> DataFrame:
        return self.spread(self.listing.select("file_path"))


def write_tree(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``file_bytes`` to its ``file_path`` and return the sizes and checksums."""
    output_dir = Location(files_df.sparkSession, root)
    output_dir.make_folder()
    write = partial(tree_tasks.write, output_dir.uri)
    return materialize(
        files_df.select("file_path", "file_bytes").mapInArrow(write, MANIFEST_SCHEMA)
    )


def _sizes() -> tuple[Column, Column]:
    """Return aggregates for the maximum file size and the estimated total read cost in bytes."""
    size = col("size_bytes")
    return (
        coalesce(F.max(size), lit(0)).alias("largest"),
        coalesce(F.sum(size + _OPEN_COST_BYTES), lit(0)).alias("weight"),
    )
