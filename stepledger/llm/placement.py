"""Helpers for co-locating rows while minimizing shuffles and avoiding skew."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from stepledger.session import get_shuffle_partitions
from stepledger.sources.tree_tasks import open_root
from stepledger.storage.scratch import materialize, scratch_folder

BROADCAST_ITEMS = 500_000

_HEAVY_KEYS_PER_SHELF = 4


def broadcast_if_small(
    rows: DataFrame, items_per_row: Column | None = None
) -> DataFrame:
    """Materialize narrow rows and add a broadcast hint if the count is within the threshold.

    Larger inputs are left to be shuffled. For rows containing an array, pass ``items_per_row`` to
    count elements instead of rows.
    """
    materialized = materialize(rows)
    count = (
        materialized.count()
        if items_per_row is None
        else materialized.agg(F.sum(items_per_row)).first()[0] or 0
    )
    return broadcast(materialized) if count <= BROADCAST_ITEMS else materialized


def assign_buckets(
    rows: DataFrame, key: str, weight_column: str, capacity: int
) -> DataFrame:
    """Add a bucket id (``shelf``) that co-locates rows with the same key where capacity allows.

    Small keys share buckets with a total weight of about ``capacity``. Skewed keys are salted
    across dedicated buckets, whose ids are above the shared range. Scans the input three times.
    """
    total_weight = rows.agg(F.sum(weight_column)).first()[0] or 0
    num_shared_buckets = max(
        get_shuffle_partitions(rows.sparkSession), total_weight // capacity + 1
    )
    skewed_keys = (
        rows.groupBy(key)
        .agg((F.sum(weight_column) / capacity).alias("own_shelves"))
        .where(col("own_shelves") * _HEAVY_KEYS_PER_SHELF > 1)
    )
    salt = pmod(xxhash64(*rows.columns), ceil("own_shelves"))
    salted_bucket = shiftrightunsigned(xxhash64(key, salt), 2) + num_shared_buckets
    bucket = when(
        col("own_shelves").isNull(), pmod(xxhash64(key), num_shared_buckets)
    ).otherwise(salted_bucket)
    return rows.join(broadcast_if_small(skewed_keys), key, "left").select(
        *rows.columns, bucket.alias("shelf")
    )


@dataclass(frozen=True)
class SideTable:
    """Auxiliary rows stored per scan partition and read directly by that partition's task.

    This delivers small results to each task without a join that would shuffle the texts. Spark may
    partition a later scan differently, so tasks must treat these rows only as optimization hints.
    """

    folder: str

    @classmethod
    def write(cls, rows: DataFrame) -> SideTable:
        """Write rows to shared scratch storage, partitioned by the ``partition`` column."""
        folder = f"{scratch_folder(rows.sparkSession, 'side')}/rows"
        rows.write.partitionBy("partition").parquet(folder)
        return cls(folder)

    def rows_for(self, partition: int) -> pa.Table | None:
        """Read the rows for a partition, or return None if it has none."""
        filesystem, base_path = open_root(self.folder)
        selector = fs.FileSelector(
            f"{base_path}/partition={partition}", allow_not_found=True
        )
        tables = []
        for entry in filesystem.get_file_info(selector):
            if entry.extension == "parquet":
                with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                    tables.append(file.read(use_threads=False))
        return pa.concat_tables(tables) if tables else None


def with_partition_id(rows: DataFrame) -> DataFrame:
    """Add the ``partition`` column that tasks use to look up their side table rows."""
    return rows.withColumn("partition", spark_partition_id())
