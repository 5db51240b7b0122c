"""Output tables with idempotent micro-batch writes.

Each batch writes to the partition for its batch ID. A batch replayed after a restart overwrites
its previous output, so no rows are duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from stepledger.storage.table import Table

RETRACTED = "is_retracted"

# Tiered compaction: every 8th batch merges the previous 7, every 64th the previous 63, and so on.
# This keeps the file count low while rewriting each row only a few times.
_MERGE_FACTOR = 8


class AppendTable:
    """An append-only table written by micro-batches."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._table = Table(spark, root, partition=col("written_by"))
        self._table.create(
            StructType(list(schema)).add("batch", "long").add("written_by", "long")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those from batches with an ID less than ``before``."""
        return self._versions(before).drop("batch")

    def _versions(self, before: int | None = None) -> DataFrame:
        df = self._table.read().drop("written_by")
        return df if before is None else df.where(col("batch") < before)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, compacting earlier partitions when due."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * _MERGE_FACTOR) == 0:
            num_batches *= _MERGE_FACTOR
        partitions = range(batch_id + 1 - num_batches, batch_id + 1)
        existing_df = (
            self._table.read(partitions)
            .where(col("batch") < batch_id)
            .drop("written_by")
        )
        df = df.withColumn("batch", lit(batch_id)).unionByName(
            self._condense(existing_df)
        )
        self._table.replace(df.withColumn("written_by", lit(batch_id)), partitions)

    def _condense(self, df: DataFrame) -> DataFrame:
        return df


class UpsertTable(AppendTable):
    """A merge-on-read table: batches write only changes, and reads take the latest row per key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        fields = [field for field in schema if field.name != RETRACTED]
        super().__init__(spark, root, StructType(fields).add(RETRACTED, "boolean"))
        self._keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot just prior to batch ``before``."""
        latest_df = self._condense(self._versions(before))
        return latest_df.where(~col(RETRACTED)).drop("batch", RETRACTED)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. A row whose ``is_retracted`` is true deletes its key."""
        if RETRACTED not in df.columns:
            df = df.withColumn(RETRACTED, lit(False))
        self.append(df, batch_id)

    def _condense(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("batch"))
        )
        return df.withColumn("age", version_rank).where(col("age") == 1).drop("age")
