"""Index parsed exports so incremental loads can skip files entirely before the watermark."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from stepledger.operators.records import is_fatal_error
from stepledger.sources.tree import LISTING_SCHEMA, FileTree
from stepledger.storage.location import Location
from stepledger.storage.outputs import current_folder


class ExportIndex:
    """Index of the latest valid date in each export, keyed by path, size and modification time.

    Makes load cost scale with new data rather than the full history. This is only an optimization:
    a load produces the same rows if the index is missing or stale. Each entry remains valid for
    its file version, so the index is append-only and an interrupted update is safe.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, current_folder(folder))
        reader = spark.read.schema(f"{LISTING_SCHEMA}, newest date, has_fault boolean")
        self._entries = (
            reader.parquet(self._folder.uri) if self._folder.exists() else None
        )

    def exists(self) -> bool:
        """Return whether a previous load wrote an index."""
        return self._entries is not None

    def due(
        self, tree: FileTree, watermark: date | None, strict: bool = False
    ) -> FileTree:
        """Return exports that are new, modified, reach the watermark or, if strict, had errors."""
        if self._entries is None or watermark is None:
            return tree
        below_watermark_df = self._entries.where(
            coalesce(col("newest") < watermark, lit(True))
        )
        return tree.without(
            below_watermark_df.where(~col("has_fault"))
            if strict
            else below_watermark_df
        )

    def update(self, parsed_tree: FileTree, validated_df: DataFrame) -> None:
        """Append index entries for the parsed exports, based on their validated records."""
        file_stats_df = validated_df.groupBy("file_path").agg(
            F.max("date_for").alias("newest"),
            bool_or(is_fatal_error()).alias("has_fault"),
        )
        entries_df = parsed_tree.listing.join(file_stats_df, "file_path", "left")
        if self._entries is not None:
            entries_df = entries_df.join(
                self._entries, parsed_tree.listing.columns, "left_anti"
            )
        entries_df.hint("rebalance").write.parquet(self._folder.uri, mode="append")
