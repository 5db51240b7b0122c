"""Streaming sources that watch directories for new files."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stepledger.session import (
    get_core_count,
    is_single_machine,
    clone_session_with_defaults,
)
from stepledger.sources.exports import is_export
from stepledger.sources.tree import LISTING_SCHEMA, FileTree
from stepledger.storage.location import Location
from stepledger.storage.outputs import STAGING
from stepledger.storage.scratch import scratch_scope

# Approximate input size per core for each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 64 << 20

# State grows with the number of records or users, so store it on disk by default, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A row may carry a user's entire state, and a Python worker holds a full batch in memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    location = Location(spark, path)
    # The file source requires a directory or a glob, so express a single file as a glob.
    parent_dir, _, name = location.uri.rpartition("/")
    source_path = f"{parent_dir}/{{{name}}}" if location.is_file() else location.uri
    batch_bytes = batch_bytes or _BATCH_BYTES_PER_CORE * get_core_count(spark)
    return (
        _reader(spark, schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_path)
    )


def _reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader in a cloned session so its defaults do not leak to the caller."""
    defaults = dict(_STATE_DEFAULTS)
    if is_single_machine(spark):
        # One state store per core is enough on a single machine; Spark defaults to 200.
        defaults["spark.sql.shuffle.partitions"] = str(get_core_count(spark))
    reader = clone_session_with_defaults(spark, defaults).readStream.schema(schema)
    # Files keep their original modification time, which may be long before they arrive.
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d")


class ExportFeed:
    """A stream of file notifications, one for each export that arrives under ``root``.

    Reading the directory directly, Spark's file source would list and track every export on the
    driver and miss empty files. Instead, executors list the directory and append new exports to a
    log in ``folder``, which the stream reads. Uploads must be atomic, for example via a rename.
    Each log file is one micro-batch and references exports totaling about ``batch_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self._batch_bytes = batch_bytes or _BATCH_BYTES_PER_CORE * get_core_count(spark)
        self._notices = Location(spark, folder)
        self._notices.make_folder()

    def poll(self) -> None:
        """Append exports that have arrived since the last poll to the notification log."""
        log_reader = self.spark.read.schema(LISTING_SCHEMA).option(
            "recursiveFileLookup", True
        )
        with scratch_scope():
            exports_df = FileTree.scan(self.spark, self.root).where(is_export()).listing
            new_exports_df = exports_df.join(
                log_reader.parquet(self._notices.uri), "file_path", "left_anti"
            )
            if num_batches := math.ceil(
                FileTree.of(self.root, new_exports_df).weight / self._batch_bytes
            ):
                poll_id = uuid.uuid4().hex
                staging_dir = self._notices / STAGING / poll_id
                new_exports_df.repartition(num_batches, "file_path").write.parquet(
                    staging_dir.uri
                )
                staging_dir.move_to(self._notices / poll_id)

    def notices(self) -> DataFrame:
        """Return the notification stream, with one file listing row per export."""
        reader = _reader(self.spark, LISTING_SCHEMA).option("maxFilesPerTrigger", 1)
        return reader.parquet(self._notices.uri)
