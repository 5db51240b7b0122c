"""Streaming jobs that ingest raw input."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from stepledger.functions.dates import hour_start
from stepledger.operators.records import (
    BAD_DATE,
    BAD_VALUE,
    MALFORMED,
    NO_DATE,
    validate_json_lines,
    is_valid_record,
    keep_raw_for_rejected,
    split_by_status,
)
from stepledger.schemas import NUMBER_FIELDS, RECORD_COLUMNS, to_ddl
from stepledger.session import get_core_count
from stepledger.sources.exports import validate_export_records, parse_tree
from stepledger.sources.feeds import ExportFeed
from stepledger.sources.tree import FileTree
from stepledger.streaming.jobs import StreamJob, StreamSink
from stepledger.streaming.tables import AppendTable

_VALIDATED_SCHEMA = (
    "file_path string, position bigint, raw string, status string, "
    f"id bigint, date_for date, {to_ddl(NUMBER_FIELDS[1:])}"
)


@dataclass(frozen=True, kw_only=True)
class ExportIngestJob(StreamJob):
    """An export ingestion job that polls for new files while ``finish`` awaits termination."""

    feed: ExportFeed
    every_seconds: int | None

    def finish(self) -> DataFrame:
        while self.every_seconds and not self.query.awaitTermination(
            self.every_seconds
        ):
            self.feed.poll()
        return super().finish()


def ingest_exports(
    spark: SparkSession, root: str, sink: StreamSink, batch_bytes: int | None = None
) -> ExportIngestJob:
    """Append typed records from new exports under ``root``, with their file path and position.

    Unreadable files and invalid records are quarantined in the same write, tagged by ``status``.
    """
    feed = ExportFeed(spark, root, sink.table("notices"), batch_bytes)
    table = AppendTable(
        spark, sink.table("records"), StructType.fromDDL(_VALIDATED_SCHEMA)
    )

    def ingest_batch(notices_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_tree(FileTree.of(root, notices_df))
        table.append(
            keep_raw_for_rejected(validate_export_records(parsed_df)), batch_id
        )

    feed.poll()
    return ExportIngestJob(
        sink.for_each_batch(feed.notices(), ingest_batch),
        lambda: split_by_status(table.read()).accepted.drop("raw"),
        lambda: split_by_status(table.read()).rejected,
        feed=feed,
        every_seconds=sink.every_seconds,
    )


def line_quality(lines: DataFrame, sink: StreamSink) -> StreamJob:
    """Count lines by validation status for each hour of arrival."""
    error_statuses = (MALFORMED, NO_DATE, BAD_DATE, BAD_VALUE)
    # Repartition first: a micro-batch is often a few small files, and parsing a line costs far
    # more than shuffling it.
    hourly_counts_df = (
        validate_json_lines(
            lines.repartition(get_core_count(lines.sparkSession), "line_id")
        )
        .groupBy(hour_start(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(col("status") == status).alias(status)
                for status in error_statuses
            ),
            count_if(is_valid_record()).alias("sound"),
        )
    )
    return sink.upsert(hourly_counts_df, "hours", ["hour_start"])


def drop_redeliveries(records: DataFrame, sink: StreamSink) -> StreamJob:
    """Append each record exactly once, no matter how late its duplicates arrive."""
    columns = ("record_id", "received_at", *RECORD_COLUMNS)
    return sink.append(deduplicate_deliveries(records.select(*columns)), "records")


def deduplicate_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``record_id``, keeping one state key per record.

    ``dropDuplicates`` alone would shuffle every duplicate, so each task first deduplicates
    within its Arrow batches. This reduces shuffle volume during bursts of redeliveries.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch.column("record_id").to_numpy(), return_index=True)[1]
            )

    return records.mapInArrow(
        deduplicate_within_batches, records.schema
    ).dropDuplicates(["record_id"])
