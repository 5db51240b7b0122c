"""Streaming jobs for tracker upload sessions and inactivity alerts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from stepledger.functions.dates import from_microseconds, to_microseconds
from stepledger.operators.records import drop_null_rows, with_parsed_date
from stepledger.streaming.folds import aggregate_with_person_state
from stepledger.streaming.histories import (
    NO_DAY,
    changed_pauses,
    changed_sessions,
    joined_spans,
)
from stepledger.streaming.ingest import deduplicate_deliveries
from stepledger.streaming.jobs import StreamJob, StreamSink
from stepledger.streaming.tables import RETRACTED, UpsertTable


def sync_sessions(
    records: DataFrame, sink: StreamSink, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Maintain each person's upload sessions, with their record counts and days covered.

    Spark's session windows require a watermark and send all records for a key to one task. This
    implementation accepts arbitrarily late records, which may merge two existing sessions.
    """
    arrivals_df = with_parsed_date(drop_null_rows(records, "id")).select(
        "record_id", "id", "received_at", "date_for"
    )
    changes_df = _sessionize_arrivals(
        deduplicate_deliveries(arrivals_df),
        coalesce(unix_date("date_for"), lit(NO_DAY)),
        gap,
        changed_sessions,
        "first bigint, last bigint, records bigint, days bigint",
    )
    sessions_df = changes_df.select(
        "id",
        from_microseconds(col("first")).alias("session_start"),
        from_microseconds(col("last")).alias("session_end"),
        "records",
        col("days").alias("days_covered"),
        RETRACTED,
    )
    return sink.upsert(sessions_df, "sessions", ["id", "session_start"])


def silence_alerts(
    records: DataFrame, sink: StreamSink, silence: timedelta = timedelta(hours=168)
) -> StreamJob:
    """Maintain an alert for each period of tracker inactivity longer than ``silence``.

    The job stores each session's end and uses the latest as the current event time. A session end
    becomes an alert once a micro-batch advances event time more than ``silence`` past it, so
    ongoing inactivity is reported without any processing for inactive trackers. The alert is
    closed when the tracker resumes, and an out-of-order record may retract it.
    """
    session_end = col("last")
    next_start = col("next")
    last_seen = col("last_seen")
    session_ends_df = _sessionize_arrivals(
        drop_null_rows(records, "id"),
        lit(NO_DAY),
        silence,
        changed_pauses,
        "last bigint, next bigint",
    ).select(
        "id",
        from_microseconds(session_end).alias("last_seen"),
        when(next_start > session_end, from_microseconds(next_start)).alias(
            "resumed_at"
        ),
        RETRACTED,
    )
    table = UpsertTable(
        records.sparkSession,
        sink.table("pauses"),
        session_ends_df.schema,
        ["id", "last_seen"],
    )
    # Records with a null id raise no alert, but the latest in each batch advances event time.
    null_id_df = records.where(col("id").isNull()).select(
        "id", col("received_at").alias("last_seen"), lit(False).alias(RETRACTED)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        session_end_key = when(col("id").isNotNull(), last_seen)
        grouped = batch_df.groupBy("id", session_end_key, "resumed_at", RETRACTED)
        table.upsert(
            grouped.agg(F.max(last_seen).alias("last_seen")).select(
                session_ends_df.columns
            ),
            batch_id,
        )

    def read_alerts() -> DataFrame:
        stored_df = table.read()
        max_event_time = stored_df.agg(F.max(last_seen)).scalar()
        return drop_null_rows(stored_df, "id").where(
            last_seen + silence < max_event_time
        )

    combined_df = session_ends_df.unionByName(null_id_df, allowMissingColumns=True)
    return StreamJob(
        sink.for_each_batch(combined_df, upsert_batch, "update"), read_alerts
    )


def _sessionize_arrivals(
    arrivals_df: DataFrame,
    day: Column,
    gap: timedelta,
    compute_changes: Callable,
    columns_ddl: str,
) -> DataFrame:
    """Group each person's arrivals at most ``gap`` apart into sessions and emit the changes."""
    received_micros = to_microseconds(col("received_at"))
    spans_df = arrivals_df.select(
        "id",
        received_micros.alias("first"),
        received_micros.alias("last"),
        day.alias("day"),
        lit(1).cast("bigint").alias("records"),
    )
    merge_spans = partial(joined_spans, gap // timedelta(microseconds=1))
    changes_df = aggregate_with_person_state(
        spans_df,
        merge_spans,
        compute_changes,
        f"id bigint, {columns_ddl}, is_gone boolean",
    )
    return changes_df.withColumnRenamed("is_gone", RETRACTED)
