"""Streaming job that incrementally updates each person's daily deltas."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, struct, unix_date

from stepledger.functions.dates import to_microseconds
from stepledger.operators.days import DAY_KEY
from stepledger.operators.deltas import compute_deltas_from, fill_null_measures
from stepledger.operators.records import (
    drop_null_rows,
    split_by_key_validity,
    with_finite_distance,
)
from stepledger.schemas import TOTALS
from stepledger.storage.scratch import materialize
from stepledger.streaming.folds import aggregate_with_person_state
from stepledger.streaming.histories import latest_days, revised_days
from stepledger.streaming.jobs import StreamJob, StreamSink
from stepledger.streaming.tables import AppendTable, UpsertTable


def daily_deltas(records: DataFrame, sink: StreamSink) -> StreamJob:
    """Upsert each person-day's latest record and deltas, and recompute the next recorded day.

    Per-person state holds each day's totals and arrival time, so that later batches can distinguish
    stale versions from corrections. Records with a missing ID or an invalid date are written to the
    rejected table.
    """
    spark = records.sparkSession
    valid_df, rejected_df = split_by_key_validity(records, require_id=True)
    updates_df = _get_affected_days(valid_df)
    days_table = UpsertTable(spark, sink.table("days"), updates_df.schema, DAY_KEY)
    rejected_table = AppendTable(spark, sink.table("rejected"), rejected_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        rejected_table.append(
            drop_null_rows(batch_df, "rejected").select("rejected.*"), batch_id
        )
        days_table.upsert(
            drop_null_rows(batch_df, "revised").select("revised.*"), batch_id
        )

    combined_df = updates_df.select(struct("*").alias("revised")).unionByName(
        rejected_df.select(struct("*").alias("rejected")), allowMissingColumns=True
    )
    return StreamJob(
        sink.for_each_batch(combined_df, write_batch, "update"),
        days_table.read,
        rejected_table.read,
    )


def _get_affected_days(records: DataFrame) -> DataFrame:
    """Return each day that a micro-batch inserts or updates, plus the next recorded day."""
    versions_df = with_finite_distance(records).select(
        "id",
        unix_date("date_for").cast("bigint").alias("day"),
        to_microseconds(col("received_at")).alias("arrival"),
        "record_id",
        *(col(name).cast("double") for name in TOTALS),
    )
    totals_ddl = ", ".join(f"{name} double, previous_{name} double" for name in TOTALS)
    updates_df = aggregate_with_person_state(
        versions_df,
        latest_days,
        partial(revised_days, TOTALS),
        f"id bigint, day bigint, {totals_ddl}",
    )

    def cast_totals(prefix: str) -> list[Column]:
        column_types = dict(records.dtypes)
        return [
            col(prefix + name).cast(column_types[name]).alias(name) for name in TOTALS
        ]

    previous_totals = struct(*cast_totals("previous_")).alias("previous")
    date_col = date_from_unix_date(col("day").cast("int")).alias("date_for")
    with_previous_df = updates_df.select(
        "id", date_col, *cast_totals(""), previous_totals
    )
    return fill_null_measures(compute_deltas_from(with_previous_df, col("previous")))
