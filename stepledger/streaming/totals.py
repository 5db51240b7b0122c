"""Streaming aggregations for running totals and averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    date_from_unix_date,
    explode,
    sequence,
    unix_date,
)

from stepledger.functions.numbers import finite_or_null
from stepledger.operators.records import filter_valid_dates
from stepledger.streaming.ingest import deduplicate_deliveries
from stepledger.streaming.jobs import StreamJob, StreamSink
from stepledger.streaming.tables import UpsertTable


def person_averages(records: DataFrame, sink: StreamSink) -> StreamJob:
    """Maintain the record count, latest date and unrounded averages for each id."""
    averages_df = (
        filter_valid_dates(records)
        .groupBy("id")
        .agg(
            count("*").alias("records"),
            F.max("date_for").alias("last_date"),
            avg("total_steps").alias("average_daily_steps"),
            avg(finite_or_null("total_distance")).alias("average_total_distance"),
            avg("calories").alias("average_calories"),
        )
    )
    return sink.upsert(averages_df, "averages", ["id"])


def sliding_activity(records: DataFrame, sink: StreamSink, days: int = 7) -> StreamJob:
    """Maintain sliding-window totals over activity dates, counting each record once.

    Records are pre-aggregated by date, and the windows are built from the small daily result.
    Windowing the raw records would process each of them once per window.
    """
    daily_totals_df = (
        deduplicate_deliveries(
            filter_valid_dates(records).select(
                "record_id", "date_for", "total_steps", "calories"
            )
        )
        .groupBy("date_for")
        .agg(
            count("*").alias("records"),
            F.sum("total_steps").alias("steps_sum"),
            F.sum("calories").alias("calories_sum"),
            F.max("total_steps").alias("max_steps"),
        )
    )
    schema = _aggregate_sliding_windows(daily_totals_df, days).schema
    table = UpsertTable(
        records.sparkSession, sink.table("windows"), schema, ["window_start"]
    )

    def upsert_windows(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_aggregate_sliding_windows(batch_df, days), batch_id)

    return StreamJob(
        sink.for_each_batch(daily_totals_df, upsert_windows, "complete"), table.read
    )


def _aggregate_sliding_windows(daily_totals_df: DataFrame, days: int) -> DataFrame:
    window_starts = sequence(unix_date("date_for") - (days - 1), unix_date("date_for"))
    return (
        daily_totals_df.withColumn("start", explode(window_starts))
        .groupBy(date_from_unix_date("start").alias("window_start"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "steps_sum", "calories_sum")
            ),
            F.max("max_steps").alias("max_steps"),
        )
    )
