"""Streaming queries, each run until it has consumed a dataset's entire feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stepledger.sources.dataset import Dataset
from stepledger.streaming import baselines, deltas, ingest, sessions, totals
from stepledger.streaming.jobs import StreamJob, StreamSink


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON exports as typed records as the files arrive."""
    dataset = Dataset(spark, data_dir)
    landing_dir = dataset.unpack("landing_files")
    sink = StreamSink(dataset.folder("stream"))
    return ingest.ingest_exports(spark, landing_dir, sink).finish()


def stream_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and unusable lines in the raw feed per hour."""
    return _run_stream_to_completion(
        Dataset(spark, data_dir), "activity_lines", ingest.line_quality
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records from the at-least-once feed."""
    return _run_stream_to_completion(
        Dataset(spark, data_dir), "activity_records", ingest.drop_redeliveries
    )


def stream_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas per person-day, updating them as late and corrected records arrive."""
    return _run_stream_to_completion(
        Dataset(spark, data_dir), "activity_records", deltas.daily_deltas
    )


def stream_person_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running averages of steps, distance and calories per person."""
    return _run_stream_to_completion(
        Dataset(spark, data_dir), "activity_records", totals.person_averages
    )


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals across all trackers in 7-day activity date windows with a 1-day slide."""
    return _run_stream_to_completion(
        Dataset(spark, data_dir), "activity_records", totals.sliding_activity
    )


def stream_sync_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each person's uploads and count the distinct activity dates per session."""
    return _run_stream_to_completion(
        Dataset(spark, data_dir), "activity_records", sessions.sync_sessions
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trackers that sent no records for over a week and report when they resumed."""
    return _run_stream_to_completion(
        Dataset(spark, data_dir), "activity_records", sessions.silence_alerts
    )


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect step count outliers against each person's warehouse average."""
    dataset = Dataset(spark, data_dir)
    records_df = dataset.feed("activity_records")
    sink = StreamSink(dataset.folder("stream"))
    return baselines.start_baseline_alerts(
        records_df, dataset.stored_days(), sink
    ).finish()


def _run_stream_to_completion(
    data: Dataset, table: str, job: Callable[[DataFrame, StreamSink], StreamJob]
) -> DataFrame:
    return job(data.feed(table), StreamSink(data.folder("stream"))).finish()
