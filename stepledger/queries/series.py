"""Per-person time series queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepledger.analytics import people, series
from stepledger.sources.dataset import Dataset


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize date coverage and gaps in each person's time series."""
    return people.tracking_coverage(Dataset(spark, data_dir).records())


def weekly_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals and week-over-week deltas per person."""
    return series.weekly_deltas(Dataset(spark, data_dir).records())


def interpolate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each person's steps across gaps of up to seven days."""
    return series.interpolate_gaps(Dataset(spark, data_dir).records())


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day averages per person."""
    return series.rolling_averages(Dataset(spark, data_dir).records())


def running_totals_and_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative steps and distance per person and flag new personal bests."""
    return series.running_totals(Dataset(spark, data_dir).records())


def step_goal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of consecutive days on which a person met the step goal."""
    return series.goal_streaks(Dataset(spark, data_dir).records())


def step_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily step count outliers against each person's rolling baseline."""
    return series.step_anomalies(Dataset(spark, data_dir).records())


def step_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each person's mean daily steps."""
    return people.detect_level_shifts(Dataset(spark, data_dir).records())


def person_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mean steps, step increases and decreases, and active percentage per person."""
    return people.scorecard(Dataset(spark, data_dir).records())


def smoothed_step_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each person's steps."""
    return series.smoothed_load(Dataset(spark, data_dir).records())
