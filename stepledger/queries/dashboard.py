"""Dashboard views of a dataset's warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stepledger.analytics import dashboard
from stepledger.sources.dataset import Dataset


def report_daily_listing(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2016, 3, 25),
    last: date = date(2016, 5, 12),
) -> DataFrame:
    """Return every person's daily warehouse rows within a date range."""
    return dashboard.daily_listing(Dataset(spark, data_dir).stored_days(), first, last)


def report_person_trend(
    spark: SparkSession, data_dir: str, person: str = "4207315886"
) -> DataFrame:
    """Return one person's calorie and distance time series."""
    return dashboard.person_trend(Dataset(spark, data_dir).stored_days(), person)


def daily_population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics across all people for each loaded day."""
    return dashboard.population_summary(Dataset(spark, data_dir).stored_days())


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest step increases and decreases for each loaded day."""
    return dashboard.top_movers(Dataset(spark, data_dir).stored_days())


def person_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's calorie and distance regression slopes over the loaded period."""
    return dashboard.trend_slopes(Dataset(spark, data_dir).stored_days())


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's step statistics by day of week."""
    return dashboard.weekday_pattern(Dataset(spark, data_dir).stored_days())
