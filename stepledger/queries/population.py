"""Population-level queries that compare people across a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepledger.analytics import correlations, population
from stepledger.sources.dataset import Dataset


def monthly_leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by mean steps per month and compute month-over-month rank changes."""
    return population.monthly_rank_changes(Dataset(spark, data_dir).records())


def daily_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's percentile rank by steps for each day."""
    return population.peer_percentiles(Dataset(spark, data_dir).records())


def intensity_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted intensity percentages by person and month.

    The result includes subtotals and a grand total.
    """
    return population.intensity_rollup(Dataset(spark, data_dir).records())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each person's first record."""
    return population.cohort_retention(Dataset(spark, data_dir).records())


def activity_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition probabilities between activity levels."""
    return population.level_transitions(Dataset(spark, data_dir).records())


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and within-person pairwise correlations of the seven measures."""
    return correlations.measure_correlations(Dataset(spark, data_dir).records())
