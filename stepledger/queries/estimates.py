"""Approximate aggregations and sampling of a dataset's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepledger.analytics import estimates
from stepledger.sources.dataset import Dataset


def approx_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week counts of active people for each day."""
    return estimates.active_people(Dataset(spark, data_dir).records())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of steps, distance and calories."""
    return estimates.measure_quantiles(Dataset(spark, data_dir).records())


def approx_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared accounts: IDs with at least 1% of all records."""
    return estimates.shared_accounts(Dataset(spark, data_dir).records())


def sample_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of people with their complete time series."""
    return estimates.sample_people(Dataset(spark, data_dir).records())
