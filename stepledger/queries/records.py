"""Delta, percentage, average and audit queries over a dataset's typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepledger.analytics import audits, profiles
from stepledger.operators import averages, deltas, revisions, shares
from stepledger.operators.records import filter_valid_dates
from stepledger.plans import cleaning
from stepledger.sources.dataset import Dataset


def daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step, distance and calorie deltas from each person's previous record."""
    return deltas.daily_deltas(filter_valid_dates(Dataset(spark, data_dir).records()))


def intensity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's total minutes and the percentage at each intensity level."""
    return shares.compute_intensity_percentages(
        filter_valid_dates(Dataset(spark, data_dir).records())
    )


def person_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean steps, distance and calories per person, ranked by steps."""
    return averages.build_leaderboard(
        filter_valid_dates(Dataset(spark, data_dir).records())
    )


def plausibility_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into clean and quarantine outputs and return one row per rule violation."""
    dataset = Dataset(spark, data_dir)
    clean_dir = dataset.folder("clean")
    quarantine_dir = dataset.folder("quarantine")
    return cleaning.validate_plausibility(dataset.records(), clean_dir, quarantine_dir)


def monthly_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's missing values, range and spread by arrival month."""
    return profiles.monthly_measure_profile(Dataset(spark, data_dir).records())


def latest_person_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per person and day, and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    return cleaning.publish_person_days(
        dataset.records(), dataset.folder("person-days")
    )


def record_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each person-day with its validity interval (SCD Type 2)."""
    return revisions.build_revision_history(Dataset(spark, data_dir).records())


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source days up to the watermark that are missing or different in the warehouse."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_late_records(dataset.records(), dataset.stored_days())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay statistics per activity date."""
    return audits.arrival_lateness(Dataset(spark, data_dir).records())
