"""Deduplicate source records and warehouse rows to one row per person and day.

Partial aggregation reduces skewed ids (shared accounts) before the shuffle. Afterwards each
person has at most one row per date, so it is safe to partition windows by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, unix_date

from stepledger.operators.records import (
    drop_null_rows,
    filter_valid_keys,
    with_finite_distance,
)
from stepledger.schemas import MEASURES, TOTALS

DAY_KEY = ("id", "date_for")
ARRIVAL_ORDER = ("received_at", "record_id")


def person_window() -> WindowSpec:
    """Return a window partitioned by id and ordered by date."""
    return Window.partitionBy("id").orderBy("date_for")


def calendar_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-id range window from ``start`` to ``end`` days after the current row's date."""
    return (
        Window.partitionBy("id").orderBy(unix_date("date_for")).rangeBetween(start, end)
    )


def latest_version(*columns: str) -> Column:
    """Aggregate to a struct of the latest record's arrival-order fields and ``columns``."""
    return F.max(struct(*dict.fromkeys((*ARRIVAL_ORDER, *columns))))


def get_latest_person_days(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record per id and valid date.

    Non-finite distances are replaced with null.
    """
    return deduplicate_person_days(filter_valid_keys(records), *columns)


def deduplicate_person_days(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like ``get_latest_person_days``, for records that already have ``date_for``."""
    person_days = (
        df.groupBy(*DAY_KEY)
        .agg(latest_version(*columns).alias("latest"))
        .select(*DAY_KEY, *(f"latest.{name}" for name in columns))
    )
    return (
        with_finite_distance(person_days)
        if "total_distance" in columns
        else person_days
    )


def get_days_with_steps(records: DataFrame) -> DataFrame:
    """Return the person-days whose latest record has a non-null step count."""
    return drop_null_rows(get_latest_person_days(records, "total_steps"), "total_steps")


def get_versioned_person_days(records: DataFrame) -> DataFrame:
    """Return each person-day's latest record unmodified, with a version count and conflict flag."""
    versions = (
        filter_valid_keys(records)
        .select(*ARRIVAL_ORDER, *DAY_KEY, *MEASURES)
        .distinct()
    )
    measures = struct(*MEASURES)
    return (
        versions.groupBy(*DAY_KEY)
        .agg(
            latest_version(*MEASURES).alias("latest"),
            count("*").alias("versions"),
            (F.min(measures) != F.max(measures)).alias("conflicting"),
        )
        .select(*DAY_KEY, "latest.*", "versions", "conflicting")
        .drop("received_at")
    )


def loaded_days(warehouse: DataFrame) -> DataFrame:
    """Return one warehouse row per id and date, with the maximum finite value of each total."""
    cleaned = with_finite_distance(drop_null_rows(warehouse, *DAY_KEY))
    return cleaned.groupBy(*DAY_KEY).agg(*(F.max(name).alias(name) for name in TOTALS))
