"""Compute the percentage of a day's minutes spent at each of the four intensity levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stepledger.functions.columns import sum_of
from stepledger.functions.numbers import percentage
from stepledger.schemas import MINUTES

PERCENTAGES = tuple(name.replace("_minutes", "_percentage") for name in MINUTES)


def total_minutes() -> Column:
    """Return the sum of the four minute columns, or null if any is null."""
    return sum_of(col(name).cast("bigint") for name in MINUTES)


def percentage_columns() -> list[Column]:
    """Return each minute column as a percentage of the ``total_minutes`` column."""
    return [
        percentage(col(minutes_col), col("total_minutes")).alias(percentage_col)
        for minutes_col, percentage_col in zip(MINUTES, PERCENTAGES, strict=True)
    ]


def compute_intensity_percentages(df: DataFrame) -> DataFrame:
    """Compute each dated record's total minutes and percentages, which are null without a total."""
    with_total = df.withColumn("total_minutes", total_minutes())
    return with_total.select("id", "date_for", "total_minutes", *percentage_columns())


def build_activity_profile(df: DataFrame) -> DataFrame:
    """Return each dated record's intensity percentages for publishing, filling nulls with 0."""
    return (
        compute_intensity_percentages(df)
        .drop("total_minutes")
        .fillna(0, subset=list(PERCENTAGES))
    )
