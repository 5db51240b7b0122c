"""Per-person averages of steps, distance and calories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, desc_nulls_last

from stepledger.functions.numbers import finite_or_null, mean_in_thousandths, round_mean
from stepledger.operators.ranking import with_global_row_number


def compute_person_averages(df: DataFrame) -> DataFrame:
    """Compute averages per id, ignoring missing values and rounding to three decimals."""
    return df.groupBy("id").agg(
        (mean_in_thousandths("total_steps") / 1000).alias("average_daily_steps"),
        round_mean(avg(finite_or_null("total_distance"))).alias(
            "average_total_distance"
        ),
        (mean_in_thousandths("calories") / 1000).alias("average_calories"),
    )


def sort_by_steps(averages_df: DataFrame) -> DataFrame:
    """Sort by average steps descending, then by id, with nulls last."""
    return averages_df.orderBy(*_leaderboard_order())


def build_leaderboard(df: DataFrame) -> DataFrame:
    """Rank people by average steps and return their averages ordered by ``position``."""
    return with_global_row_number(
        compute_person_averages(df), *_leaderboard_order()
    ).orderBy("position")


def _leaderboard_order() -> tuple[Column, Column]:
    return desc_nulls_last("average_daily_steps"), asc_nulls_last("id")
