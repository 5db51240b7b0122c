"""Dashboard views of the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    regr_slope,
    row_number,
    try_divide,
    unix_date,
    weekday,
    when,
)

from stepledger.operators.days import DAY_KEY, loaded_days
from stepledger.operators.ranking import with_cumulative_counts
from stepledger.operators.records import drop_null_rows
from stepledger.schemas import STEP_GOAL, WAREHOUSE_COLUMNS
from stepledger.storage.scratch import materialize


def daily_listing(
    warehouse: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return rows in an inclusive, optionally open-ended date range, sorted by person and date."""
    activity_date = col("date_for")
    in_range = warehouse.where(
        activity_date.between(start_date, end_date)
        if end_date
        else activity_date >= start_date
    )
    return in_range.select(*WAREHOUSE_COLUMNS).orderBy(*DAY_KEY, "total_steps")


def person_trend(warehouse: DataFrame, person_id: str) -> DataFrame:
    """Return one person's calories and distance with their deltas, sorted by date."""
    return (
        drop_null_rows(warehouse.where(col("id") == person_id), "date_for")
        .select(
            *DAY_KEY,
            "calories",
            "calories_diff",
            "total_distance",
            "total_distance_diff",
        )
        .orderBy("date_for", "calories")
    )


def population_summary(warehouse: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Summarize each date: people with records, people meeting the goal, means and median steps.

    The exact median is computed from a histogram of the day's step counts.
    """
    steps = col("total_steps")
    people = col("people")
    histogram = materialize(
        loaded_days(warehouse)
        .groupBy("date_for", steps)
        .agg(
            count("*").alias("people"),
            F.sum("total_distance").alias("distance"),
            count("total_distance").alias("with_distance"),
            F.sum("calories").alias("calories"),
            count("calories").alias("with_calories"),
        )
    )
    people_with_steps = F.sum(when(steps.isNotNull(), people))
    summary = histogram.groupBy("date_for").agg(
        F.sum(people).alias("people"),
        F.sum(when(steps >= goal, people).otherwise(0)).alias("goal_people"),
        try_divide(F.sum(steps * people), people_with_steps).alias("mean_steps"),
        try_divide(F.sum("distance"), F.sum("with_distance")).alias("mean_distance"),
        try_divide(F.sum("calories"), F.sum("with_calories")).alias("mean_calories"),
    )
    step_histogram = drop_null_rows(
        histogram.select("date_for", steps, people), "total_steps"
    )
    twice_cumulative = 2 * (col("below") + people)
    total = col("total")
    lower_median, upper_median = (
        F.min(when(condition, steps)).cast("double")
        for condition in (twice_cumulative >= total, twice_cumulative > total)
    )
    medians = (
        with_cumulative_counts(step_histogram, ["date_for"], "total_steps", "people")
        .groupBy("date_for")
        .agg(((lower_median + upper_median) / 2).alias("median_steps"))
    )
    return summary.join(medians, "date_for", "left").select(
        "date_for",
        "people",
        "goal_people",
        "mean_steps",
        "median_steps",
        "mean_distance",
        "mean_calories",
    )


def top_movers(warehouse: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the people with the largest stored step increases and decreases on each date.

    Spark pushes the rank filter down as a per-task top-N, so no task receives all rows for a date.
    """
    delta = col("total_steps_diff")
    abs_delta = F.abs(delta.cast("bigint"))
    rank_window = Window.partitionBy("date_for", "direction").orderBy(
        abs_delta.desc(), "id"
    )
    return (
        drop_null_rows(warehouse, *DAY_KEY)
        .where(delta != 0)
        .groupBy(*DAY_KEY, when(delta > 0, "up").otherwise("down").alias("direction"))
        .agg(max_by(delta, abs_delta).alias("total_steps_diff"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select("date_for", "direction", "position", "id", delta)
    )


def trend_slopes(warehouse: DataFrame) -> DataFrame:
    """Compute each person's least-squares slopes of calories and distance per calendar day."""

    def slope(measure: str) -> Column:
        return regr_slope(measure, unix_date("date_for"))

    return (
        loaded_days(warehouse)
        .groupBy("id")
        .agg(
            count("*").alias("recorded_days"),
            slope("calories").alias("calories_per_day"),
            slope("total_distance").alias("distance_per_day"),
        )
    )


def weekday_pattern(warehouse: DataFrame) -> DataFrame:
    """Compute mean steps per person and weekday (Monday = 1) and the ratio to the person's mean."""
    id_window = Window.partitionBy("id")
    weekday_mean = col("steps") / col("recorded_days")
    overall_mean = F.sum("steps").over(id_window) / F.sum("recorded_days").over(
        id_window
    )
    return (
        drop_null_rows(loaded_days(warehouse), "total_steps")
        .groupBy("id", (weekday("date_for") + 1).alias("weekday_number"))
        .agg(count("*").alias("recorded_days"), F.sum("total_steps").alias("steps"))
        .withColumns(
            {
                "mean_steps": weekday_mean,
                "weekday_index": try_divide(weekday_mean, overall_mean),
            }
        )
        .drop("steps")
    )
