"""Forecast each person's steps from their recent level and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    median,
    rint,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from stepledger.operators.days import get_days_with_steps

_HALF_LIFE_DAYS = 10

# Days beyond this factor above or below the person's median indicate a faulty or unworn tracker.
_OUTLIER_FACTOR = 5

# Shrink effects towards zero by adding this many days of zero-effect pseudo-observations.
_WEEKEND_PRIOR_DAYS = 2
_WEEKDAY_PRIOR_DAYS = 8


def forecast_steps(
    df: DataFrame, as_of: date, horizon: int = 7, min_history_days: int = 14
) -> DataFrame:
    """Forecast steps for the days after ``as_of`` for people active in the week ending on it.

    Log steps are modelled as an exponentially weighted level plus a weekend effect and a smaller
    day-of-week effect. ``baseline_steps`` is the person's unweighted historical mean, for
    comparison. Records dated after ``as_of`` are ignored.
    """
    person_window = Window.partitionBy("id")
    steps = col("total_steps")
    age = col("age")
    history_df = (
        get_days_with_steps(df)
        .where(col("date_for") <= as_of)
        .withColumn("age", datediff(lit(as_of), "date_for"))
        .withColumn("usual", median(steps).over(person_window))
    )
    is_inlier = try_divide(steps, "usual").between(1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR)
    log_steps = when(is_inlier, log(steps))
    weight = when(log_steps.isNotNull(), F.pow(0.5, age / _HALF_LIFE_DAYS))
    weekday_stats_df = history_df.groupBy(
        "id", weekday("date_for").alias("weekday")
    ).agg(
        count("*").alias("days"),
        F.sum(steps).alias("steps"),
        F.min(age).alias("age"),
        count(log_steps).alias("typical_days"),
        F.sum(log_steps).alias("log_sum"),
        F.sum(weight).alias("weight"),
        F.sum(weight * log_steps).alias("weighted_log_sum"),
    )
    level = try_divide(
        F.sum(col("weighted_log_sum") - col("weight") * col("effect")), F.sum("weight")
    )
    people_df = (
        _with_weekday_effect(weekday_stats_df)
        .groupBy("id")
        .agg(
            ((F.sum("days") >= min_history_days) & (F.min(age) < 7)).alias("is_active"),
            (F.sum("steps") / F.sum("days")).alias("baseline_steps"),
            level.alias("level"),
            map_from_entries(collect_list(struct("weekday", "effect"))).alias(
                "effects"
            ),
        )
        .where("is_active")
    )
    day = date_add(lit(as_of), col("ahead"))
    prediction = exp(col("level") + coalesce(col("effects")[weekday(day)], lit(0)))
    forecast = coalesce(prediction, greatest("baseline_steps", lit(0)))
    return people_df.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon)))
    ).select(
        "id",
        day.alias("date_for"),
        "baseline_steps",
        rint(forecast).alias("forecast_steps"),
    )


def _with_weekday_effect(weekday_stats_df: DataFrame) -> DataFrame:
    person_window = Window.partitionBy("id")
    day_type_window = Window.partitionBy("id", col("weekday") >= 5)
    days = col("typical_days")
    residual = col("excess")
    shared = col("shared_effect")
    mean = try_divide(
        F.sum("log_sum").over(person_window), F.sum(days).over(person_window)
    )
    smoothed_count = F.sum(days).over(day_type_window) + _WEEKEND_PRIOR_DAYS
    return (
        weekday_stats_df.withColumn(
            "excess", coalesce(col("log_sum") - days * mean, lit(0))
        )
        .withColumn(
            "shared_effect", F.sum(residual).over(day_type_window) / smoothed_count
        )
        .withColumn(
            "effect", shared + (residual - days * shared) / (days + _WEEKDAY_PRIOR_DAYS)
        )
    )
