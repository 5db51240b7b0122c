"""Population-level analyses that compare people. All take typed records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    try_divide,
    when,
)

from stepledger.functions.dates import month_start, week_start
from stepledger.functions.numbers import mean_in_thousandths
from stepledger.operators.days import (
    DAY_KEY,
    person_window,
    get_latest_person_days,
    get_days_with_steps,
)
from stepledger.operators.ranking import with_rank_counts
from stepledger.operators.records import drop_null_rows, filter_valid_keys, filter_since
from stepledger.operators.shares import percentage_columns, total_minutes
from stepledger.schemas import MINUTES, START_DATE, STEP_GOAL


def monthly_rank_changes(records: DataFrame) -> DataFrame:
    """Rank people by mean steps in each month and compute the month-over-month rank change."""
    monthly_means = (
        get_days_with_steps(records)
        .groupBy(month_start("date_for").alias("month_start"), "id")
        .agg(mean_in_thousandths("total_steps").alias("thousandths"))
    )
    ranked = with_rank_counts(
        monthly_means, ["month_start"], "thousandths", value_bits=42
    ).select(
        "month_start",
        "id",
        (col("thousandths") / 1000).alias("average_daily_steps"),
        (col("total") - col("below") - col("tied") + 1).alias("place"),
    )
    month_window = Window.partitionBy("id").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    with_previous = ranked.withColumn(
        "previous_place", when(is_consecutive, lag("place").over(month_window))
    )
    return with_previous.withColumn(
        "places_gained", col("previous_place") - col("place")
    )


def peer_percentiles(records: DataFrame) -> DataFrame:
    """Compute the exact percentage of peers with fewer steps on the same date, per person-day."""
    peer_count = col("total") - 1
    return with_rank_counts(
        get_days_with_steps(records), ["date_for"], "total_steps"
    ).select(
        *DAY_KEY,
        "total_steps",
        peer_count.alias("peers"),
        try_divide(100 * col("below"), peer_count).alias("percent_below"),
    )


def intensity_rollup(records: DataFrame) -> DataFrame:
    """Compute time-weighted intensity shares at person-month, person, month and overall grain."""
    sums = [F.sum(name).alias(name) for name in MINUTES]
    grain = get(
        lit(["person_month", "person", "month", "all"]), grouping_id().cast("int")
    )
    return (
        drop_null_rows(get_latest_person_days(records, *MINUTES), *MINUTES)
        .groupBy("id", month_start("date_for").alias("month_start"))
        .agg(count("*").alias("recorded_days"), *sums)
        .cube("id", "month_start")
        .agg(grain.alias("grain"), F.sum("recorded_days").alias("recorded_days"), *sums)
        .withColumn("total_minutes", total_minutes())
        .select(
            "grain",
            "id",
            "month_start",
            "recorded_days",
            "total_minutes",
            *percentage_columns(),
        )
    )


def cohort_retention(records: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Compute weekly retention for cohorts defined by each person's first recorded week."""
    cohort_week = array_min("weeks").alias("cohort_week")
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    active_count = col("active_people")
    cohort_size = col("cohort_size")
    return (
        filter_since(filter_valid_keys(records), start_date)
        .groupBy("id")
        .agg(collect_set(week_start("date_for")).alias("weeks"))
        .select(cohort_week, "weeks")
        .withColumn("week", explode("weeks"))
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_people"))
        .withColumn(
            "cohort_size", F.max(active_count).over(Window.partitionBy("cohort_week"))
        )
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size,
            active_count,
            (active_count / cohort_size).alias("retention"),
        )
    )


def level_transitions(records: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Compute transition counts and probabilities between activity levels on consecutive days."""
    steps = col("total_steps")
    level = (
        when(steps.isNull(), "unknown")
        .when(steps >= goal, "high")
        .when(steps >= goal // 2, "medium")
        .otherwise("low")
    )
    is_next_day = datediff("date_for", lag("date_for").over(person_window())) == 1
    level_pairs = (
        get_latest_person_days(records, "total_steps")
        .withColumn("to_level", level)
        .withColumn(
            "from_level", when(is_next_day, lag("to_level").over(person_window()))
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_level"))
    return (
        drop_null_rows(level_pairs, "from_level")
        .groupBy("from_level", "to_level")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / outgoing_total)
    )
