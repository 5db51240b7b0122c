"""Per-person time series analyses. All take typed records and use each day's latest record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from stepledger.functions.dates import week_start
from stepledger.operators.days import (
    DAY_KEY,
    person_window,
    calendar_range_window,
    get_latest_person_days,
    get_days_with_steps,
)
from stepledger.operators.smoothing import with_exponential_smoothing
from stepledger.schemas import STEP_GOAL, TOTALS

_SHORT_NAMES = dict(zip(("steps", "distance", "calories"), TOTALS, strict=True))


def weekly_deltas(records: DataFrame) -> DataFrame:
    """Compute each person's weekly totals and the deltas between consecutive calendar weeks."""
    weekly_totals = (
        get_latest_person_days(records, *TOTALS)
        .repartition("id")
        .groupBy("id", week_start("date_for").alias("week_start"))
        .agg(
            count("*").alias("recorded_days"),
            *(
                F.sum(column).alias(f"{name}_sum")
                for name, column in _SHORT_NAMES.items()
            ),
        )
    )
    week_window = Window.partitionBy("id").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(week_window)) == 7

    def compute_delta(column: str) -> Column:
        return when(is_consecutive, col(column) - lag(column).over(week_window))

    return weekly_totals.withColumns(
        {f"{name}_diff": compute_delta(f"{name}_sum") for name in _SHORT_NAMES}
    )


def interpolate_gaps(records: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Linearly interpolate short gaps in each person's steps and compute the daily delta."""
    span, day_offset = col("span"), col("back")
    steps = col("total_steps").cast("double")
    previous_steps = col("steps_before")
    can_interpolate = span <= max_gap_days + 1
    observed = get_days_with_steps(records).withColumns(
        {
            "span": datediff("date_for", lag("date_for").over(person_window())),
            "steps_before": lag("total_steps").over(person_window()),
        }
    )
    day_offsets = sequence(lit(0), when(can_interpolate, span - 1).otherwise(0))
    return observed.withColumn("back", explode(day_offsets)).select(
        "id",
        date_sub("date_for", day_offset).alias("date_for"),
        when(day_offset == 0, steps)
        .otherwise(
            previous_steps + (steps - previous_steps) * (span - day_offset) / span
        )
        .alias("steps"),
        (day_offset > 0).alias("interpolated"),
        when(can_interpolate, (steps - previous_steps) / span).alias("steps_diff"),
    )


def rolling_averages(
    records: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute trailing calendar-day means per person-day. Missing days do not count as zeros."""
    windows = {days: calendar_range_window(1 - days, 0) for days in window_days}
    return get_latest_person_days(records, *TOTALS).select(
        *DAY_KEY,
        *(
            count("*").over(window).alias(f"days_{days}")
            for days, window in windows.items()
        ),
        *(
            avg(column).over(window).alias(f"{name}_{days}")
            for name, column in _SHORT_NAMES.items()
            for days, window in windows.items()
        ),
    )


def running_totals(records: DataFrame) -> DataFrame:
    """Compute each person's cumulative steps, distance and max daily steps, flagging new bests."""
    cumulative_window = person_window().rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = person_window().rowsBetween(Window.unboundedPreceding, -1)
    steps = col("total_steps")
    return get_latest_person_days(records, "total_steps", "total_distance").select(
        *DAY_KEY,
        coalesce(F.sum(steps).over(cumulative_window), lit(0)).alias("steps_to_date"),
        coalesce(F.sum("total_distance").over(cumulative_window), lit(0)).alias(
            "distance_to_date"
        ),
        F.max(steps).over(cumulative_window).alias("best_steps"),
        coalesce(steps > F.max(steps).over(preceding_window), lit(False)).alias(
            "new_best"
        ),
    )


def goal_streaks(records: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Find each person's streaks of consecutive goal days and flag the longest (earliest on ties)."""
    goal_days = get_days_with_steps(records).where(col("total_steps") >= goal)
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("date_for") - row_number().over(person_window())
    rank_window = Window.partitionBy("id").orderBy(desc("streak_days"), "start_date")
    return (
        goal_days.withColumn("streak", streak_id)
        .groupBy("id", "streak")
        .agg(
            F.min("date_for").alias("start_date"),
            F.max("date_for").alias("end_date"),
            count("*").alias("streak_days"),
            F.sum("total_steps").alias("steps_sum"),
        )
        .withColumn("is_longest", row_number().over(rank_window) == 1)
        .drop("streak")
    )


def step_anomalies(
    records: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return days whose step count is a z-score outlier relative to the person's preceding days."""
    baseline_window = calendar_range_window(-lookback_days, -1)
    steps = col("total_steps")
    return (
        get_days_with_steps(records)
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window),
                "baseline_mean": avg(steps).over(baseline_window),
                "spread": stddev_samp(steps).over(baseline_window),
            }
        )
        .withColumn("z_score", try_divide(steps - col("baseline_mean"), "spread"))
        .where(
            (col("baseline_days") >= min_baseline_days)
            & (F.abs("z_score") > z_threshold)
        )
        .drop("spread")
    )


def smoothed_load(
    records: DataFrame, fast_days: int = 7, slow_days: int = 28
) -> DataFrame:
    """Compute fast and slow exponential moving averages of steps and their ratio per person-day."""
    smoothing_factors = {
        "fast_level": 2 / (fast_days + 1),
        "slow_level": 2 / (slow_days + 1),
    }
    fast_ema = col("fast_level")
    slow_ema = col("slow_level")
    return with_exponential_smoothing(
        get_days_with_steps(records), "total_steps", smoothing_factors
    ).select(
        *DAY_KEY,
        fast_ema,
        slow_ema,
        when(slow_ema > 0, fast_ema / slow_ema).alias("load_ratio"),
    )
