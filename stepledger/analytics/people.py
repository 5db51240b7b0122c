"""Per-person summaries. All take typed records and use the latest record per person-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    row_number,
    try_divide,
    try_multiply,
)

from stepledger.functions.numbers import percentage
from stepledger.operators.days import (
    person_window,
    get_latest_person_days,
    get_days_with_steps,
)
from stepledger.operators.shares import total_minutes


def tracking_coverage(records: DataFrame) -> DataFrame:
    """Summarize each person's coverage and gaps between their first and last recorded dates."""
    days_since_previous = datediff("date_for", lag("date_for").over(person_window()))
    gap = coalesce(days_since_previous - 1, lit(0)).cast("bigint")
    return (
        get_latest_person_days(records, "total_steps")
        .withColumn("gap", gap)
        .groupBy("id")
        .agg(
            F.min("date_for").alias("first_date"),
            F.max("date_for").alias("last_date"),
            count("*").alias("recorded_days"),
            count_if(col("gap") > 0).alias("gaps"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            count_if(col("total_steps") == 0).alias("idle_days"),
        )
    )


def scorecard(records: DataFrame) -> DataFrame:
    """Summarize each person's mean steps, step changes and mean percentage of active minutes."""
    active_percent = percentage(
        total_minutes() - col("sedentary_minutes"), total_minutes()
    )
    steps = col("total_steps").cast("bigint")
    change = col("change")
    return (
        get_latest_person_days(
            records.withColumn("active", active_percent), "total_steps", "active"
        )
        .withColumn("change", steps - lag(steps).over(person_window()))
        .groupBy("id")
        .agg(
            count("*").alias("recorded_days"),
            avg(steps).alias("mean_steps"),
            count_if(change > 0).alias("rises"),
            count_if(change < 0).alias("falls"),
            avg(F.abs(change)).alias("mean_abs_change"),
            avg("active").alias("mean_active_percentage"),
        )
    )


def detect_level_shifts(records: DataFrame, min_segment_days: int = 14) -> DataFrame:
    """Find the single change point in each person's mean steps that minimizes squared error.

    With ``k`` of ``n`` days and ``s`` of ``t`` steps before a split, the reduction in squared error
    is proportional to ``(n*s - k*t)**2 / (k * (n - k))``. Candidates are shortlisted in double
    precision and then ranked with exact arithmetic, so ties resolve to the earliest split.
    """
    preceding_window = person_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = person_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    k, s, n, t = (col(name) for name in "ksnt")
    splits = (
        get_days_with_steps(records)
        .withColumns(
            {
                "k": count("*").over(preceding_window),
                "s": F.sum("total_steps").over(preceding_window),
                "n": count("*").over(full_window),
                "t": F.sum("total_steps").over(full_window),
            }
        )
        .where((k >= min_segment_days) & (n - k >= min_segment_days))
        .withColumn("contrast", n.cast("decimal(8,0)") * s - k.cast("decimal(8,0)") * t)
    )
    contrast = col("contrast")
    size_product = k * (n - k)
    gain = F.pow(contrast, 2) / size_product
    candidates = splits.withColumn(
        "is_near", gain >= F.max(gain).over(full_window) * (1 - 1e-12)
    )
    squared_contrast = try_multiply(contrast, contrast)
    remainder = squared_contrast % size_product
    rank_window = Window.partitionBy("id").orderBy(
        try_divide(squared_contrast - remainder, size_product).desc_nulls_first(),
        (remainder.cast("double") / size_product).desc(),
        "date_for",
    )
    return (
        candidates.where("is_near")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .select(
            "id",
            col("date_for").alias("shift_date"),
            (s / k).alias("mean_before"),
            ((t - s) / (n - k)).alias("mean_after"),
        )
    )
