"""Data quality audits of incoming records, archives and the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    length,
    lit,
    median,
    sequence,
    sha2,
    when,
)

from stepledger.functions.columns import all_of
from stepledger.functions.dates import parse_run_stamp
from stepledger.operators.days import DAY_KEY, deduplicate_person_days
from stepledger.operators.deltas import fill_null_measures, project_measures
from stepledger.operators.records import (
    filter_valid_dates,
    drop_null_rows,
    filter_valid_keys,
)
from stepledger.schemas import START_DATE, TOTALS, WAREHOUSE_COLUMNS
from stepledger.sources.archives import validate_archives


def audit_late_records(
    records: DataFrame, warehouse: DataFrame, start_date: date = START_DATE
) -> DataFrame:
    """Check whether the warehouse has the latest version of each person-day up to the watermark.

    The status is ``before_start``, ``missing``, ``same`` or ``changed``.
    """
    watermark = warehouse.agg(F.max("date_for")).scalar()
    expected_records = filter_valid_keys(records).where(col("date_for") <= watermark)
    source = fill_null_measures(
        deduplicate_person_days(expected_records, "received_at", *TOTALS)
    ).select(
        col("id").cast("string"),
        "date_for",
        *TOTALS,
        _arrival_delay_days().alias("days_late"),
    )
    target = fill_null_measures(project_measures(drop_null_rows(warehouse, *DAY_KEY)))
    # Aggregate twice instead of joining, so partial aggregation reduces skewed keys in each task.
    days_late = col("days_late")
    stored_rows = col("stored_rows")
    person_days = (
        source.unionByName(target, allowMissingColumns=True)
        .groupBy(*DAY_KEY, *TOTALS)
        .agg(
            F.max(days_late).alias("days_late"),
            count_if(days_late.isNull()).alias("stored_rows"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.max(days_late).alias("days_late"),
            F.sum(stored_rows).alias("stored_rows"),
            bool_or(days_late.isNotNull() & (stored_rows > 0)).alias("is_same"),
        )
    )
    status = (
        when(col("date_for") < start_date, "before_start")
        .when(stored_rows == 0, "missing")
        .when(col("is_same"), "same")
        .otherwise("changed")
    )
    return drop_null_rows(person_days, "days_late").select(
        col("id").try_cast("bigint"),
        "date_for",
        status.alias("status"),
        stored_rows,
        days_late,
    )


def reconcile_archives(files: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count each run's files, archived rows, rows missing from the warehouse and reloaded rows.

    ``files`` must have the columns ``file_path``, ``run_stamp`` and ``file_text``.
    """
    archived, rejected = validate_archives(files)
    copies = col("copies")
    source = archived.groupBy("run_stamp", *WAREHOUSE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    target = (
        warehouse.select(*WAREHOUSE_COLUMNS).distinct().withColumn("is_held", lit(True))
    )
    join_condition = all_of(
        source[name].eqNullSafe(target[name]) for name in WAREHOUSE_COLUMNS
    )
    first_run = F.min("run_stamp").over(Window.partitionBy(*DAY_KEY))
    person_days = (
        source.join(target, join_condition, "left")
        .groupBy("run_stamp", *(source[name] for name in DAY_KEY))
        .agg(
            F.sum(copies).alias("archived_rows"),
            F.sum(when(col("is_held").isNull(), copies)).alias("missing_rows"),
        )
        .withColumn(
            "reloaded_rows", when(col("run_stamp") > first_run, col("archived_rows"))
        )
    )
    run_files = (
        files.select("run_stamp", "file_path").distinct().withColumn("files", lit(1))
    )
    metrics = person_days.unionByName(run_files, allowMissingColumns=True).unionByName(
        rejected.withColumn("rejected_files", lit(1)), allowMissingColumns=True
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    return metrics.groupBy("run_stamp").agg(
        parse_run_stamp(col("run_stamp")).alias("run_at"),
        *map(sum_or_zero, ("files", "rejected_files", "archived_rows")),
        F.min("date_for").alias("first_date"),
        F.max("date_for").alias("last_date"),
        *map(sum_or_zero, ("missing_rows", "reloaded_rows")),
    )


def arrival_lateness(records: DataFrame) -> DataFrame:
    """Summarize arrival delay in days per activity date, with exact percentiles."""
    delay, count = col("delay"), col("count")
    date_window = Window.partitionBy("date_for")
    histogram = (
        filter_valid_dates(records)
        .select("record_id", "date_for", _arrival_delay_days().alias("delay"))
        .distinct()
        .groupBy("date_for", delay)
        .count()
        .withColumns(
            {
                "up_to": F.sum(count).over(date_window.orderBy(delay)),
                "total": F.sum(count).over(date_window),
            }
        )
    )

    def count_arrived_within(days: int) -> Column:
        return F.sum(when(delay <= days, count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to") >= percent * col("total"), delay))

    return histogram.groupBy("date_for").agg(
        F.sum(count).alias("records"),
        count_arrived_within(1).alias("by_next_day"),
        count_arrived_within(7).alias("by_next_week"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max(delay).alias("max_delay"),
    )


def detect_load_gaps(
    warehouse: DataFrame, lookback_days: int = 14, tolerance_percent: int = 10
) -> DataFrame:
    """Flag loaded dates that look incomplete (``is_short``) or duplicated (``is_repeated``).

    An interrupted load leaves a date with fewer people than the preceding days, and an
    overlapping or retried load writes duplicate rows for most of that date's people.
    """
    people = col("people")
    baseline = col("usual_people")
    daily_counts = (
        drop_null_rows(warehouse, *DAY_KEY)
        .groupBy(*DAY_KEY)
        .count()
        .groupBy("date_for")
        .agg(
            F.count("*").alias("people"),
            count_if(col("count") > 1).alias("repeated_people"),
        )
    )
    day_offset = col("age")
    with_baseline = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("date_for", day_offset).alias("date_for"))
        .agg(
            *(
                F.max(when(day_offset == 0, col(name))).alias(name)
                for name in daily_counts.columns[1:]
            ),
            median(when(day_offset > 0, people)).alias("usual_people"),
        )
    )
    return (
        drop_null_rows(with_baseline, "people")
        .withColumn(
            "is_short",
            (100 * people < (100 - tolerance_percent) * baseline).eqNullSafe(True),
        )
        .withColumn("is_repeated", 2 * col("repeated_people") > people)
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find identical files at different paths. A load ingests their records once per copy.

    ``files`` must have the columns ``file_path`` and ``file_bytes``. Digests are shuffled instead
    of file contents.
    """
    size = length("file_bytes").cast("bigint")
    return (
        files.where(size > 0)
        .groupBy(sha2("file_bytes", 256).alias("sha256"), size.alias("size_bytes"))
        .agg(
            F.count("*").alias("copies"),
            F.min("file_path").alias("first_path"),
            F.max("file_path").alias("last_path"),
        )
        .where(col("copies") > 1)
    )


def _arrival_delay_days() -> Column:
    return datediff(col("received_at").cast("date"), "date_for")
