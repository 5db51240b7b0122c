"""Streaming job that compares incoming step counts with each person's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stepledger.operators.days import loaded_days
from stepledger.operators.records import (
    drop_null_rows,
    filter_valid_keys,
    with_numeric_id,
)
from stepledger.operators.skew import detect_skewed_keys, salted_left_join
from stepledger.storage.scratch import materialize
from stepledger.streaming.ingest import deduplicate_deliveries
from stepledger.streaming.jobs import StreamJob, StreamSink


def start_baseline_alerts(
    records: DataFrame,
    warehouse_df: DataFrame,
    sink: StreamSink,
    factor: int = 3,
    min_days: int = 14,
) -> StreamJob:
    """Append one alert per record with steps more than ``factor`` times above or below baseline.

    The baseline is a person's mean daily steps in ``warehouse_df``, computed at job startup.
    Records are flagged before deduplication, so the deduplication state holds only flagged records.
    """
    steps = col("total_steps")
    step_sum = col("total")
    day_count = col("days")
    baselines_df = materialize(
        with_numeric_id(
            loaded_days(warehouse_df)
            .groupBy("id")
            .agg(F.sum(steps).alias("total"), count(steps).alias("days"))
            .where((day_count >= min_days) & (step_sum > 0))
        )
    )
    # Use integer arithmetic so that exactly `factor` times the mean does not trigger an alert.
    direction = when(steps * day_count > factor * step_sum, "high").when(
        steps * day_count * factor < step_sum, "low"
    )

    active_df = filter_valid_keys(records.where(steps > 0)).select(
        "record_id", "id", "date_for", steps
    )
    # IDs that are skewed in the warehouse are expected to be skewed in the stream too.
    skewed_keys = detect_skewed_keys(with_numeric_id(warehouse_df), ["id"])
    classified_df = salted_left_join(
        active_df, baselines_df, ["id"], skewed_keys
    ).select(
        *active_df.columns,
        (step_sum / day_count).alias("baseline_steps"),
        direction.alias("direction"),
    )
    return sink.append(
        deduplicate_deliveries(drop_null_rows(classified_df, "direction")), "alerts"
    )
