"""Plausibility rules for records that have passed type validation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, least, lit, when

from stepledger.functions.columns import all_of, sum_of
from stepledger.functions.numbers import finite_or_null
from stepledger.operators.records import ValidationResult, with_parsed_date
from stepledger.schemas import MEASURES, MINUTES, MINUTES_PER_DAY, START_DATE


def split_by_plausibility(
    records: DataFrame, start_date: date = START_DATE
) -> ValidationResult:
    """Split distinct records into accepted and rejected, listing violations in ``rules``."""
    checks = _build_rule_checks(start_date)
    df = with_parsed_date(records)
    is_valid = all_of(~failed.eqNullSafe(True) for failed in checks.values())
    failures = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return ValidationResult(
        df.where(is_valid).distinct(),
        df.where(~is_valid).distinct().withColumn("rules", failures),
    )


def _build_rule_checks(start_date: date) -> dict[str, Column]:
    """Map each rule name to its violation predicate. A null measure is not a violation."""
    activity_date = col("date_for")
    distance = col("total_distance")
    total_minutes = sum_of(
        coalesce(col(name).cast("bigint"), lit(0)) for name in MINUTES
    )
    return {
        "no_id": col("id").isNull(),
        "bad_date": activity_date.isNull(),
        "before_start": activity_date < start_date,
        "future_date": activity_date > col("received_at").cast("date"),
        "not_finite": distance.isNotNull() & finite_or_null(distance).isNull(),
        "negative": least(*MEASURES) < 0,
        "over_full_day": total_minutes > MINUTES_PER_DAY,
        "steps_without_distance": (col("total_steps") > 0) & (distance == 0),
    }
