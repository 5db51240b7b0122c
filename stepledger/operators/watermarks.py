"""Compute high watermarks and select records for incremental loads."""

from __future__ import annotations

from datetime import date
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from stepledger.functions.dates import format_watermark
from stepledger.operators.deltas import project_measures
from stepledger.operators.records import drop_null_rows, filter_since, with_numeric_id
from stepledger.operators.skew import salted_left_join
from stepledger.schemas import START_DATE
from stepledger.storage.scratch import materialize


class LoadMode(StrEnum):
    """How an incremental load resumes from the watermark."""

    OVERLAP = "overlap"
    """Append dates after the watermark, using the watermark date for lag values."""

    KEEP_BOUNDARY = "keep-boundary"
    """Also append the watermark date again, to pick up its late-arriving records."""

    EXACT = "exact"
    """Append dates after the watermark, using the full history for lag values."""

    PER_PERSON = "per-person"
    """Like ``EXACT``, but with a separate watermark for each person."""

    @property
    def looks_back(self) -> bool:
        """Whether this mode needs records from before the watermark."""
        return self in (LoadMode.EXACT, LoadMode.PER_PERSON)


class Increment(NamedTuple):
    """New records to append, and the lookback records that supply their lag values."""

    fresh: DataFrame
    earlier: DataFrame | None


def get_high_watermark(
    warehouse: DataFrame, start_date: date = START_DATE
) -> DataFrame:
    """Return one row with the latest loaded date and the watermark as a date and a string."""
    watermark = coalesce("latest_date", lit(start_date))
    return warehouse.agg(F.max("date_for").alias("latest_date")).select(
        "latest_date",
        watermark.alias("watermark"),
        format_watermark(watermark).alias("watermark_text"),
    )


def latest_date(df: DataFrame) -> DataFrame:
    """Return the latest loaded date as one row, or no rows if the table has no dates."""
    return (
        drop_null_rows(df.select("date_for"), "date_for")
        .orderBy(desc("date_for"))
        .limit(1)
    )


def split_at_watermark(
    df: DataFrame, watermark: date | None, mode: LoadMode, start_date: date = START_DATE
) -> Increment:
    """Split dated records at a global watermark. If it is None, load all from ``start_date``."""
    if watermark is None:
        return Increment(filter_since(df, start_date), None)
    date_for = col("date_for")
    match mode:
        case LoadMode.KEEP_BOUNDARY:
            return Increment(filter_since(df, watermark), None)
        case LoadMode.OVERLAP:
            return Increment(
                df.where(date_for > watermark), df.where(date_for == watermark)
            )
        case LoadMode.EXACT:
            history = filter_since(df, start_date)
            return Increment(
                history.where(date_for > watermark),
                history.where(date_for <= watermark),
            )
    raise ValueError(f"{mode} loads have no single watermark")


def split_at_person_watermarks(
    df: DataFrame, warehouse: DataFrame, start_date: date = START_DATE
) -> Increment:
    """Split dated records at each id's high watermark in the warehouse."""
    watermarks = with_numeric_id(
        warehouse.groupBy("id").agg(F.max("date_for").alias("watermark"))
    )
    history = project_measures(filter_since(drop_null_rows(df, "id"), start_date))
    is_new = coalesce(col("date_for") > col("watermark"), lit(True))
    flagged = materialize(
        salted_left_join(history, watermarks, ["id"])
        .withColumn("is_fresh", is_new)
        .drop("watermark")
    )
    return Increment(flagged.where("is_fresh"), flagged.where(~col("is_fresh")))
