"""Build the SCD Type 2 revision history of each person-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lead, lit, row_number

from stepledger.functions.columns import all_of
from stepledger.operators.days import ARRIVAL_ORDER, DAY_KEY
from stepledger.operators.records import (
    drop_null_rows,
    filter_valid_keys,
    with_finite_distance,
)
from stepledger.operators.slices import SlicedSeries
from stepledger.schemas import TOTALS


def build_revision_history(records: DataFrame) -> DataFrame:
    """Return one row per version of a person-day, with its validity interval.

    A record starts a new version if it is the first for its person-day or its totals differ from
    the previous record's in arrival order. A duplicate delivery sorts directly after its original,
    so it never starts a version.
    """
    df = with_finite_distance(filter_valid_keys(records)).select(
        *DAY_KEY, *ARRIVAL_ORDER, *TOTALS
    )
    series = SlicedSeries(df, DAY_KEY)
    previous = col("previous")
    is_unchanged = all_of(previous[name].eqNullSafe(col(name)) for name in TOTALS)
    versions = (
        series.with_previous()
        .where(previous.isNull() | ~is_unchanged)
        .withColumns(
            {
                "version": row_number().over(series.window).cast("bigint"),
                "valid_from": col("received_at"),
                "valid_to": lead("received_at").over(series.window),
            }
        )
    )
    if series.is_cut:
        versions = _merge_version_slices(versions)
    return versions.select(*DAY_KEY, "version", *TOTALS, "valid_from", "valid_to")


def _merge_version_slices(versions: DataFrame) -> DataFrame:
    """Offset version numbers and fill ``valid_to`` across the slices of a person-day.

    The number of slices is bounded, so the per-slice statistics are safe to broadcast.
    """
    day_window = Window.partitionBy(*DAY_KEY).orderBy("slice")
    slice_stats = (
        drop_null_rows(versions, "slice")
        .groupBy(*DAY_KEY, "slice")
        .agg(count("*").alias("opened"), F.min("valid_from").alias("first_opened"))
        .select(
            *DAY_KEY,
            "slice",
            (F.sum("opened").over(day_window) - col("opened")).alias("opened_before"),
            lead("first_opened").over(day_window).alias("next_opened"),
        )
    )
    return versions.join(
        broadcast(slice_stats), [*DAY_KEY, "slice"], "left"
    ).withColumns(
        {
            "version": col("version") + coalesce("opened_before", lit(0)),
            "valid_to": coalesce("valid_to", "next_opened"),
        }
    )
