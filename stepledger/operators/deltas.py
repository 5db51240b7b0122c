"""Compute per-person deltas in steps, distance and calories between consecutive rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, try_subtract

from stepledger.functions.numbers import finite_or_null
from stepledger.operators.days import person_window
from stepledger.operators.records import with_finite_distance
from stepledger.operators.skew import repeat_rows
from stepledger.operators.slices import SlicedSeries
from stepledger.schemas import TOTALS


def daily_deltas(df: DataFrame, lookback: DataFrame | None = None) -> DataFrame:
    """Compute lag deltas, then fill null totals, to produce the eight warehouse columns."""
    return fill_null_measures(compute_lag_deltas(df, lookback))


def compute_lag_deltas(df: DataFrame, lookback: DataFrame | None = None) -> DataFrame:
    """Return one row per dated record, with each total's delta from the id's previous row.

    Rows within an id are ordered by date, then by the totals, nulls first; rows with a null id
    form one series. A delta is 0 for the first row of a series, when either value is null, or on
    overflow. ``lookback`` holds records that precede each id's rows in ``df``. They only supply
    lag values and are excluded from the output.
    """
    series = SlicedSeries(project_measures(df), ["id"])
    lagged = series.with_previous(
        None if lookback is None else _get_last_row_per_id(lookback)
    )
    deltas = compute_deltas_from(lagged, col("previous"))
    duplicates = series.surplus_copies()
    if duplicates is None:
        return deltas
    return deltas.unionByName(
        compute_deltas_from(repeat_rows(duplicates, "copies"), struct(*TOTALS))
    )


def compute_person_day_deltas(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute lag deltas for input with one row per id and date, which bounds the window size."""
    previous = lag(struct(*TOTALS)).over(person_window())
    return compute_deltas_from(
        df.withColumn("previous", previous), col("previous"), *extra_cols
    )


def project_measures(df: DataFrame) -> DataFrame:
    """Select the id, date and three totals, replacing non-finite distances with null."""
    return with_finite_distance(df.select("id", "date_for", *TOTALS))


def fill_null_measures(df: DataFrame) -> DataFrame:
    """Fill null totals with 0, leaving null ids and dates unchanged."""
    return df.fillna(0, subset=list(TOTALS))


def compute_deltas_from(df: DataFrame, previous: Column, *extra_cols: str) -> DataFrame:
    """Select the key, the totals, their deltas from the ``previous`` struct, and ``extra_cols``."""

    def compute_delta(name: str) -> Column:
        difference = try_subtract(col(name), previous[name])
        if name == "total_distance":
            difference = finite_or_null(difference)
        return coalesce(difference, lit(0)).alias(f"{name}_diff")

    return df.select(
        "id", "date_for", *TOTALS, *map(compute_delta, TOTALS), *extra_cols
    )


def _get_last_row_per_id(df: DataFrame) -> DataFrame:
    last_row = F.max(struct("date_for", *TOTALS)).alias("last")
    return project_measures(df).groupBy("id").agg(last_row).select("id", "last.*")
