"""Two-way fixed-effects model of daily steps by person and date."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    unix_date,
)

from stepledger.functions.columns import constant_array
from stepledger.functions.dates import format_load_date
from stepledger.operators.days import get_days_with_steps
from stepledger.storage.scratch import materialize


def fit_adjusted_ratings(records_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fit steps as a person rating plus a date effect, by least squares.

    Given the date effects, a rating is the mean of the person's date-adjusted steps. This reduces
    the system to one unknown per date. It is solved by the conjugate gradient method, scanning
    the people once per iteration, until no date's mean residual exceeds ``tolerance``.
    """
    people_df = materialize(
        get_days_with_steps(records_df)
        .groupBy("id")
        .agg(
            avg("total_steps").alias("mean"),
            collect_list(
                struct(unix_date("date_for").alias("day"), "total_steps")
            ).alias("series"),
        )
    )
    date_stats = (
        people_df.select("mean", inline("series"))
        .groupBy("day")
        .agg(count("*"), F.sum(col("total_steps") - col("mean")))
        .toArrow()
        .sort_by("day")
    )
    days, counts, demeaned_sums = (column.to_numpy() for column in date_stats.columns)
    day_lookup = constant_array(days.tolist(), "int")
    day_indices = transform(
        "series.day", lambda day: array_position(day_lookup, day).cast("int") - 1
    )
    people_df = materialize(people_df.select("id", "mean", day_indices.alias("days")))

    def matvec(effects: np.ndarray) -> np.ndarray:
        return counts * effects - _compute_absorbed_effects(people_df, effects)

    effects = _solve_conjugate_gradient(matvec, demeaned_sums, counts, tolerance)
    effects -= effects @ counts / max(counts.sum(), 1)

    ratings_df = people_df.select(
        lit("person").alias("kind"),
        col("id").cast("string").alias("label"),
        size("days").cast("bigint").alias("observations"),
        (col("mean") - _mean_effect(effects)).alias("effect"),
    )
    date_table = pa.table({"day": days, "observations": counts, "effect": effects})
    label = format_load_date(date_from_unix_date("day"))
    return ratings_df.union(
        records_df.sparkSession.createDataFrame(date_table).select(
            lit("date"), label, "observations", "effect"
        )
    ).withColumn("effect", F.round("effect", 4))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    counts: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = np.zeros(len(rhs))
    previous_sq_norm = np.inf
    for _ in range(10 * len(rhs) + 1):
        mean_residual = residual / counts
        if np.abs(mean_residual).max(initial=0) <= tolerance:
            return solution
        sq_norm = residual @ mean_residual
        direction = mean_residual + direction * sq_norm / previous_sq_norm
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_sq_norm = sq_norm
    raise ArithmeticError("the date effects did not settle")


def _compute_absorbed_effects(people_df: DataFrame, effects: np.ndarray) -> np.ndarray:
    """For each date, sum the date effects absorbed by the ratings of the people observed on it."""
    totals_df = (
        people_df.select("days", _mean_effect(effects).alias("mean_effect"))
        .select(explode("days").alias("day"), "mean_effect")
        .groupBy("day")
        .sum("mean_effect")
    )
    return totals_df.toArrow().sort_by("day").column(1).to_numpy()


def _mean_effect(effects: np.ndarray) -> Column:
    """Return the mean date effect over a person's ``days``, which are indices into ``effects``."""
    lookup = constant_array(effects.tolist(), "double")
    return aggregate("days", lit(0.0), lambda acc, day: acc + lookup[day]) / size(
        "days"
    )
