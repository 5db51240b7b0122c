"""Non-wear detection: distinguish low-activity days from partly worn and unworn days."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    exp,
    last,
    lit,
    log,
    median,
    rint,
    when,
)

from stepledger.functions.columns import sum_of
from stepledger.operators.days import DAY_KEY, person_window, get_latest_person_days
from stepledger.operators.shares import total_minutes
from stepledger.schemas import STEP_COUNTER_LIMIT
from stepledger.storage.scratch import materialize

WORN = "worn"
PARTLY_WORN = "partly_worn"
UNWORN = "unworn"
UNKNOWN = "unknown"

# Features are each measure's shortfall from the person's median, in tenths of a log unit.
_MEASURES = ("steps", "tracked_minutes", "calories")
_SHORTFALLS = tuple(f"{name}_shortfall" for name in _MEASURES)
_MIN_SHORTFALL = -40


class _MixtureComponent(NamedTuple):
    """A mixture component, with bounds that keep its mean shortfalls consistent with its label."""

    wear: str
    lowest: tuple[int, int, int]
    highest: tuple[int, int, int]


_COMPONENTS = (
    _MixtureComponent(WORN, (-4, -1, -1), (0, 0, 0)),
    _MixtureComponent(PARTLY_WORN, (-20, -20, -20), (-4, -4, 0)),
    _MixtureComponent(PARTLY_WORN, (-30, -1, -5), (-20, 0, 0)),
    _MixtureComponent(UNWORN, (_MIN_SHORTFALL, -5, -10), (-35, 0, 0)),
)
_MIN_SPREAD = 1.0
_ITERATIONS = 50


class _MixtureModel(NamedTuple):
    shares: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


def classify_wear(records_df: DataFrame) -> DataFrame:
    """Return each person-day's wear status and the probability that the tracker was worn all day.

    Each day is measured against the person's own median. A Gaussian mixture fitted across all
    people estimates the shortfalls and frequencies of worn, cut-short, mostly idle and unworn
    days. Days without a usable step count are labelled ``unknown``.
    """
    days_df = materialize(_compute_shortfalls(records_df))
    log_likelihoods = _log_likelihoods(_fit_mixture(days_df))
    scored_df = days_df.withColumn("likelihoods", array(*log_likelihoods))
    best_component = array_position("likelihoods", array_max("likelihoods")).cast("int")
    odds = (
        exp(col("likelihoods")[i] - col("likelihoods")[0])
        for i in range(len(_COMPONENTS))
    )
    is_classifiable = col(_SHORTFALLS[0]).isNotNull()
    wear = element_at(
        lit([component.wear for component in _COMPONENTS]), best_component
    )
    return scored_df.select(
        *DAY_KEY,
        "total_steps",
        "usual_steps",
        when(is_classifiable, wear).otherwise(UNKNOWN).alias("wear"),
        when(is_classifiable, rint(1000 / sum_of(odds)) / 1000).alias(
            "worn_probability"
        ),
    )


def summarize_worn_days(records_df: DataFrame) -> DataFrame:
    """Compute each person's mean steps and mean absolute daily change, for all and worn days."""
    steps = col("total_steps").cast("bigint")
    worn_steps = when(col("wear") == WORN, steps)
    preceding_window = person_window().rowsBetween(Window.unboundedPreceding, -1)

    def abs_change(value: Column) -> Column:
        return F.abs(value - last(value, ignorenulls=True).over(preceding_window))

    return (
        classify_wear(records_df)
        .withColumns(
            {"change": abs_change(steps), "worn_change": abs_change(worn_steps)}
        )
        .groupBy("id")
        .agg(
            count("*").alias("recorded_days"),
            count(worn_steps).alias("worn_days"),
            avg(steps).alias("mean_steps"),
            avg(worn_steps).alias("worn_mean_steps"),
            avg("change").alias("mean_abs_change"),
            avg("worn_change").alias("worn_mean_abs_change"),
        )
    )


def _compute_shortfalls(records_df: DataFrame) -> DataFrame:
    steps = col("total_steps")
    days_df = get_latest_person_days(
        records_df.withColumn("tracked_minutes", total_minutes()),
        "total_steps",
        *_MEASURES[1:],
    ).withColumns(
        {"steps": when(steps.between(0, STEP_COUNTER_LIMIT - 1), steps)}
        | {name: when(col(name) > 0, col(name)) for name in _MEASURES[1:]}
    )
    medians = {
        f"usual_{name}": median(when(col("steps") > 0, col(name))).over(
            Window.partitionBy("id")
        )
        for name in _MEASURES
    }

    def shortfall(name: str) -> Column:
        log_ratio = rint(10 * log(col(name) / col(f"usual_{name}")))
        is_below_min = (col(name) == 0) | (log_ratio < _MIN_SHORTFALL)
        return (
            when(is_below_min, _MIN_SHORTFALL)
            .when(log_ratio >= 0, 0)
            .otherwise(log_ratio)
        )

    return days_df.withColumns(medians).select(
        *DAY_KEY,
        steps,
        "usual_steps",
        *(
            shortfall(name).alias(alias)
            for name, alias in zip(_MEASURES, _SHORTFALLS, strict=True)
        ),
    )


def _fit_mixture(days_df: DataFrame) -> _MixtureModel:
    """Run expectation-maximisation on the shortfall histogram, which has at most 42**3 bins."""
    classifiable_df = days_df.where(col(_SHORTFALLS[0]).isNotNull())
    histogram = classifiable_df.groupBy(*_SHORTFALLS).count().toArrow()
    bins = np.column_stack([column.to_numpy() for column in histogram.columns]).astype(
        float
    )
    is_observed = ~np.isnan(bins[:, :-1])
    counts = bins[:, -1:]
    values = np.nan_to_num(bins[:, :-1])

    lower, upper = (
        np.array([component[bound] for component in _COMPONENTS]) for bound in (1, 2)
    )
    means = (lower + upper) / 2
    stddevs = np.full(len(_MEASURES), 2.0)
    weights = np.full(len(_COMPONENTS), 1 / len(_COMPONENTS))
    for _ in range(_ITERATIONS):
        sq_errors = is_observed[:, None] * (values[:, None] - means) ** 2
        log_probs = np.log(weights) - (sq_errors / stddevs**2).sum(axis=2) / 2
        responsibilities = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        responsibilities *= counts / responsibilities.sum(axis=1, keepdims=True)
        # Add one pseudo-observation at each current mean so that empty components stay defined.
        weights = (responsibilities.sum(axis=0) + 1) / (counts.sum() + len(_COMPONENTS))
        means = (responsibilities.T @ values + means) / (
            responsibilities.T @ is_observed + 1
        )
        means = means.clip(lower, upper)
        variances = np.einsum("ck,ckm->m", responsibilities, sq_errors) / (
            (counts * is_observed).sum(0) + 1
        )
        stddevs = np.sqrt(variances).clip(min=_MIN_SPREAD)
    return _MixtureModel(weights, means, stddevs)


def _log_likelihoods(mixture: _MixtureModel) -> list[Column]:
    """Return each component's unnormalised log(weight * density), ignoring null measures."""
    return [
        float(np.log(weight))
        - sum_of(
            coalesce(((col(name) - mean) / stddev) ** 2 / 2, lit(0.0))
            for name, mean, stddev in zip(
                _SHORTFALLS, means, mixture.spreads.tolist(), strict=True
            )
        )
        for weight, means in zip(mixture.shares, mixture.means.tolist(), strict=True)
    ]
