"""Record traits: features that characterise the wearer and device rather than the day."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    forall,
    hour,
    length,
    lit,
    log,
    minute,
    posexplode,
    rint,
    sin,
    var_pop,
    when,
)

from stepledger.functions.columns import all_of, evaluate_once
from stepledger.functions.numbers import finite_or_null
from stepledger.models.linear import Moments, inverse_stddev
from stepledger.operators.shares import total_minutes
from stepledger.schemas import MINUTES_PER_DAY, STEP_COUNTER_LIMIT
from stepledger.storage.scratch import materialize

# Below this step count, per-step ratios are dominated by rounding error.
_MIN_STEPS = 200

# Floor on a trait's within-wearer variance, as a fraction of its overall variance.
_MIN_WITHIN_VARIANCE_RATIO = 0.005

# A record is an outlier if a continuous trait is over this many stddevs from its wearer's mean.
_OUTLIER_THRESHOLD = 4
_BINARY_TRAITS = ("pads_dates", "tracks_all_day")

# Traits with less within-wearer variance than this count as constant and skip the outlier check.
_ROUNDING_VARIANCE = 1e-18


class TraitModel(NamedTuple):
    """Trait scaling parameters and the within-wearer covariance of the standardised traits."""

    mean: np.ndarray
    scale: np.ndarray
    scatter: np.ndarray

    def standardise(self, df: DataFrame) -> DataFrame:
        """Add standardised ``traits`` to dated records, rounded so that reruns are reproducible."""
        params = enumerate(zip(self.mean.tolist(), self.scale.tolist(), strict=True))
        z_scores = ((col("traits")[i] - mean) * scale for i, (mean, scale) in params)
        rounded = array(*(rint(score * 1000) / 1000 for score in z_scores))
        return _with_traits(df).withColumn("traits", rounded)


def is_final() -> Column:
    """Check whether a dated record arrived after its day ended, so it is not a partial count."""
    return col("received_at").cast("date") > col("date_for")


def has_all_traits() -> Column:
    """Check whether all of a row's ``traits`` are non-null."""
    return forall("traits", lambda trait: trait.isNotNull())


def fit_trait_model(days_df: DataFrame) -> TraitModel:
    """Estimate overall and within-wearer trait variation from single-tracker accounts.

    The first pass identifies outliers relative to each wearer's mean. The second fits the model
    without them.
    """
    names = list(_trait_columns())
    identity = np.eye(len(names))
    trait_cols = (col("traits")[i].alias(name) for i, name in enumerate(names))
    complete_df = (
        _with_traits(days_df).where(has_all_traits()).select("id", *trait_cols)
    )
    wearer_stats_df = materialize(
        complete_df.groupBy("id").agg(
            count("*").alias("days"),
            *(avg(name).alias(f"mean_{name}") for name in names),
            *(var_pop(name).alias(f"variance_{name}") for name in names),
        )
    )
    pooled_variances = wearer_stats_df.agg(
        *(_pooled_mean(col(f"variance_{name}")) for name in names)
    ).first()
    if pooled_variances[0] is None:
        return TraitModel(np.zeros(len(names)), np.zeros(len(names)), identity)
    is_inlier = all_of(
        _deviation(name) ** 2 <= _OUTLIER_THRESHOLD**2 * variance
        for name, variance in zip(names, pooled_variances, strict=True)
        if name not in _BINARY_TRAITS and variance > _ROUNDING_VARIANCE
    )
    with_stats_df = complete_df.join(wearer_stats_df, "id")
    moments, within_cov = _compute_covariances(
        with_stats_df.where(is_inlier), names
    ) or _compute_covariances(with_stats_df, names)
    scale = inverse_stddev(moments)
    scaled_cov = (
        within_cov * np.outer(scale, scale) + _MIN_WITHIN_VARIANCE_RATIO * identity
    )
    return TraitModel(moments.mean, scale, scaled_cov.round(6))


def _compute_covariances(
    df: DataFrame, names: list[str]
) -> tuple[Moments, np.ndarray] | None:
    """Return the overall trait moments and within-wearer covariance, or None for empty input.

    Both are derived from per-wearer sums, so each record is aggregated only once.
    """
    triu_idx = np.triu_indices(len(names))
    pairs = [(names[a], names[b]) for a, b in zip(*triu_idx, strict=True)]
    day_count = count("*")
    shift = {name: F.sum(_deviation(name)) / day_count for name in names}
    cov_cols = (
        F.sum(_deviation(a) * _deviation(b)) / day_count - shift[a] * shift[b]
        for a, b in pairs
    )
    wearer_stats_df = df.groupBy("id").agg(
        day_count.alias("days"),
        array(*(F.sum(name) / day_count for name in names)).alias("means"),
        array(*cov_cols).alias("within"),
    )
    a, b = (col("means")[lit(indices.tolist())[col("pair")]] for indices in triu_idx)
    pair_stats_df = (
        wearer_stats_df.select(
            "days", "means", posexplode("within").alias("pair", "own")
        )
        .groupBy("pair")
        .agg(
            F.sum("days"),
            _pooled_mean(a),
            _pooled_mean(a * b),
            _pooled_mean(col("own")),
        )
    )
    if not (pair_stats := sorted(pair_stats_df.collect())):
        return None
    _, counts, means, *triu_values = np.array(pair_stats).T
    mean = means[triu_idx[0] == triu_idx[1]]
    products, within_cov = matrices = np.zeros((2, len(names), len(names)))
    matrices[:, *triu_idx] = matrices[:, *triu_idx[::-1]] = triu_values
    return (
        Moments(counts[0], mean, within_cov + products - np.outer(mean, mean)),
        within_cov,
    )


def _deviation(name: str) -> Column:
    return col(name) - col(f"mean_{name}")


def _pooled_mean(value: Column) -> Column:
    """Aggregate per-wearer values into a mean weighted by ``days``."""
    return F.sum(value * col("days")) / F.sum("days")


def _with_traits(df: DataFrame) -> DataFrame:
    has_valid_steps = col("total_steps").between(_MIN_STEPS, STEP_COUNTER_LIMIT - 1)
    temp_cols = {
        "is_final": is_final(),
        "steps": when(has_valid_steps, col("total_steps").cast("double")),
        "tracked": when(
            has_valid_steps & total_minutes().between(1, MINUTES_PER_DAY),
            total_minutes(),
        ),
        "clock": (hour("received_at") + minute("received_at") / 60) * math.pi / 12,
    }
    traits = evaluate_once(array(*_trait_columns().values()))
    return df.withColumns(temp_cols).withColumn("traits", traits).drop(*temp_cols)


def _trait_columns() -> dict[str, Column]:
    """Return the features that distinguish wearers, each null where it cannot be derived."""
    is_final_col, steps, tracked_minutes, sync_angle = map(
        col, ("is_final", "steps", "tracked", "clock")
    )
    steps_while_tracked = when(tracked_minutes.isNotNull(), steps)
    return {
        "steps": when(is_final_col, steps),
        "log_steps": when(is_final_col, log(steps)),
        "log_calories": when(is_final_col, log("calories")),
        "log_stride": log(finite_or_null("total_distance")) - log(steps),
        "log_minutes_per_step": log(
            (tracked_minutes - col("sedentary_minutes")) / steps
        ),
        "very_active_per_step": col("very_active_minutes") / steps_while_tracked,
        "fairly_active_per_step": col("fairly_active_minutes") / steps_while_tracked,
        "sync_time_sine": when(is_final_col, sin(sync_angle)),
        "sync_time_cosine": when(is_final_col, cos(sync_angle)),
        "pads_dates": (length("activity_date") == len("MM/DD/YYYY")).cast("double"),
        "tracks_all_day": when(is_final_col, tracked_minutes == MINUTES_PER_DAY).cast(
            "double"
        ),
    }
