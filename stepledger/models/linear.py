"""Linear models fitted from means and covariances computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, posexplode

from stepledger.functions.columns import sum_of
from stepledger.storage.outputs import current_folder, publish_parquet

_INTERCEPT = "intercept"

# Variation below this fraction of a column's magnitude is treated as rounding error.
_EPSILON = 1e-12


class Moments(NamedTuple):
    """Row count, column means and population covariance matrix."""

    count: float
    mean: np.ndarray
    covariance: np.ndarray


class LinearModel(NamedTuple):
    """A linear model with an intercept and coefficients keyed by column name."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return the prediction for each row, or null if any feature is null."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return sum_of([lit(self.intercept), *terms])

    def save(self, spark: SparkSession, output_path: str) -> None:
        """Overwrite ``output_path`` with the model, one row per term."""
        terms = {_INTERCEPT: self.intercept, **self.coefficients}
        table = pa.table({"term": list(terms), "coefficient": list(terms.values())})
        publish_parquet(spark.createDataFrame(table).coalesce(1), output_path)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> LinearModel:
        """Load a model written by ``save``."""
        terms = dict(spark.read.parquet(current_folder(model_path)).collect())
        return cls(terms.pop(_INTERCEPT), terms)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over rows with values in all ``columns``; return None if there are none."""
    complete_df = df.dropna(subset=list(columns)).select(
        *(col(c).cast("double") for c in columns)
    )
    # Use one group per covariance matrix row to keep the generated code small.
    stats_df = (
        complete_df.select("*", posexplode(array(*columns)).alias("line", "own"))
        .groupBy("line")
        .agg(F.count("*"), avg("own"), *(covar_pop("own", name) for name in columns))
    )
    stats = np.array(sorted(stats_df.collect()))
    return Moments(stats[0, 1], stats[:, 2], stats[:, 3:]) if len(stats) else None


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit an ordinary least-squares model, or return None if there are no complete rows.

    If the solution is not unique, one of the optimal fits is returned.
    """
    moments = compute_moments(df, [*features, target])
    if moments is None:
        return None
    scale = inverse_stddev(moments)[:-1]
    correlation = moments.covariance[:-1, :-1] * np.outer(scale, scale)
    scaled_weights, *_ = np.linalg.lstsq(
        correlation, moments.covariance[:-1, -1] * scale, _EPSILON
    )
    weights = scaled_weights * scale
    intercept = float(moments.mean[-1] - weights @ moments.mean[:-1])
    return LinearModel(intercept, dict(zip(features, weights.tolist(), strict=True)))


def inverse_stddev(moments: Moments) -> np.ndarray:
    """Return the reciprocal of each column's standard deviation, or 0 for a constant column."""
    variance = np.diag(moments.covariance)
    has_variance = variance > _EPSILON * moments.mean**2
    return np.where(has_variance, 1 / np.sqrt(np.where(has_variance, variance, 1)), 0)
