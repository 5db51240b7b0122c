"""Predict the probability that a recently active person stops recording (churns)."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    datediff,
    exists,
    exp,
    explode,
    flatten,
    lit,
    log1p,
    size,
    transform,
)

from stepledger.models.linear import LinearModel
from stepledger.operators.records import filter_valid_keys
from stepledger.storage.scratch import materialize

PERIOD_DAYS = 28
FEATURES = ("quiet_days", "log_quiet_days", "recent_days", "last_week_days")

_REGULARIZATION = 1e-3


def predict_dropout_risk(df: DataFrame, as_of: date, model_path: str) -> DataFrame:
    """Predict the dropout risk of each person active in the period ending on ``as_of``.

    The risk is the probability of having no records in the next period. A logistic regression is
    trained on all earlier weekly snapshots with known outcomes and saved to ``model_path``.
    Records dated after ``as_of`` are ignored.
    """
    age = datediff(lit(as_of), "date_for")
    people_df = materialize(
        filter_valid_keys(df)
        .where(age >= 0)
        .groupBy("id")
        .agg(collect_set(age).alias("ages"))
    )
    model = _fit(_build_examples(people_df, _training_offsets()))
    model.save(df.sparkSession, model_path)
    risk = 1 / (1 + exp(-model.predict()))
    return _build_examples(people_df, lit([0])).select(
        "id", "recent_days", risk.alias("risk")
    )


def _training_offsets() -> Column:
    """Return the offsets, in days, of the weekly snapshots in which a person was recently active.

    Only snapshots at least ``PERIOD_DAYS`` old are included.
    """

    def get_snapshot_offsets(age: Column) -> Column:
        return array(*(age - age % 7 - shift for shift in range(0, PERIOD_DAYS, 7)))

    offsets = array_distinct(flatten(transform("ages", get_snapshot_offsets)))
    return F.filter(offsets, lambda offset: offset >= PERIOD_DAYS)


def _build_examples(people_df: DataFrame, offsets: Column) -> DataFrame:
    """Build the features and ``stopped`` label for recently active people at each snapshot."""
    offset = col("back")
    recent_ages = F.filter(
        "ages", lambda age: (age - offset).between(0, PERIOD_DAYS - 1)
    )
    is_retained = exists("ages", lambda age: (offset - age).between(1, PERIOD_DAYS))
    days_inactive = array_min("recent") - offset
    return (
        people_df.withColumn("back", explode(offsets))
        .withColumn("recent", recent_ages)
        .where(size("recent") > 0)
        .select(
            "id",
            days_inactive.alias("quiet_days"),
            log1p(days_inactive).alias("log_quiet_days"),
            size("recent").cast("bigint").alias("recent_days"),
            size(F.filter("recent", lambda age: age - offset < 7)).alias(
                "last_week_days"
            ),
            (~is_retained).cast("double").alias("stopped"),
        )
    )


def _fit(examples_df: DataFrame) -> LinearModel:
    """Fit a logistic regression on the distinct examples, weighted by their counts.

    This keeps the training set to a few thousand rows, regardless of the number of people.
    """
    train_df = examples_df.groupBy(*FEATURES, "stopped").count()
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions(*FEATURES, "stopped")
    )
    label_counts = dict(train_df.groupBy("stopped").sum("count").collect())
    if len(label_counts) < 2:
        odds = (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
        return LinearModel(math.log(odds), {})
    estimator = LogisticRegression(
        labelCol="stopped", weightCol="count", regParam=_REGULARIZATION, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    return LinearModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.tolist()))
    )
