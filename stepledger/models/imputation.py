"""Impute missing step counts instead of filling them with 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    greatest,
    lit,
    median,
    rint,
    when,
)

from stepledger.models.linear import fit_least_squares
from stepledger.operators.days import DAY_KEY, get_latest_person_days
from stepledger.operators.shares import total_minutes
from stepledger.schemas import (
    ACTIVE_MINUTES,
    MEASURES,
    MINUTES_PER_DAY,
    STEP_COUNTER_LIMIT,
)
from stepledger.storage.scratch import materialize

# Predictor groups in order of preference. The last is a fallback that needs no measures.
_PREDICTOR_GROUPS = (("total_distance",), ACTIVE_MINUTES, ())


def impute_steps(df: DataFrame, held_out_days: tuple[int, ...] = ()) -> DataFrame:
    """Impute the step count for each person-day where it is missing.

    The estimate uses the day's distance, falling back to its active minutes and then to the
    person's history alone. Each model is fitted on all people, then scaled by the person's median
    actual-to-predicted ratio to account for their stride or pace. Steps on ``held_out_days`` (days
    of the month) are masked and imputed too, so that the error can be measured.
    """
    steps = col("total_steps")
    held_out = col("held_out")
    should_hold_out = steps.isNotNull() & dayofmonth("date_for").isin(
        list(held_out_days)
    )
    days_df = materialize(
        get_latest_person_days(df, *MEASURES)
        .withColumn("held_out", should_hold_out)
        .select(
            *DAY_KEY,
            held_out,
            (held_out | steps.isNull()).alias("is_wanted"),
            when(~held_out & steps.between(0, STEP_COUNTER_LIMIT - 1), steps).alias(
                "known"
            ),
            when(col("total_distance").between(0, 1000), col("total_distance")).alias(
                "total_distance"
            ),
            *(
                when(total_minutes().between(1, MINUTES_PER_DAY), col(name)).alias(name)
                for name in ACTIVE_MINUTES
            ),
        )
    )
    models = (
        fit_least_squares(days_df, predictors, "known")
        for predictors in _PREDICTOR_GROUPS
    )
    estimate = coalesce(
        *(_scale_to_person(model.predict()) for model in models if model), lit(0.0)
    )
    return (
        days_df.withColumn("estimated_steps", rint(greatest(estimate, lit(0.0))))
        .where("is_wanted")
        .select(*DAY_KEY, held_out, "estimated_steps")
    )


def _scale_to_person(prediction: Column) -> Column:
    ratio = when((prediction > 0) & (col("known") > 0), col("known") / prediction)
    return prediction * coalesce(median(ratio).over(Window.partitionBy("id")), lit(1.0))
