"""Linear regression of calories on steps and intensity minutes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stepledger.models.linear import fit_least_squares
from stepledger.operators.days import DAY_KEY, get_latest_person_days
from stepledger.operators.records import drop_null_rows
from stepledger.schemas import MINUTES

FEATURES = ("total_steps", *MINUTES)


def expected_calories(df: DataFrame, scoring_start: date, model_path: str) -> DataFrame:
    """Train on person-days before ``scoring_start``, save the model and score the remaining days.

    If there is no training data, ``expected_calories`` is null and no model is saved.
    """
    days_df = drop_null_rows(
        get_latest_person_days(df, *FEATURES, "calories"), *FEATURES
    )
    is_scored = col("date_for") >= scoring_start
    model = fit_least_squares(days_df.where(~is_scored), FEATURES, "calories")
    expected = lit(None).cast("double")
    if model is not None:
        model.save(df.sparkSession, model_path)
        expected = model.predict()
    return days_df.where(is_scored).select(
        *DAY_KEY, "calories", expected.alias("expected_calories")
    )
