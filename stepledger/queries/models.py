"""Queries that fit and apply models to a dataset's records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stepledger.models import (
    calories,
    dropout,
    forecast,
    imputation,
    neighbours,
    ratings,
    segments,
    trackers,
    wear,
)
from stepledger.sources.dataset import Dataset


def similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's five nearest neighbours by weekly step pattern."""
    return neighbours.find_similar_people(Dataset(spark, data_dir).records())


def adjusted_step_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit person and date effects on steps so people tracked at different times are comparable."""
    return ratings.fit_adjusted_ratings(Dataset(spark, data_dir).records())


def person_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to one of five activity segments by mean steps and intensity minutes."""
    data = Dataset(spark, data_dir)
    return segments.segment_people(data.records(), data.folder("model"))


def calorie_model(
    spark: SparkSession, data_dir: str, first_scored: date = date(2016, 9, 1)
) -> DataFrame:
    """Predict calories from steps and minutes, training on the days before ``first_scored``."""
    data = Dataset(spark, data_dir)
    return calories.expected_calories(
        data.records(), first_scored, data.folder("model")
    )


def steps_forecast(
    spark: SparkSession, data_dir: str, last_known: date = date(2016, 9, 18)
) -> DataFrame:
    """Forecast each active person's steps for the next seven days."""
    return forecast.forecast_steps(Dataset(spark, data_dir).records(), last_known)


def dropout_risk(
    spark: SparkSession, data_dir: str, as_of: date = date(2016, 8, 28)
) -> DataFrame:
    """Predict each recently active person's probability of no records in the next four weeks."""
    data = Dataset(spark, data_dir)
    return dropout.predict_dropout_risk(data.records(), as_of, data.folder("model"))


def impute_missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing steps, holding out the 10th, 20th and 30th of each month for validation."""
    return imputation.impute_steps(
        Dataset(spark, data_dir).records(), held_out_days=(10, 20, 30)
    )


def detect_unworn_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the tracker as worn, partly worn or not worn for each person-day."""
    return wear.classify_wear(Dataset(spark, data_dir).records())


def worn_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's mean steps and daily delta over all days and over fully worn days."""
    return wear.summarize_worn_days(Dataset(spark, data_dir).records())


def split_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shared-account records to trackers and compute deltas within each tracker's series."""
    return trackers.split_shared_accounts(Dataset(spark, data_dir).records())
