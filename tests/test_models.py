"""Tests that validate the models against brute-force implementations and held-out data."""

import math
import random
import tracemalloc
from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, dayofmonth, lit, when

from stepledger.models import (
    calories,
    dropout,
    forecast,
    imputation,
    segments,
    trackers,
    wear,
)
from stepledger.models.clustering import cluster_trackers
from stepledger.models.linear import LinearModel, compute_moments
from stepledger.models.neighbours import find_nearest_neighbours
from stepledger.models.ratings import fit_adjusted_ratings
from stepledger.models.traits import _with_traits, fit_trait_model
from stepledger.operators.records import filter_valid_dates
from stepledger.queries import models
from stepledger.queries.shared_sql import DATED_RECORDS, PERSON_DAYS, STEP_DAYS
from stepledger.sources.dataset import Dataset
from tests.support.builders import day, make_df, make_record, make_records_df
from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows


def query_to_pandas(data_dir, subquery):
    return connect_duckdb(data_dir).sql(f"FROM {subquery}").to_arrow_table().to_pandas()


def brute_force_peers(profiles, k=5):
    expected = []
    for person_id, vector in profiles.items():
        candidates = (
            (math.dist(vector, v), peer_id)
            for peer_id, v in profiles.items()
            if peer_id != person_id
        )
        nearest = sorted(
            (round(distance, 9), peer_id) for distance, peer_id in candidates
        )[:k]
        expected += [
            (person_id, rank, peer_id, distance)
            for rank, (distance, peer_id) in enumerate(nearest, 1)
        ]
    return expected


def assert_least_squares(effects_pdf, days):
    effect_by_key = effects_pdf.set_index(["kind", "label"]).effect
    person_effects = effect_by_key.reindex(
        [("person", str(person_id)) for person_id in days.id]
    ).to_numpy()
    date_effects = effect_by_key.reindex(
        [("date", value.isoformat()) for value in days.date_for]
    ).to_numpy()
    residuals = days.total_steps - person_effects - date_effects
    assert residuals.notna().all() and effects_pdf.observations.sum() == 2 * len(days)
    for key in (days.id, days.date_for):
        assert (residuals.groupby(key).mean().abs() < 0.05).all()
    assert abs(date_effects.sum()) <= 0.05 * len(days)


def test_similar_people_match_brute_force(result_of, data_dir):
    days_pdf = query_to_pandas(data_dir, STEP_DAYS)
    weekdays = [value.weekday() for value in days_pdf.date_for]
    means = (
        days_pdf.assign(weekday=weekdays).groupby(["id", "weekday"]).total_steps.mean()
    )
    profiles = {
        person_id: list(group)
        for person_id, group in means.groupby("id")
        if len(group) == 7
    }
    assert_same_rows(result_of(models.similar_people), brute_force_peers(profiles))


@pytest.mark.parametrize("size", [1, 3, 900])
def test_nearest_neighbours_with_ties_and_duplicate_profiles(spark, size):
    rng = random.Random(size)
    profiles = {
        person_id: (
            [0.0] * 4
            if person_id % 3 == 0
            else [float(rng.randrange(6)) for _ in range(4)]
        )
        for person_id in rng.sample(range(10**6), size)
    }
    profiles_df = spark.createDataFrame(
        profiles.items(), "id bigint, vector array<double>"
    )
    assert_same_rows(
        find_nearest_neighbours(profiles_df, 5), brute_force_peers(profiles)
    )


def test_ratings_have_zero_mean_residuals(result_of, data_dir):
    effects_pdf = result_of(models.adjusted_step_ratings).toPandas()
    assert_least_squares(effects_pdf, query_to_pandas(data_dir, STEP_DAYS))


def test_ratings_converge_with_sparse_date_overlap(spark):
    rng = random.Random(1)
    chained_rows = [
        (p, day(p + d), 500 * (p + d) + rng.randrange(900))
        for p in range(8)
        for d in (0, 1)
    ]
    rows = [*chained_rows, (99, day(50), 7)]
    effects_pdf = fit_adjusted_ratings(
        make_records_df(spark, [make_record(*row) for row in rows])
    ).toPandas()
    assert_least_squares(
        effects_pdf, pd.DataFrame(rows, columns=["id", "date_for", "total_steps"])
    )


def test_segments_are_compact_ordered_and_saved(spark, sample_dir, tmp_path):
    records_df = Dataset(spark, sample_dir).records()
    result_df = segments.segment_people(records_df, str(tmp_path))
    means = (
        query_to_pandas(sample_dir, PERSON_DAYS)
        .groupby("id")[list(segments.FEATURES)]
        .mean()
        .dropna()
    )
    z_scores = (means - means.mean()) / means.std(ddof=0)
    labels = result_df.toPandas().set_index("id").segment.loc[z_scores.index]

    def compute_sse(groups):
        return (
            ((z_scores - z_scores.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = z_scores.groupby(labels).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    quintiles = pd.qcut(z_scores.total_steps.rank(method="first"), 5, labels=False)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.total_steps.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    assert compute_sse(labels) <= 0.8 * compute_sse(quintiles)

    loaded_model = segments.SegmentationModel.load(spark, str(tmp_path))
    assigned_df = segments.build_person_features(records_df).select(
        "id", "total_steps", loaded_model.segment()
    )
    assert_same_rows(assigned_df, collect_rows(result_df))
    assert_same_rows(models.person_segments(spark, sample_dir), collect_rows(result_df))


@pytest.mark.parametrize("people", [0, 1, 3])
def test_segmentation_with_few_identical_profiles(spark, tmp_path, people):
    records_df = make_records_df(
        spark, [make_record(person_id, day(0)) for person_id in range(people)]
    )
    expected = [(person_id, 1000.0, 1) for person_id in range(people)]
    assert_same_rows(segments.segment_people(records_df, str(tmp_path)), expected)


def test_calorie_model_matches_least_squares_fit(spark, sample_dir, tmp_path):
    days_pdf = query_to_pandas(sample_dir, PERSON_DAYS).dropna(
        subset=list(calories.FEATURES)
    )
    design_matrix = np.c_[np.ones(len(days_pdf)), days_pdf[list(calories.FEATURES)]]
    is_test = (days_pdf.date_for >= date(2016, 9, 1)).to_numpy()
    is_train = ~is_test & days_pdf.calories.notna().to_numpy()
    weights, *_ = np.linalg.lstsq(design_matrix[is_train], days_pdf.calories[is_train])

    records_df = Dataset(spark, sample_dir).records()
    result_df = calories.expected_calories(records_df, date(2016, 9, 1), str(tmp_path))
    expected = zip(
        days_pdf.id[is_test],
        days_pdf.date_for[is_test],
        design_matrix[is_test] @ weights,
    )
    assert_same_rows(result_df.drop("calories"), expected)
    assert LinearModel.load(spark, str(tmp_path)).intercept == pytest.approx(weights[0])


def test_calorie_model_with_collinear_features_or_no_training_data(spark, tmp_path):
    rows = [
        make_record(1, day(n), 100 * n, 1.0, 1500 + 7 * n, (n, 2 * n, 5, 0))
        for n in range(6)
    ]
    records_df = make_records_df(spark, rows)
    predictions_df = calories.expected_calories(records_df, day(5), str(tmp_path))
    assert_same_rows(predictions_df, [(1, day(5), 1535, 1535.0)])
    untrained_df = calories.expected_calories(records_df, day(0), str(tmp_path))
    assert [row.expected_calories for row in untrained_df.collect()] == [None] * 6


def test_forecast_covers_seven_days_per_active_person(result_of, data_dir):
    days_pdf = query_to_pandas(data_dir, STEP_DAYS)
    expected = [
        (person_id, date(2016, 9, 19 + offset), group.total_steps.mean())
        for person_id, group in days_pdf[
            days_pdf.date_for <= date(2016, 9, 18)
        ].groupby("id")
        if len(group) >= 14 and group.date_for.max() >= date(2016, 9, 12)
        for offset in range(7)
    ]
    rows = collect_rows(result_of(models.steps_forecast))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    result_df = models.steps_forecast(spark, sample_dir)
    scored_pdf = result_df.toPandas().merge(query_to_pandas(sample_dir, STEP_DAYS))
    abs_errors = (
        scored_pdf[["forecast_steps", "baseline_steps"]]
        .sub(scored_pdf.total_steps, axis=0)
        .abs()
    )
    assert len(scored_pdf) > 500
    assert abs_errors.forecast_steps.mean() <= 0.85 * abs_errors.baseline_steps.mean()

    as_of = date(2016, 9, 18)
    history_df = filter_valid_dates(Dataset(spark, sample_dir).records()).where(
        col("date_for") <= as_of
    )
    assert_same_rows(
        forecast.forecast_steps(history_df, as_of), collect_rows(result_df)
    )


def test_dropout_risk_covers_recently_active_people(result_of, data_dir):
    days_pdf = query_to_pandas(data_dir, PERSON_DAYS)
    recent_pdf = days_pdf[
        days_pdf.date_for.between(date(2016, 8, 1), date(2016, 8, 28))
    ]
    rows = collect_rows(result_of(models.dropout_risk))
    assert_same_rows([row[:2] for row in rows], recent_pdf.groupby("id").size().items())
    assert all(0 <= risk <= 1 for _, _, risk in rows)


def test_dropout_risk_ranks_dropouts_highest_without_data_leakage(
    spark, sample_dir, tmp_path
):
    as_of = date(2016, 8, 28)
    history_df = filter_valid_dates(Dataset(spark, sample_dir).records()).where(
        col("date_for") <= as_of
    )
    result_df = dropout.predict_dropout_risk(history_df, as_of, str(tmp_path))
    scored_pdf = result_df.toPandas()
    days_pdf = query_to_pandas(sample_dir, PERSON_DAYS)
    is_dropout = ~scored_pdf.id.isin(
        days_pdf.id[days_pdf.date_for.between(date(2016, 8, 29), date(2016, 9, 25))]
    )
    roc_auc = (
        scored_pdf.risk.rank()[is_dropout].mean() - (is_dropout.sum() + 1) / 2
    ) / (~is_dropout).sum()
    assert roc_auc >= 0.9
    assert ((scored_pdf.risk - is_dropout) ** 2).mean() < 0.7 * is_dropout.var(ddof=0)
    assert set(LinearModel.load(spark, str(tmp_path)).coefficients) == set(
        dropout.FEATURES
    )
    assert_same_rows(models.dropout_risk(spark, sample_dir), collect_rows(result_df))


def test_dropout_risk_trains_on_historical_dropouts(spark, tmp_path):
    dropout_rows = [
        make_record(person_id, day(i))
        for person_id in range(5)
        for i in range(-300, -260 + person_id)
    ]
    active_rows = [make_record(9, day(i)) for i in range(-300, 1)] + [
        make_record(8, day(-25))
    ]
    scored_df = dropout.predict_dropout_risk(
        make_records_df(spark, dropout_rows + active_rows), day(0), str(tmp_path)
    )
    risk_by_id = {row.id: row.risk for row in scored_df.collect()}
    assert risk_by_id[9] < 0.2 and risk_by_id[8] > 0.8


def test_moments_are_numerically_stable_for_large_values(spark):
    moments = compute_moments(
        spark.range(3).selectExpr("1e9 + id AS x", "-2 * id AS y"), ["x", "y"]
    )
    assert moments.covariance == pytest.approx(np.array([[2, -4], [-4, 8]]) / 3)


def test_imputation_covers_missing_and_held_out_days(result_of, data_dir):
    expected = [
        (row.id, row.date_for, pd.notna(row.total_steps))
        for row in query_to_pandas(data_dir, PERSON_DAYS).itertuples()
        if pd.isna(row.total_steps) or row.date_for.day % 10 == 0
    ]
    rows = collect_rows(result_of(models.impute_missing_steps))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < math.inf for row in rows)


def test_imputation_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    result_df = models.impute_missing_steps(spark, sample_dir)
    days_pdf = query_to_pandas(sample_dir, STEP_DAYS).merge(
        result_df.toPandas(), how="left"
    )
    test_pdf = days_pdf[days_pdf.held_out.notna()]
    train_pdf = days_pdf[days_pdf.held_out.isna()]
    baseline = test_pdf.id.map(train_pdf.groupby("id").total_steps.mean()).fillna(
        train_pdf.total_steps.mean()
    )
    mae = (test_pdf.estimated_steps - test_pdf.total_steps).abs().mean()
    assert mae <= 0.2 * (baseline - test_pdf.total_steps).abs().mean()

    is_held_out = dayofmonth("date_for") % 10 == 0
    perturbed_df = filter_valid_dates(Dataset(spark, sample_dir).records()).withColumn(
        "total_steps", col("total_steps") * when(is_held_out, 2).otherwise(1)
    )
    assert_same_rows(
        imputation.impute_steps(perturbed_df, (10, 20, 30)), collect_rows(result_df)
    )


def test_imputation_defaults_to_zero_when_all_metrics_are_null(spark):
    null_metrics_df = make_records_df(
        spark, [make_record(1, day(0), None, None, None, (None,) * 4)]
    )
    assert collect_rows(imputation.impute_steps(null_metrics_df)) == [
        (1, day(0), False, 0.0)
    ]


def test_wear_is_classified_against_per_person_baseline(spark):
    rng, records, expected = random.Random(3), [], {}
    for person_id in range(30):
        baseline_steps = rng.choice((900, 4000, 15_000))
        for offset in range(60):
            label = rng.choices(("worn", "cut short", "idle", "unworn"), (85, 5, 4, 6))[
                0
            ]
            step_ratio, tracked_ratio = {
                "worn": (1, 1),
                "cut short": (0.4, 0.4),
                "idle": (0.07, 1),
            }.get(label, (0, 1))
            steps = int(baseline_steps * step_ratio * rng.lognormvariate(0, 0.35))
            calories_burned = int(1500 * tracked_ratio + steps / 25)
            records.append(
                make_record(
                    person_id,
                    day(offset),
                    steps,
                    1.0,
                    calories_burned,
                    (0, 0, 0, int(1440 * tracked_ratio)),
                )
            )
            expected[person_id, day(offset)] = (
                label if label.endswith("worn") else "partly_worn"
            )
    records += [
        make_record(99, day(0), None),
        make_record(99, day(1), -1),
        make_record(99, day(2), 0),
    ]

    rows = wear.classify_wear(make_records_df(spark, records)).collect()
    predicted = {(row.id, row.date_for): row.wear for row in rows}
    for label in ("worn", "partly_worn", "unworn"):
        assert (
            np.mean(
                [predicted[key] == label for key in expected if expected[key] == label]
            )
            >= 0.95
        )
    assert [predicted[99, day(offset)] for offset in range(3)] == [
        "unknown",
        "unknown",
        "unworn",
    ]


def test_wear_is_classified_for_every_person_day(result_of, data_dir):
    days_pdf = query_to_pandas(data_dir, PERSON_DAYS)
    rows = result_of(models.detect_unworn_days).collect()
    assert_same_rows([row[:2] for row in rows], zip(days_pdf.id, days_pdf.date_for))
    assert all(row.wear != "worn" for row in rows if row.total_steps == 0)
    assert all(0 <= row.worn_probability <= 1 for row in rows if row.wear != "unknown")


def test_worn_day_summary_skips_unworn_days(spark):
    steps = (8000, 9000, 0, 7000, None, 8000)
    records_df = make_records_df(
        spark, [make_record(1, day(i), value) for i, value in enumerate(steps)]
    )
    assert_same_rows(
        wear.summarize_worn_days(records_df),
        [(1, 6, 4, 6400.0, 8000.0, 4500.0, 4000 / 3)],
    )


@pytest.mark.parametrize(
    ("people", "least_records", "cell_records", "right"),
    [(12, 120, 8192, 0.82), (12, 120, 300, 0.82), (200, 30, 8192, 0.59)],
)
def test_split_shared_accounts_recovers_known_wearers(
    spark, sample_dir, people, least_records, cell_records, right
):
    records_df = Dataset(spark, sample_dir).records()
    counts_df = (
        records_df.groupBy("id").count().where(col("count").between(least_records, 160))
    )
    is_merged = col("id").isin(
        [row.id for row in counts_df.dropna().orderBy("id").take(people)]
    )
    ground_truth_df = filter_valid_dates(records_df.where(is_merged)).select(
        "record_id", col("id").alias("wearer")
    )
    merged_df = records_df.withColumn("id", when(is_merged, 1).otherwise(col("id")))

    result_pdf = trackers.split_shared_accounts(merged_df, cell_records).toPandas()
    account_pdf = result_pdf[result_pdf.id == 1].merge(
        ground_truth_df.distinct().toPandas(), how="outer", validate="1:1"
    )
    contingency = pd.crosstab(account_pdf.tracker, account_pdf.wearer).to_numpy()
    assert set(result_pdf.id) <= {
        1,
        9100457203,
        9348821576,
        9672090841,
    } and contingency.sum() == len(account_pdf)
    purity, completeness = (
        contingency.max(axis).sum() / len(account_pdf) for axis in (1, 0)
    )
    assert contingency.shape[1] == people and min(purity, completeness) >= right

    unsplit_mean_delta = (
        account_pdf.sort_values(["date_for", "record_id"]).calories.diff().abs().mean()
    )
    assert account_pdf.calories_diff.abs().mean() < 0.7 * unsplit_mean_delta


def generate_wearer_records(account_id, wearer_id, days=100):
    """Yield synthetic daily records for one of 36 wearers with well-separated traits."""
    gauss = random.Random(wearer_id).gauss
    for offset in range(days):
        steps = round(gauss(8000, 400))
        distance = steps * gauss(0.0005, 0.000002) * 1.2 ** (wearer_id % 6)
        calories_burned = round(gauss(1500, 6) * 1.2 ** (wearer_id // 6))
        minutes = (round(gauss(30, 3)), round(gauss(20, 3)), round(gauss(200, 10)), 900)
        received_at = datetime.combine(day(offset + 1), time()) + timedelta(
            minutes=35 * wearer_id
        )
        yield make_record(
            account_id,
            day(offset),
            steps,
            distance,
            calories_burned,
            minutes,
            received_at,
        )


@pytest.mark.parametrize(("wearers", "unworn_a_day"), [(12, 0), (3, 12)])
def test_oversized_cell_does_not_fragment_trackers(
    spark, monkeypatch, wearers, unworn_a_day
):
    # A zero-depth tree puts the account's 1,200 or 1,500 records in one cell with a capacity of 500.
    monkeypatch.setattr("stepledger.models.cells.MAX_DEPTH", 0)
    unshared_rows = [
        row
        for wearer_id in range(36)
        for row in generate_wearer_records(100 + wearer_id, wearer_id)
    ]
    wearer_series = [list(generate_wearer_records(1, 3 * i)) for i in range(wearers)]
    unworn_rows = [
        make_record(
            1,
            day(offset),
            0,
            0.0,
            None,
            (0, 0, 0, i),
            datetime.combine(day(offset), time(23, i)),
        )
        for offset in range(100)
        for i in range(unworn_a_day)
    ]
    shared_rows = [row for rows in wearer_series for row in rows] + unworn_rows

    result_pdf = trackers.split_shared_accounts(
        make_records_df(spark, unshared_rows + shared_rows), 100
    ).toPandas()
    assert sorted(result_pdf.record_id) == [row["record_id"] for row in shared_rows]
    wearer_pdfs = [
        result_pdf.set_index("record_id").loc[[row["record_id"] for row in group]]
        for group in wearer_series
    ]
    assert [group.tracker.nunique() for group in wearer_pdfs] == [1] * wearers
    assert result_pdf.tracker.nunique() == wearers
    if not unworn_rows:
        for group in wearer_pdfs:
            assert list(group.calories_diff[1:]) == list(np.diff(group.calories))


def test_oversized_cell_is_split_to_capacity_unless_traits_are_identical(spark):
    record_id = col("record_id")
    cells_df = spark.range(1200).toDF("record_id").withColumn("id", record_id % 2)
    cells_df = cells_df.withColumns(
        {
            name: lit(0)
            for name in (*trackers._PASSTHROUGH_COLUMNS, "rank")
            if name not in cells_df.columns
        }
        | {"cell": lit(0).cast("bigint"), "traits": array(col("id") * record_id / 2)}
    )
    result_pdf = trackers._split_oversized_cells(
        cells_df, col("traits"), 200
    ).toPandas()
    assert sorted(result_pdf[result_pdf["rank"] == 0].record_id) == list(range(1200))
    cell_sizes = result_pdf.groupby(["id", "cell"]).size()
    assert (
        list(cell_sizes[0]) == [600]
        and len(cell_sizes[1]) == 4
        and cell_sizes[1].max() <= 200
    )
    # At each of the three split boundaries, three records per side are close enough to be replicated.
    assert cell_sizes[1].sum() == 600 + 3 * 6


def test_clustering_large_cell_does_not_materialize_full_score_matrix():
    num_wearers, num_days = 120, 80
    normal = np.random.default_rng(0).normal
    wearer_ids = np.tile(np.arange(num_wearers), num_days)
    offsets = np.repeat(np.arange(num_days), num_wearers)
    traits = 4 * normal(size=(num_wearers, 11))[wearer_ids] + normal(
        size=(len(wearer_ids), 11)
    )
    traits[::7, :2] = np.nan
    dates = np.datetime64("2016-05-01") + offsets
    arrival_times = dates + 1 + wearer_ids.astype("timedelta64[m]")

    tracemalloc.start()
    labels, _ = cluster_trackers(traits, np.eye(11), dates, arrival_times)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    contingency = pd.crosstab(labels, wearer_ids).to_numpy()
    assert min(contingency.max(axis).sum() for axis in (0, 1)) > 0.97 * len(wearer_ids)
    full_matrix_bytes = len(wearer_ids) * 2 * num_wearers * np.float32().itemsize
    assert peak_bytes < full_matrix_bytes


def test_trait_model_matches_pandas_reference(spark):
    rows = [
        row
        for i in range(12)
        for row in generate_wearer_records(i, 3 * i, days=20 + 5 * i)
    ]
    rows[0]["calories"] *= 3
    days_df = filter_valid_dates(make_records_df(spark, rows))
    traits_pdf = _with_traits(days_df).toPandas()
    features = pd.DataFrame(traits_pdf.traits.tolist(), traits_pdf.id)
    residuals = features - features.groupby("id").transform("mean")
    inliers = features[
        (residuals.abs() <= 4 * residuals.std(ddof=0) + 1e-12).all(axis=1)
    ]
    assert len(inliers) < len(features)

    model = fit_trait_model(days_df)
    within_covariance = (
        (inliers - inliers.groupby("id").transform("mean")).cov(ddof=0).to_numpy()
    )
    scale = np.array([1 / std if std else 0 for std in inliers.std(ddof=0)])
    assert model.mean == pytest.approx(inliers.mean().to_numpy())
    assert model.scale == pytest.approx(scale)
    scatter = within_covariance * np.outer(scale, scale) + 0.005 * np.eye(11)
    assert model.scatter == pytest.approx(scatter, abs=1e-6)


def test_transitively_linked_clusters_merge_into_one_tracker(spark):
    primary_rows = [(i, i, True) for i in range(12)]
    replica_rows = [(i, i + 1, False) for i in range(10)]
    clustered_df = make_df(
        spark,
        primary_rows + replica_rows,
        "record_id bigint, cluster bigint, is_home boolean",
    )
    expected = [(i, 10) for i in range(11)] + [(11, 11)]
    assert_same_rows(trackers._merge_clusters_across_cells(clustered_df), expected)


def test_corrections_do_not_flag_account_as_shared(spark):
    def make_received_record(person_id, offset, steps, minutes):
        received_at = datetime.combine(day(offset + 1), time(9))
        return make_record(
            person_id,
            day(offset),
            steps,
            minutes=(minutes, 0, 0, 900),
            received_at=received_at,
        )

    corrected_rows = [
        make_received_record(1, i, steps, 30)
        for i in range(20)
        for steps in (5000, 5200)
    ]
    shared_rows = [
        make_received_record(2, i, None, minutes)
        for i in range(20)
        for minutes in (30, 60)
    ]
    result_df = trackers.split_shared_accounts(
        make_records_df(spark, corrected_rows + shared_rows * 2)
    )
    assert_same_rows(
        result_df.select("record_id"), [(row["record_id"],) for row in shared_rows]
    )


def test_split_shared_accounts_returns_each_record_once(spark, awkward_dir, empty_dir):
    # Two of the synthetic series share ID 7.
    expected = connect_duckdb(awkward_dir).sql(
        f"SELECT DISTINCT id, record_id FROM {DATED_RECORDS} WHERE id = 7"
    )
    result_df = models.split_shared_accounts(spark, awkward_dir)
    assert_same_rows(result_df.select("id", "record_id"), expected.fetchall())
    assert models.split_shared_accounts(spark, empty_dir).isEmpty()
