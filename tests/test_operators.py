"""Tests for the shared operators: correctness properties and handling of skewed keys."""

import math
import random
from bisect import bisect_right
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id, when

from stepledger.analytics import dashboard, people, series
from stepledger.operators import averages
from stepledger.operators.deltas import daily_deltas
from stepledger.operators.ranking import with_global_row_number, with_rank_counts
from stepledger.operators.records import filter_valid_dates
from stepledger.operators.revisions import build_revision_history
from stepledger.operators.skew import (
    SAMPLES_PER_BUCKET,
    salted_left_join,
    repeat_rows,
    sample_for_partitioning,
)
from stepledger.operators.slices import SlicedSeries
from stepledger.session import get_shuffle_partitions
from tests.support import by_hand
from tests.support.builders import (
    day,
    make_df,
    make_record,
    make_records_df,
    make_warehouse_df,
)
from tests.support.compare import assert_same_rows, collect_rows

ROW_SCHEMA = (
    "id bigint, date_for date, total_steps int, total_distance double, calories int"
)

nullable_ints = st.none() | st.integers(-(2**31), 2**31 - 1)
dated_rows = st.tuples(
    st.sampled_from([None, 1, 2]),
    st.integers(0, 3).map(day),
    nullable_ints,
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    nullable_ints,
)


@pytest.fixture
def as_at_scale(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(dated_rows, max_size=30), partitions=st.integers(1, 5))
def test_daily_deltas_match_reference_implementation(spark, rows, partitions):
    repartitioned_df = make_df(spark, rows, ROW_SCHEMA).repartition(partitions)
    assert_same_rows(daily_deltas(repartitioned_df), by_hand.changes(rows))


@pytest.mark.parametrize(
    "heavy_row",
    [
        lambda rng: (
            7,
            day(rng.randrange(90)),
            rng.randrange(9999),
            rng.random(),
            None,
        ),
        lambda rng: (
            None,
            day(1),
            None,
            rng.choice((None, rng.random())),
            rng.randrange(9999),
        ),
        lambda rng: (7, day(1), 5, rng.choice((0.0, -0.0)), None),
    ],
    ids=["one account", "one day without an id", "exact copies"],
)
def test_skewed_key_deltas_are_exact_and_spread_across_partitions(
    spark, as_at_scale, heavy_row
):
    rng = random.Random(5)
    rows = [heavy_row(rng) for _ in range(90_000)]
    rows += [(rng.choice((None, 7, i)), day(i % 3), i, 1.5, -i) for i in range(10_000)]
    prior_rows = [
        (7, day(-2), 1, 1.0, 1),
        (7, day(-1), 40, 2.0, 3),
        (None, day(-1), 9, 9.0, 9),
    ]

    deltas_df = daily_deltas(
        make_df(spark, rows, ROW_SCHEMA), make_df(spark, prior_rows, ROW_SCHEMA)
    )
    assert_same_rows(
        deltas_df,
        [row for row in by_hand.changes(rows + prior_rows) if row[1] >= day(0)],
    )
    partition_sizes = deltas_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < 0.45 * len(rows)


def test_slice_and_sample_sizes_are_bounded(spark):
    df = spark.range(2_000_000).select(lit(1).alias("key"), F.hash("id").alias("value"))
    assert sample_for_partitioning(
        df
    ).count() <= SAMPLES_PER_BUCKET * 4 * get_shuffle_partitions(spark)
    slice_sizes_df = SlicedSeries(df, ["key"]).with_previous().groupBy("slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 0.1 * 2_000_000


@pytest.mark.parametrize("size", [60_000, 240_000])
def test_rows_per_task_stay_bounded_as_key_count_grows(spark, monkeypatch, size):
    monkeypatch.setattr(
        "stepledger.operators.slices._ROWS_PER_TASK", 2000, raising=False
    )
    row_id = col("id")
    df = spark.range(size).select(
        (row_id % (size // 20)).alias("key"), row_id.alias("value")
    )
    lagged_df = SlicedSeries(df, ["key"]).with_previous()
    has_correct_lag = col("value") - col("previous.value") == size // 20
    partition_stats = (
        lagged_df.groupBy(spark_partition_id())
        .agg(F.count("*"), count_if(has_correct_lag))
        .collect()
    )
    _, row_counts, correct_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(correct_counts)) == (size, size - size // 20)
    assert max(row_counts) < 4000


def test_revision_versions_are_contiguous_across_slices(spark):
    timestamps = [
        datetime(2016, 7, 1) + timedelta(microseconds=i) for i in range(20_000)
    ]
    change_indices = [*range(0, 3000, 3), 15_000, 19_999]
    steps = [bisect_right(change_indices, i) for i in range(20_000)]
    records = [
        make_record(1, day(0), count, received_at=ts)
        for count, ts in zip(steps, timestamps)
    ]
    history_df = build_revision_history(make_records_df(spark, records))
    start_times = [timestamps[i] for i in change_indices]
    expected = zip(
        range(1, len(start_times) + 1), start_times, [*start_times[1:], None]
    )
    assert_same_rows(history_df.select("version", "valid_from", "valid_to"), expected)


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, as_at_scale):
    row_id = col("id")
    skewed_df = spark.range(200_000).select(
        when(row_id % 10 == 0, row_id).otherwise(1).alias("key")
    )
    lookup_df = spark.range(1000).select(
        row_id.alias("key"), (row_id * 2).alias("double")
    )
    joined_df = salted_left_join(skewed_df, lookup_df, ["key"])
    assert largest_task_share(joined_df) < 0.45
    assert collect_rows(joined_df.agg(F.count("*"), F.sum("double"))) == [
        (200_000, 360_000 + 99_000)
    ]


def test_repeat_rows(spark):
    df = make_df(
        spark, [("a", -1), ("b", 0), ("c", 1), (None, 250_001)], "key string, n bigint"
    )
    repeated_df = repeat_rows(df, "n")
    assert_same_rows(repeated_df.groupBy("key").count(), [("c", 1), (None, 250_001)])
    assert largest_task_share(repeated_df) < 0.45


def test_global_row_numbers_are_contiguous_across_partitions(spark, as_at_scale):
    numbered_df = with_global_row_number(spark.range(5000), desc("id"))
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(i, 5000 - i) for i in range(5000)])


def test_rank_counts_accumulate_across_buckets(spark):
    values = [-(2**31), -65_537, -65_536, -1, 0, 0, 65_535, 65_536, 65_536, 2**31 - 1]
    df = make_df(
        spark, [(1, value) for value in values] + [(2, 5)], "key int, value int"
    )
    expected = [
        (1, value, values.index(value), values.count(value), 10) for value in values
    ]
    result_df = with_rank_counts(df, ["key"], "value").select(
        "key", "value", "below", "tied", "total"
    )
    assert_same_rows(result_df, [*expected, (2, 5, 0, 1, 1)])


def test_exponential_smoothing_matches_recurrence_on_long_series(spark):
    rng = random.Random(2)
    steps = [rng.randrange(20_000) for _ in range(1500)] + [0] * 3000
    records_df = make_records_df(
        spark, [make_record(1, day(2 * i), n) for i, n in enumerate(steps)]
    )
    fast_ema = slow_ema = steps[0]
    for count, row in zip(
        steps, series.smoothed_load(records_df).sort("date_for").collect()
    ):
        fast_ema = count / 4 + fast_ema * 3 / 4
        slow_ema = count * 2 / 29 + slow_ema * 27 / 29
        assert math.isclose(row.fast_level, fast_ema, abs_tol=1e-200)
        assert math.isclose(row.slow_level, slow_ema)


def test_level_shift_ties_resolve_to_earliest_date(spark):
    steps = [7] * 15 + [2**31 - 1] * 20 + [7] * 15
    records_df = make_records_df(
        spark, [make_record(1, day(i), n) for i, n in enumerate(steps)]
    )
    assert people.detect_level_shifts(records_df).first().shift_date == day(15)


def test_averages_round_half_away_from_zero_and_rank_by_steps(spark):
    rows = [
        make_record(1, day(0), int(i == 0), 4.0005, -int(i == 0)) for i in range(2000)
    ]
    rows += [make_record(person_id, day(0), 9) for person_id in (None, 3, 2)] + [
        make_record(0, day(0), None, None)
    ]
    records_df = filter_valid_dates(make_records_df(spark, rows))
    expected = [
        (2, 9.0, 1.0, 2000.0, 1),
        (3, 9.0, 1.0, 2000.0, 2),
        (None, 9.0, 1.0, 2000.0, 3),
        (1, 0.001, 4.001, -0.001, 4),
        (0, None, None, 2000.0, 5),
    ]
    assert collect_rows(averages.build_leaderboard(records_df)) == expected
    sorted_df = averages.sort_by_steps(averages.compute_person_averages(records_df))
    assert collect_rows(sorted_df) == [row[:4] for row in expected]


def test_reports_are_sorted_by_id_and_date(spark):
    keys = [(person_id, day(i)) for person_id in (None, "10", "9") for i in range(3)]
    warehouse_df = make_warehouse_df(
        spark, [(*key, 1, 1.0, 1, 0, 0.0, 0) for key in reversed(keys)]
    )
    assert [
        row[:2]
        for row in collect_rows(dashboard.daily_listing(warehouse_df, day(0), day(2)))
    ] == keys
    assert [
        row[:2] for row in collect_rows(dashboard.person_trend(warehouse_df, "9"))
    ] == keys[6:]
