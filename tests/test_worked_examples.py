"""Edge-case tests for each query, with hand-calculated expected results."""

from datetime import date, datetime
from math import sqrt

import pytest

from stepledger.queries import dashboard, loads, population, records, series, steps
from tests.support.builders import day, make_record, write_dataset
from tests.support.compare import assert_same_rows

JUNE, JULY, SEPTEMBER, OCTOBER = (date(2016, month, 1) for month in (6, 7, 9, 10))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given activity records and warehouse rows."""

    def run_query(query, activity_records=(), warehouse_rows=()):
        data_dir = write_dataset(
            tmp_path, activity_records=activity_records, warehouse_days=warehouse_rows
        )
        return query(spark, data_dir)

    return run_query


def make_step_records(person_id, steps_by_day):
    return [
        make_record(person_id, day(offset), step_count)
        for offset, step_count in steps_by_day.items()
    ]


def make_warehouse_row(
    person_id, offset, step_count=0, distance=None, calories=None, change=0
):
    return (person_id, day(offset), step_count, distance, calories, change, 0.0, 0)


def test_leaderboard_handles_tied_ranks_and_missing_month(run):
    activity_records = make_step_records(
        1, {0: 100, 1: 101, 30: 5, 90: 7}
    ) + make_step_records(2, {0: 101, 1: 100})
    assert_same_rows(
        run(
            population.monthly_leaderboard_moves,
            activity_records + make_step_records(3, {0: 50, 30: 9, 31: None}),
        ),
        [
            (JUNE, 1, 100.5, 1, None, None),
            (JUNE, 2, 100.5, 1, None, None),
            (JUNE, 3, 50.0, 3, None, None),
            (JULY, 3, 9.0, 1, 3, 2),
            (JULY, 1, 5.0, 2, 1, -1),
            (SEPTEMBER, 1, 7.0, 1, None, None),
        ],
    )


def test_percentiles_with_ties_and_without_peers(run):
    steps_by_person = {1: 10, 2: 20, 3: 20, 4: None}
    activity_records = [
        make_record(person_id, day(0), step_count)
        for person_id, step_count in steps_by_person.items()
    ]
    assert_same_rows(
        run(
            population.daily_peer_percentiles,
            activity_records + make_step_records(1, {1: 5}),
        ),
        [
            (1, day(0), 10, 2, 0.0),
            (2, day(0), 20, 2, 50.0),
            (3, day(0), 20, 2, 50.0),
            (1, day(1), 5, 0, None),
        ],
    )


def test_intensity_mix_is_weighted_by_minutes(run):
    daily_minutes = [(10, 0, 0, 0), (0, 20, 30, 40), (None, 1, 1, 1)]
    activity_records = [
        make_record(1, day(offset), minutes=minutes)
        for offset, minutes in enumerate(daily_minutes)
    ]
    expected_mix = (100, 10.0, 20.0, 30.0, 40.0)
    empty_mix = (0, None, None, None, None)
    assert_same_rows(
        run(
            population.intensity_mix_rollup,
            [*activity_records, make_record(2, day(30), minutes=(0,) * 4)],
        ),
        [
            *[
                ("person_month", 1, JUNE, 2, *expected_mix),
                ("person_month", 2, JULY, 1, *empty_mix),
            ],
            *[
                ("person", 1, None, 2, *expected_mix),
                ("person", 2, None, 1, *empty_mix),
            ],
            *[
                ("month", None, JUNE, 2, *expected_mix),
                ("month", None, JULY, 1, *empty_mix),
            ],
            ("all", None, None, 3, *expected_mix),
        ],
    )


def test_cohort_retention_ends_weeks_on_sunday_and_counts_returning_people(run):
    activity_records = (
        make_step_records(1, {0: 1, 14: 1, -100: 1})
        + make_step_records(2, {6: 1})
        + make_step_records(3, {7: None})
    )
    assert_same_rows(
        run(population.cohort_retention, activity_records),
        [(day(0), 0, 2, 2, 1.0), (day(0), 2, 2, 1, 0.5), (day(7), 0, 1, 1, 1.0)],
    )


def test_level_transitions_respect_thresholds_and_skip_gaps(run):
    activity_records = make_step_records(
        1, {0: 4999, 1: 5000, 2: 9999, 3: 10_000, 4: None, 6: 0}
    )
    assert_same_rows(
        run(population.activity_level_transitions, activity_records),
        [
            ("low", "medium", 1, 1.0),
            ("medium", "medium", 1, 0.5),
            ("medium", "high", 1, 0.5),
            ("high", "unknown", 1, 1.0),
        ],
    )


def test_pooled_and_within_person_correlations_can_have_opposite_signs(run):
    observations = [(1, 0, 0, 2), (1, 1, 2, 0), (2, 0, 4, 6), (2, 1, 6, 4)]
    activity_records = [
        make_record(person_id, day(offset), step_count, calories=calories)
        for person_id, offset, step_count, calories in observations
    ]
    correlations_df = run(population.measure_correlations, activity_records)
    assert_same_rows(
        correlations_df.where("measure_a = 'calories' AND measure_b LIKE 'total%'"),
        [
            ("calories", "total_distance", 4, None, None),
            ("calories", "total_steps", 4, 0.6, -1.0),
        ],
    )


def test_tracking_coverage_counts_gaps_and_idle_days(run):
    activity_records = make_step_records(
        1, {0: 0, 1: None, 4: 7, 10: 0}
    ) + make_step_records(2, {3: 1})
    assert_same_rows(
        run(series.tracking_coverage, activity_records),
        [(1, day(0), day(10), 4, 2, 7, 5, 2), (2, day(3), day(3), 1, 0, 0, 0, 0)],
    )


def test_weekly_deltas_are_null_without_previous_week(run):
    assert_same_rows(
        run(series.weekly_deltas, make_step_records(1, {0: 10, 6: 20, 7: 5, 21: None})),
        [
            (1, day(0), 2, 30, 2.0, 4000, None, None, None),
            (1, day(7), 1, 5, 1.0, 2000, -25, -1.0, -2000),
            (1, day(21), 1, None, 1.0, 2000, None, None, None),
        ],
    )


def test_interpolation_only_fills_gaps_up_to_seven_days(run):
    assert_same_rows(
        run(
            series.interpolate_missing_days,
            make_step_records(1, {0: 0, 3: None, 8: 80, 17: 5}),
        ),
        [
            (1, day(0), 0.0, False, None),
            *((1, day(offset), 10.0 * offset, True, 10.0) for offset in range(1, 8)),
            (1, day(8), 80.0, False, 10.0),
            (1, day(17), 5.0, False, None),
        ],
    )


def test_rolling_windows_span_calendar_days_not_rows(run):
    averages_df = run(
        series.rolling_averages,
        make_step_records(1, {0: 10, 6: 20, 7: 60, 27: None, 28: 10}),
    )
    assert_same_rows(
        averages_df.select("date_for", "days_7", "days_28", "steps_7", "steps_28"),
        [
            (day(0), 1, 1, 10.0, 10.0),
            (day(6), 2, 2, 15.0, 15.0),
            (day(7), 2, 3, 40.0, 30.0),
            (day(27), 1, 4, None, 30.0),
            (day(28), 2, 4, 10.0, 30.0),
        ],
    )


def test_new_personal_best_must_exceed_previous_best(run):
    assert_same_rows(
        run(
            series.running_totals_and_bests,
            make_step_records(1, {0: None, 1: 5, 2: 5, 3: -1, 9: 6}),
        ),
        [
            (1, day(0), 0, 1.0, None, False),
            (1, day(1), 5, 2.0, 5, False),
            (1, day(2), 10, 3.0, 5, False),
            (1, day(3), 9, 4.0, 5, False),
            (1, day(9), 15, 5.0, 6, True),
        ],
    )


def test_streaks_use_inclusive_goal_and_break_ties_by_earliest_start(run):
    steps_by_day = {
        0: 10_000,
        1: 10_001,
        2: 9_999,
        3: 10_000,
        5: 20_000,
        6: 20_000,
        7: None,
    }
    assert_same_rows(
        run(series.step_goal_streaks, make_step_records(1, steps_by_day)),
        [
            (1, day(0), day(1), 2, 20_001, True),
            (1, day(3), day(3), 1, 10_000, False),
            (1, day(5), day(6), 2, 40_000, False),
        ],
    )


def test_anomaly_requires_fourteen_day_baseline_with_nonzero_variance(run):
    def make_history(person_id, start_offset, amplitude):
        baseline_steps = {
            offset: 100 + amplitude * (-1) ** offset
            for offset in range(start_offset, 14)
        }
        return make_step_records(person_id, baseline_steps | {14: 200})

    assert_same_rows(
        run(
            series.step_anomalies,
            make_history(1, 0, 1) + make_history(2, 1, 1) + make_history(3, 0, 0),
        ),
        [(1, day(14), 200, 14, 100.0, 100 / sqrt(14 / 13))],
    )


def test_scorecard_skips_deltas_adjacent_to_null_steps(run):
    step_counts = (10, 40, 40, None, 50, 20)
    daily_minutes = [(1, 0, 0, 1), (0, 0, 1, 3), *[(0,) * 4] * 4]
    activity_records = [
        make_record(1, day(offset), step_counts[offset], minutes=daily_minutes[offset])
        for offset in range(6)
    ]
    assert_same_rows(
        run(series.person_scorecard, activity_records), [(1, 6, 32.0, 1, 1, 20.0, 37.5)]
    )


def test_median_averages_middle_values_for_even_count(run):
    warehouse_rows = [
        make_warehouse_row("a", 0, 0, 1.0, 10),
        make_warehouse_row("b", 0, 1),
        make_warehouse_row("c", 0, 3),
        make_warehouse_row("c", 0, 4),
    ]
    warehouse_rows += [
        make_warehouse_row("d", 0, 10_000, 2.0),
        make_warehouse_row("e", 0, None),
        make_warehouse_row(None, 0, 7),
    ]
    assert_same_rows(
        run(dashboard.daily_population_summary, warehouse_rows=warehouse_rows),
        [(day(0), 5, 1, 2501.25, 2.5, 1.5, 10.0)],
    )


def test_top_movers_limits_to_ten_and_breaks_ties_by_id(run):
    warehouse_rows = [
        make_warehouse_row(str(person_id), 0, change=5) for person_id in range(11)
    ]
    warehouse_rows += [
        make_warehouse_row("3", 0, change=-2),
        make_warehouse_row("3", 0, change=-9),
        make_warehouse_row("z", 0),
    ]
    top_gainer_ids = ["0", "1", "10", "2", "3", "4", "5", "6", "7", "8"]
    assert_same_rows(
        run(dashboard.daily_top_movers, warehouse_rows=warehouse_rows),
        [
            (day(0), "up", rank, person_id, 5)
            for rank, person_id in enumerate(top_gainer_ids, 1)
        ]
        + [(day(0), "down", 1, "3", -9)],
    )


def test_trend_slopes_use_calendar_days(run):
    warehouse_rows = [
        make_warehouse_row("a", offset, 0, 2.0, 100 + 3 * offset)
        for offset in (0, 1, 10)
    ]
    warehouse_rows += [
        make_warehouse_row("b", 0, 0, 1.0, 5),
        make_warehouse_row("b", 4, 0, 0.0, None),
    ]
    assert_same_rows(
        run(dashboard.person_trend_slopes, warehouse_rows=warehouse_rows),
        [("a", 3, 3.0, 0.0), ("b", 2, None, -0.25)],
    )


def test_weekday_pattern_is_relative_to_overall_mean(run):
    warehouse_rows = [
        make_warehouse_row("a", 0, 10),
        make_warehouse_row("a", 7, 30),
        make_warehouse_row("a", 6, 80),
        make_warehouse_row("a", 1, None),
    ]
    assert_same_rows(
        run(
            dashboard.weekday_pattern,
            warehouse_rows=[*warehouse_rows, make_warehouse_row("b", 2, 0)],
        ),
        [("a", 1, 2, 20.0, 0.5), ("a", 7, 1, 80.0, 2.0), ("b", 3, 1, 0.0, None)],
    )


def test_measure_profile_counts_all_received_records(run):
    values = [(0, 1.5), (0, float("nan")), (6, None), (None, float("inf"))]
    profile_df = run(
        records.monthly_measure_profile,
        [make_record(None, None, *pair) for pair in values],
    )
    assert_same_rows(
        profile_df.where("measure LIKE 'total%'"),
        [
            (OCTOBER, "total_steps", 4, 1, 2, 2, 0.0, 6.0, 2.0, sqrt(12)),
            (OCTOBER, "total_distance", 4, 3, 0, 1, 1.5, 1.5, 1.5, None),
        ],
    )


def test_late_record_audit_assigns_each_status(run):
    activity_records = make_step_records(1, {-75: 1, 0: None, 1: 5, 2: 5, 3: 5})
    warehouse_rows = [
        make_warehouse_row("1", 0, 0, 1.0, 2000),
        make_warehouse_row("1", 0, 9),
        make_warehouse_row("1", 2, 6, 1.0, 2000),
    ]
    assert_same_rows(
        run(records.late_record_audit, activity_records, warehouse_rows),
        [
            (1, date(2016, 3, 23), "before_start", 0, 192),
            (1, day(0), "same", 2, 117),
            (1, day(1), "missing", 0, 116),
            (1, day(2), "changed", 1, 115),
        ],
    )


def test_delay_percentiles_are_not_interpolated(run):
    activity_records = [
        make_record(1, day(0), received_at=datetime(2016, 6, day_of_month))
        for day_of_month in (5, 7, 13, 14)
    ]
    assert_same_rows(
        run(records.arrival_lateness, activity_records * 2),
        [(day(0), 4, 2, 3, 1, 8, 8)],
    )


def test_load_gaps_tolerates_ten_percent_drop_in_person_count(run):
    person_counts = {0: 10, 1: 10, 2: 9, 3: 8}
    warehouse_rows = [
        make_warehouse_row(str(person_id), offset)
        for offset in person_counts
        for person_id in range(person_counts[offset])
    ]
    assert_same_rows(
        run(
            loads.warehouse_load_gaps,
            warehouse_rows=warehouse_rows + warehouse_rows[:6] + warehouse_rows[10:15],
        ),
        [
            (day(0), 10, 6, None, False, True),
            (day(1), 10, 5, 10.0, False, False),
            (day(2), 9, 0, 10.0, False, False),
            (day(3), 8, 0, 10.0, True, False),
        ],
    )


def test_format_dates_handles_timestamp_in_dst_gap(run):
    dst_gap_record = make_record(
        1, "3/5/2016", received_at=datetime(2016, 3, 13, 2, 30, 9)
    )
    formatted_df = run(
        steps.format_dates, [dst_gap_record, make_record(1, "2/30/2016")]
    ).drop("record_id")
    assert_same_rows(formatted_df, [("03/05/2016", "2016-03-05", "20160313_023009")])


@pytest.mark.parametrize(("offset", "has_rows"), [(4, False), (5, True)])
def test_batch_includes_record_on_watermark_date(run, offset, has_rows):
    result_df = run(
        steps.batch_has_rows,
        make_step_records(1, {offset: 1}),
        [make_warehouse_row("1", 5)],
    )
    assert_same_rows(result_df, [(has_rows,)])


@pytest.mark.parametrize(("offsets", "newest"), [([], []), ([3, 9, 9], [(day(9),)])])
def test_latest_date_ignores_null_dates(run, offsets, newest):
    warehouse_rows = [
        ("1", None, 0, 0.0, 0, 0, 0.0, 0),
        *(make_warehouse_row("1", offset) for offset in offsets),
    ]
    assert_same_rows(run(steps.latest_date_top1, warehouse_rows=warehouse_rows), newest)
