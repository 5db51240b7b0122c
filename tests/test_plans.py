"""Test that physical plans retain the optimizations needed for large inputs."""

import re

import pytest

from stepledger.queries import dashboard, files, records, series


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (records.intensity_shares, 0),
        (records.daily_deltas, 1),
        (series.interpolate_missing_days, 2),
        (series.person_scorecard, 2),
        (series.rolling_averages, 2),
        (series.smoothed_step_load, 2),
        (series.step_goal_streaks, 2),
        (series.step_level_shifts, 2),
        (series.weekly_deltas, 2),
        (files.source_file_gate, 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_scan_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(series.step_anomalies)
    )
    assert re.findall(r"(\w+):", read_schema) == [
        *("record_id", "received_at", "id", "activity_date", "total_steps")
    ]


def test_report_filters_are_pushed_down(plan_of):
    assert "EqualTo(id,4207315886)" in plan_of(dashboard.report_person_trend)
    assert "LessThanOrEqual(date_for,2016-05-12)" in plan_of(
        dashboard.report_daily_listing
    )


def test_top_movers_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(dashboard.daily_top_movers)
    )
