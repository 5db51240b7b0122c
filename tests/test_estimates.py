"""Tests that sketch estimates and sampling stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, explode, lit, sequence, when

from stepledger.analytics import estimates as sketches
from stepledger.queries import estimates
from stepledger.queries.shared_sql import DATED_RECORDS, MEASURES
from stepledger.schemas import TOTALS
from tests.support.builders import day, make_record, make_records_df
from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows


def make_people_df(spark, count):
    """Build a DataFrame with one record for each ID from 0 to ``count - 1``."""
    template_df = make_records_df(spark, [make_record(0, day(0))])
    people_df = template_df.withColumn("id", explode(sequence(lit(0), lit(count - 1))))
    return people_df.withColumn("id", col("id").cast("bigint")).repartition(8)


def test_active_people_estimates_are_within_five_percent(result_of, data_dir):
    sql = f"SELECT date_for, list(DISTINCT id) FROM {DATED_RECORDS} WHERE id IS NOT NULL GROUP BY ALL"
    ids_by_date = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    rows = collect_rows(result_of(estimates.approx_active_people))
    assert sorted(row[0] for row in rows) == sorted(ids_by_date)
    for end_date, *counts in rows:
        for window_days, estimate in zip((1, 7, 28), counts, strict=True):
            window_ids = (
                ids
                for date, ids in ids_by_date.items()
                if 0 <= (end_date - date).days < window_days
            )
            exact_count = len(set().union(*window_ids))
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_active_people_estimate_is_accurate_at_high_cardinality(spark):
    (row,) = sketches.active_people(make_people_df(spark, 200_000)).collect()
    assert abs(row.people_28 - 200_000) <= 0.03 * 200_000


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    result_of, data_dir
):
    sql = f"""
        SELECT date_trunc('week', date_for)::DATE, measure, list(cell ORDER BY cell)
        FROM {DATED_RECORDS} UNPIVOT (cell FOR measure IN ({", ".join(TOTALS)})) GROUP BY ALL"""
    groups = {
        (week, measure): values
        for week, measure, values in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    rows = collect_rows(result_of(estimates.approx_measure_quantiles))
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for week, measure, count, *quantiles in rows:
        for probability, quantile in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            values = groups[week, measure]
            lower_rank = bisect_left(values, quantile)
            upper_rank = bisect_right(values, quantile)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.01) * count
                and upper_rank >= (probability - 0.01) * count
            )


def test_shared_accounts_are_found_with_exact_counts(result_of, data_dir):
    sql = """
        SELECT id, count(*) FROM activity_records WHERE id IS NOT NULL GROUP BY id
        HAVING 100 * count(*) >= (SELECT count(id) FROM activity_records)"""
    expected = connect_duckdb(data_dir).sql(sql).fetchall()
    assert_same_rows(result_of(estimates.approx_shared_accounts), expected)


def test_shared_accounts_one_percent_threshold_is_inclusive(spark):
    id_col = col("id")
    records_df = make_people_df(spark, 100_000).withColumn(
        "id", when(id_col < 1000, -1).when(id_col < 1999, -2).otherwise(id_col)
    )
    assert collect_rows(sketches.shared_accounts(records_df)) == [(-1, 1000)]


def test_sample_includes_all_records_for_sampled_ids(result_of, data_dir):
    rows = collect_rows(result_of(estimates.sample_people))
    sampled_ids = {row[1] for row in rows}
    sql = f"SELECT record_id, id, activity_date, {MEASURES} FROM activity_records"
    assert None not in sampled_ids
    assert_same_rows(
        rows,
        [
            r
            for r in connect_duckdb(data_dir).sql(sql).fetchall()
            if r[1] in sampled_ids
        ],
    )


def test_sample_is_ten_percent_and_stable_when_people_are_added(spark):
    small_sample, large_sample = (
        {
            row.id
            for row in sketches.sample_people(make_people_df(spark, count)).collect()
        }
        for count in (1000, 50_000)
    )
    assert abs(len(large_sample) - 5000) <= 1.2 * math.sqrt(50_000)
    assert small_sample == {person_id for person_id in large_sample if person_id < 1000}
