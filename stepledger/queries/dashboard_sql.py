"""DuckDB SQL reference implementations of the dashboard queries."""

from stepledger.queries.shared_sql import DEDUPLICATED_WAREHOUSE_DAYS

REPORT_DAILY_LISTING = """
SELECT * FROM warehouse_days WHERE date_for BETWEEN DATE '2016-03-25' AND DATE '2016-05-12'
ORDER BY id NULLS FIRST, date_for
"""

REPORT_PERSON_TREND = """
SELECT id, date_for, calories, calories_diff, total_distance, total_distance_diff
FROM warehouse_days WHERE id = '4207315886' AND date_for IS NOT NULL ORDER BY date_for
"""

DAILY_POPULATION_SUMMARY = f"""
SELECT date_for, count(*) AS people, count(*) FILTER (total_steps >= 10000) AS goal_people,
    avg(total_steps) AS mean_steps, median(total_steps::DOUBLE) AS median_steps,
    avg(total_distance) AS mean_distance, avg(calories) AS mean_calories
FROM {DEDUPLICATED_WAREHOUSE_DAYS} GROUP BY date_for
"""

DAILY_TOP_MOVERS = """
WITH moves AS (
    SELECT date_for, CASE WHEN total_steps_diff > 0 THEN 'up' ELSE 'down' END AS direction, id,
        max(abs(total_steps_diff::BIGINT)) AS size
    FROM warehouse_days WHERE id IS NOT NULL AND date_for IS NOT NULL AND total_steps_diff <> 0
    GROUP BY ALL)
SELECT date_for, direction,
    row_number() OVER (
        PARTITION BY date_for, direction ORDER BY size DESC, id)::INTEGER AS position,
    id, CASE direction WHEN 'up' THEN size ELSE -size END::INTEGER AS total_steps_diff
FROM moves QUALIFY position <= 10
"""

PERSON_TREND_SLOPES = f"""
SELECT id, count(*) AS recorded_days,
    CASE WHEN count(calories) > 1 THEN regr_slope(calories, day) END AS calories_per_day,
    CASE WHEN count(total_distance) > 1 THEN regr_slope(total_distance, day) END AS distance_per_day
FROM (SELECT *, date_for - DATE '2016-01-01' AS day FROM {DEDUPLICATED_WAREHOUSE_DAYS}) GROUP BY id
"""

WEEKDAY_PATTERN = f"""
SELECT id, isodow(date_for)::INTEGER AS weekday_number, count(*) AS recorded_days,
    avg(total_steps) AS mean_steps, avg(total_steps) / nullif(max(overall), 0) AS weekday_index
FROM (
    SELECT *, avg(total_steps) OVER (PARTITION BY id) AS overall
    FROM {DEDUPLICATED_WAREHOUSE_DAYS} WHERE total_steps IS NOT NULL)
GROUP BY id, weekday_number
"""
