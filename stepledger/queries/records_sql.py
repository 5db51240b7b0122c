"""DuckDB reference SQL for the queries on typed records."""

from stepledger.queries.shared_sql import (
    DATED_RECORDS,
    FILLED_TOTALS,
    MEASURES,
    MINUTES,
    MAX_STORED_DATE,
    PARSED_RECORDS,
    PERCENTAGES,
    PERSON_DAYS,
    START,
    SUM_OF_MINUTES,
    changes,
    rounded_mean_sql,
)

DAILY_DELTAS = f"SELECT * FROM {changes(DATED_RECORDS)}"

INTENSITY_SHARES = f"""
SELECT id, date_for, {SUM_OF_MINUTES} AS total_minutes, {PERCENTAGES} FROM {DATED_RECORDS}
"""

PERSON_AVERAGES = f"""
SELECT id, {rounded_mean_sql("total_steps")} AS average_daily_steps,
    sign(avg(total_distance)) * floor(abs(avg(total_distance)) * 1000 + 0.500001) / 1000
        AS average_total_distance,
    {rounded_mean_sql("calories")} AS average_calories
FROM {DATED_RECORDS} GROUP BY id
"""

PERSON_LEADERBOARD = f"""
SELECT *, row_number() OVER (
    ORDER BY average_daily_steps DESC NULLS LAST, id NULLS LAST) AS position
FROM ({PERSON_AVERAGES})
"""

PLAUSIBILITY_SCREEN = f"""
SELECT DISTINCT * FROM (
    SELECT record_id, unnest([
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN date_for IS NULL THEN 'bad_date' END,
        CASE WHEN date_for < {START} THEN 'before_start' END,
        CASE WHEN date_for > received_at::DATE THEN 'future_date' END,
        CASE WHEN NOT isfinite(total_distance) THEN 'not_finite' END,
        CASE WHEN list_min([{MEASURES}]) < 0 THEN 'negative' END,
        CASE WHEN list_sum([{MINUTES}]) > 1440 THEN 'over_full_day' END,
        CASE WHEN total_steps > 0 AND total_distance = 0 THEN 'steps_without_distance' END
    ]) AS rule_name, id
    FROM {PARSED_RECORDS})
WHERE rule_name IS NOT NULL
"""

MONTHLY_MEASURE_PROFILE = f"""
WITH cells AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start, measure,
        CASE WHEN isfinite(cell) THEN cell END AS known
    FROM activity_records UNPIVOT INCLUDE NULLS (cell FOR measure IN ({MEASURES})))
SELECT month_start, measure, count(*) AS row_count, count(*) - count(known) AS missing,
    count(*) FILTER (known = 0) AS zeros, count(DISTINCT known) AS distinct_values,
    min(known) AS min_value, max(known) AS max_value, avg(known) AS mean_value,
    stddev_samp(known) AS std_dev
FROM cells GROUP BY month_start, measure
"""

LATEST_PERSON_DAYS = f"""
SELECT id, date_for, record_id, {MEASURES},
    count(DISTINCT record_id) OVER day AS versions,
    count(DISTINCT ({MEASURES})) OVER day > 1 AS conflicting
FROM {PARSED_RECORDS} WHERE id IS NOT NULL AND date_for IS NOT NULL
WINDOW day AS (PARTITION BY id, date_for)
QUALIFY row_number() OVER (day ORDER BY received_at DESC, record_id DESC) = 1
"""

RECORD_REVISION_HISTORY = f"""
WITH deliveries AS (
    SELECT DISTINCT id, date_for, received_at, record_id, total_steps, total_distance, calories
    FROM {DATED_RECORDS} WHERE id IS NOT NULL),
openers AS (
    SELECT * FROM deliveries
    WINDOW day AS (PARTITION BY id, date_for ORDER BY received_at, record_id)
    QUALIFY row_number() OVER day = 1
        OR total_steps IS DISTINCT FROM lag(total_steps) OVER day
        OR total_distance IS DISTINCT FROM lag(total_distance) OVER day
        OR calories IS DISTINCT FROM lag(calories) OVER day)
SELECT id, date_for, row_number() OVER day AS version, total_steps, total_distance, calories,
    received_at AS valid_from, lead(received_at) OVER day AS valid_to
FROM openers WINDOW day AS (PARTITION BY id, date_for ORDER BY received_at, record_id)
"""

LATE_RECORD_AUDIT = f"""
WITH source AS (
    SELECT id, date_for, received_at, {FILLED_TOTALS}
    FROM {PERSON_DAYS} WHERE date_for <= {MAX_STORED_DATE}),
stored AS (SELECT id, date_for, {FILLED_TOTALS} FROM warehouse_days)
SELECT source.id, source.date_for,
    CASE WHEN source.date_for < {START} THEN 'before_start'
        WHEN count(stored.id) = 0 THEN 'missing'
        WHEN bool_or(stored.total_steps = source.total_steps
            AND stored.total_distance = source.total_distance
            AND stored.calories = source.calories) THEN 'same'
        ELSE 'changed' END AS status,
    count(stored.id) AS stored_rows,
    (received_at::DATE - source.date_for)::INTEGER AS days_late
FROM source LEFT JOIN stored
    ON stored.id = source.id::VARCHAR AND stored.date_for = source.date_for
GROUP BY source.id, source.date_for, received_at
"""

ARRIVAL_LATENESS = f"""
SELECT date_for, count(*) AS records,
    count(*) FILTER (delay <= 1) AS by_next_day, count(*) FILTER (delay <= 7) AS by_next_week,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM (
    SELECT DISTINCT record_id, date_for, (received_at::DATE - date_for)::INTEGER AS delay
    FROM {DATED_RECORDS})
GROUP BY date_for
"""
