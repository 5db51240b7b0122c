"""DuckDB reference SQL for the final output of the streaming queries on typed records."""

from stepledger.queries.shared_sql import (
    DATED_RECORDS,
    DEDUPLICATED_WAREHOUSE_DAYS,
    MEASURES,
    PARSED_RECORDS,
    PERSON_DAYS,
    changes,
)

STREAM_DROP_REDELIVERIES = f"""
SELECT DISTINCT record_id, received_at, id, activity_date, {MEASURES} FROM activity_records
"""

STREAM_DAILY_DELTAS = f"SELECT * FROM {changes(PERSON_DAYS)}"

STREAM_PERSON_AVERAGES = f"""
SELECT id, count(*) AS records, max(date_for) AS last_date,
    avg(total_steps) AS average_daily_steps, avg(total_distance) AS average_total_distance,
    avg(calories) AS average_calories
FROM {DATED_RECORDS} GROUP BY id
"""

STREAM_SLIDING_ACTIVITY = f"""
SELECT date_for - back::INTEGER AS window_start, count(*) AS records,
    sum(total_steps)::BIGINT AS steps_sum, sum(calories)::BIGINT AS calories_sum,
    max(total_steps) AS max_steps
FROM (
    SELECT *, unnest(range(7)) AS back
    FROM (SELECT DISTINCT record_id, date_for, total_steps, calories FROM {DATED_RECORDS}))
GROUP BY window_start
"""

STREAM_SYNC_SESSIONS = f"""
WITH arrivals AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY id ORDER BY received_at)
        + INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT record_id, id, received_at, date_for FROM {PARSED_RECORDS} WHERE id IS NOT NULL))
SELECT id, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS records, count(DISTINCT date_for) AS days_covered
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY received_at) AS upload
    FROM arrivals)
GROUP BY id, upload
"""

STREAM_SILENCE_ALERTS = """
SELECT id, received_at AS last_seen,
    lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT id, received_at FROM activity_records WHERE id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM activity_records))
    > last_seen + INTERVAL 168 HOURS
"""

STREAM_BASELINE_ALERTS = f"""
WITH baselines AS (
    SELECT id AS person, sum(total_steps) AS total, count(total_steps) AS days
    FROM {DEDUPLICATED_WAREHOUSE_DAYS} GROUP BY id HAVING days >= 14 AND total > 0)
SELECT DISTINCT record_id, id, date_for, total_steps, total / days AS baseline_steps,
    CASE WHEN total_steps * days > total THEN 'high' ELSE 'low' END AS direction
FROM {DATED_RECORDS} JOIN baselines ON id::VARCHAR = person
WHERE total_steps > 0 AND (total_steps * days > 3 * total OR total_steps * days * 3 < total)
"""
