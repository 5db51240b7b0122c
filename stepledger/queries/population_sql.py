"""DuckDB reference SQL for the population-level queries."""

from stepledger.queries.shared_sql import (
    MEASURES,
    PERCENTAGES,
    PERSON_DAYS,
    START,
    STEP_DAYS,
    SUM_OF_MINUTES,
    records_since_sql,
    rounded_mean_sql,
)

MONTHLY_LEADERBOARD_MOVES = f"""
WITH months AS (
    SELECT date_trunc('month', date_for)::DATE AS month_start, id,
        {rounded_mean_sql("total_steps")} AS average_daily_steps
    FROM {STEP_DAYS} GROUP BY ALL),
placed AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY average_daily_steps DESC) AS place
    FROM months)
SELECT this.*, prior.place AS previous_place, prior.place - this.place AS places_gained
FROM placed AS this LEFT JOIN placed AS prior
    ON prior.id = this.id AND prior.month_start + INTERVAL 1 MONTH = this.month_start
"""

DAILY_PEER_PERCENTILES = f"""
SELECT id, date_for, total_steps, count(*) OVER day - 1 AS peers,
    100 * (rank() OVER (day ORDER BY total_steps) - 1) / nullif(peers, 0) AS percent_below
FROM {STEP_DAYS} WINDOW day AS (PARTITION BY date_for)
"""

INTENSITY_MIX_ROLLUP = f"""
WITH sums AS (
    SELECT ['person_month', 'person', 'month', 'all'][grouping(id, month_start) + 1] AS grain,
        id, month_start, count(*) AS recorded_days, sum({SUM_OF_MINUTES})::BIGINT AS total_minutes,
        sum(very_active_minutes) AS very_active_minutes,
        sum(fairly_active_minutes) AS fairly_active_minutes,
        sum(lightly_active_minutes) AS lightly_active_minutes,
        sum(sedentary_minutes) AS sedentary_minutes
    FROM (SELECT *, date_trunc('month', date_for)::DATE AS month_start FROM {PERSON_DAYS})
    WHERE {SUM_OF_MINUTES} IS NOT NULL
    GROUP BY CUBE (id, month_start) HAVING count(*) > 0)
SELECT grain, id, month_start, recorded_days, total_minutes, {PERCENTAGES} FROM sums
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT id, date_trunc('week', date_for)::DATE AS week,
        date_trunc('week', min(date_for) OVER (PARTITION BY id))::DATE AS cohort_week
    FROM {records_since_sql(START)} WHERE id IS NOT NULL),
cohorts AS (SELECT cohort_week, count(DISTINCT id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(*) AS active_people, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

ACTIVITY_LEVEL_TRANSITIONS = f"""
WITH days AS (
    SELECT id, date_for, CASE WHEN total_steps IS NULL THEN 'unknown'
        WHEN total_steps < 5000 THEN 'low' WHEN total_steps < 10000 THEN 'medium'
        ELSE 'high' END AS level
    FROM {PERSON_DAYS})
SELECT prior.level AS from_level, this.level AS to_level, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY prior.level) AS probability
FROM days AS this JOIN days AS prior ON prior.id = this.id AND prior.date_for = this.date_for - 1
GROUP BY prior.level, this.level
"""

MEASURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest(string_split('{MEASURES}', ', ')) AS name),
cells AS (
    SELECT id, date_for, name, cell FROM {PERSON_DAYS} UNPIVOT (cell FOR name IN ({MEASURES}))),
days AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.cell AS x, b.cell AS y,
        CASE WHEN min(x) OVER own < max(x) OVER own THEN x - avg(x) OVER own ELSE 0 END AS dx,
        CASE WHEN min(y) OVER own < max(y) OVER own THEN y - avg(y) OVER own ELSE 0 END AS dy
    FROM cells AS a JOIN cells AS b USING (id, date_for) WHERE a.name < b.name
    WINDOW own AS (PARTITION BY id, a.name, b.name))
SELECT a.name AS measure_a, b.name AS measure_b, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN min(dx) < max(dx) AND min(dy) < max(dy) THEN corr(dx, dy) END
        AS within_person_correlation
FROM names AS a JOIN names AS b ON a.name < b.name
LEFT JOIN days ON days.measure_a = a.name AND days.measure_b = b.name
GROUP BY a.name, b.name
"""
