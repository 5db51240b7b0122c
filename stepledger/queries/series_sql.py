"""DuckDB reference SQL for the per-person time series queries."""

from stepledger.queries.shared_sql import PERSON_DAYS, STEP_DAYS, SUM_OF_MINUTES

_IN_ORDER = "PARTITION BY id ORDER BY date_for"

TRACKING_COVERAGE = f"""
SELECT id, min(date_for) AS first_date, max(date_for) AS last_date, count(*) AS recorded_days,
    count(*) FILTER (gap > 0) AS gaps,
    max(date_for) - min(date_for) + 1 - count(*) AS missing_days,
    coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (total_steps = 0) AS idle_days
FROM (SELECT *, date_for - lag(date_for) OVER ({_IN_ORDER}) - 1 AS gap FROM {PERSON_DAYS})
GROUP BY id
"""

WEEKLY_DELTAS = f"""
WITH weeks AS (
    SELECT id, date_trunc('week', date_for)::DATE AS week_start, count(*) AS recorded_days,
        sum(total_steps)::BIGINT AS steps_sum, sum(total_distance) AS distance_sum,
        sum(calories)::BIGINT AS calories_sum
    FROM {PERSON_DAYS} GROUP BY ALL)
SELECT this.*, this.steps_sum - prior.steps_sum AS steps_diff,
    this.distance_sum - prior.distance_sum AS distance_diff,
    this.calories_sum - prior.calories_sum AS calories_diff
FROM weeks AS this LEFT JOIN weeks AS prior
    ON prior.id = this.id AND prior.week_start = this.week_start - 7
"""

INTERPOLATE_MISSING_DAYS = f"""
WITH observed AS (
    SELECT *, lead(date_for) OVER ({_IN_ORDER}) - date_for AS span,
        lead(total_steps) OVER ({_IN_ORDER})::DOUBLE - total_steps AS rise
    FROM {STEP_DAYS}),
days AS (
    SELECT id, date_for, total_steps::DOUBLE AS steps, false AS interpolated FROM observed
    UNION ALL
    SELECT id, date_for + ahead::INTEGER, total_steps + rise * ahead / span, true
    FROM (SELECT *, unnest(range(1, span)) AS ahead FROM observed WHERE span <= 8))
SELECT this.*, this.steps - prior.steps AS steps_diff
FROM days AS this LEFT JOIN days AS prior
    ON prior.id = this.id AND prior.date_for = this.date_for - 1
"""

ROLLING_AVERAGES = f"""
SELECT id, date_for, count(*) OVER short AS days_7, count(*) OVER long AS days_28,
    avg(total_steps) OVER short AS steps_7, avg(total_steps) OVER long AS steps_28,
    avg(total_distance) OVER short AS distance_7, avg(total_distance) OVER long AS distance_28,
    avg(calories) OVER short AS calories_7, avg(calories) OVER long AS calories_28
FROM {PERSON_DAYS}
WINDOW short AS ({_IN_ORDER} RANGE INTERVAL 6 DAYS PRECEDING),
    long AS ({_IN_ORDER} RANGE INTERVAL 27 DAYS PRECEDING)
"""

RUNNING_TOTALS_AND_BESTS = f"""
SELECT id, date_for, sum(coalesce(total_steps, 0)) OVER so_far::BIGINT AS steps_to_date,
    sum(coalesce(total_distance, 0)) OVER so_far AS distance_to_date,
    max(total_steps) OVER so_far AS best_steps,
    coalesce(total_steps > max(total_steps) OVER earlier, false) AS new_best
FROM {PERSON_DAYS}
WINDOW so_far AS ({_IN_ORDER}),
    earlier AS ({_IN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

STEP_GOAL_STREAKS = f"""
WITH goal_days AS (
    SELECT *, date_for - 1 IS DISTINCT FROM lag(date_for) OVER ({_IN_ORDER}) AS opens
    FROM {STEP_DAYS} WHERE total_steps >= 10000),
streaks AS (
    SELECT id, min(date_for) AS start_date, max(date_for) AS end_date, count(*) AS streak_days,
        sum(total_steps)::BIGINT AS steps_sum
    FROM (SELECT *, count(*) FILTER (opens) OVER ({_IN_ORDER}) AS streak FROM goal_days)
    GROUP BY id, streak)
SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY streak_days DESC, start_date) = 1 AS is_longest
FROM streaks
"""

STEP_ANOMALIES = f"""
SELECT id, date_for, total_steps, count(*) OVER baseline AS baseline_days,
    avg(total_steps) OVER baseline AS baseline_mean,
    (total_steps - baseline_mean) / stddev_samp(total_steps) OVER baseline AS z_score
FROM {STEP_DAYS}
WINDOW baseline AS ({_IN_ORDER}
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 14 AND abs(z_score) > 3
    AND min(total_steps) OVER baseline < max(total_steps) OVER baseline
"""

STEP_LEVEL_SHIFTS = f"""
WITH cuts AS (
    SELECT id, date_for AS shift_date,
        count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
        avg(total_steps) OVER earlier AS mean_before, avg(total_steps) OVER later AS mean_after,
        sum(total_steps) OVER earlier * days_after - sum(total_steps) OVER later * days_before
            AS contrast
    FROM {STEP_DAYS}
    WINDOW earlier AS ({_IN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS ({_IN_ORDER} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT id, shift_date, mean_before, mean_after
FROM cuts WHERE days_before >= 14 AND days_after >= 14
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    contrast * contrast // (days_before * days_after) DESC,
    contrast * contrast % (days_before * days_after) / (days_before * days_after) DESC,
    shift_date) = 1
"""

PERSON_SCORECARD = f"""
SELECT id, count(*) AS recorded_days, avg(total_steps) AS mean_steps,
    count(*) FILTER (change > 0) AS rises, count(*) FILTER (change < 0) AS falls,
    avg(abs(change)) AS mean_abs_change,
    avg(100 * ({SUM_OF_MINUTES} - sedentary_minutes) / nullif({SUM_OF_MINUTES}, 0))
        AS mean_active_percentage
FROM (
    SELECT *, total_steps::BIGINT - lag(total_steps) OVER ({_IN_ORDER}) AS change
    FROM {PERSON_DAYS})
GROUP BY id
"""

SMOOTHED_STEP_LOAD = f"""
SELECT id, date_for,
    list_reduce(history, lambda level, steps: 2 / 8 * steps + (1 - 2 / 8) * level) AS fast_level,
    list_reduce(history, lambda level, steps: 2 / 29 * steps + (1 - 2 / 29) * level) AS slow_level,
    CASE WHEN slow_level > 0 THEN fast_level / slow_level END AS load_ratio
FROM (SELECT *, list(total_steps::DOUBLE) OVER ({_IN_ORDER}) AS history FROM {STEP_DAYS})
"""
