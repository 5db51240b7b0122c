"""DuckDB SQL fragments shared by the reference queries."""

START = "DATE '2016-03-24'"

MAX_STORED_DATE = "(SELECT max(date_for) FROM warehouse_days)"
WATERMARK = f"coalesce({MAX_STORED_DATE}, {START})"

MINUTES = "very_active_minutes, fairly_active_minutes, lightly_active_minutes, sedentary_minutes"
MEASURES = f"total_steps, total_distance, calories, {MINUTES}"

SUM_OF_MINUTES = """(very_active_minutes::BIGINT + fairly_active_minutes
    + lightly_active_minutes + sedentary_minutes)"""

PERCENTAGES = """
    very_active_minutes / nullif(total_minutes, 0) * 100 AS very_active_percentage,
    fairly_active_minutes / nullif(total_minutes, 0) * 100 AS fairly_active_percentage,
    lightly_active_minutes / nullif(total_minutes, 0) * 100 AS lightly_active_percentage,
    sedentary_minutes / nullif(total_minutes, 0) * 100 AS sedentary_percentage"""

FINITE_DISTANCE = "CASE WHEN isfinite(total_distance) THEN total_distance END"

# All records, with activity_date parsed into date_for (null if invalid).
PARSED_RECORDS = """(
    SELECT *, CASE
        WHEN regexp_full_match(activity_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND activity_date NOT LIKE '%/0000'
        THEN try_strptime(activity_date, '%m/%d/%Y')::DATE END AS date_for
    FROM activity_records)"""

DATED_RECORDS = f"""(
    SELECT * REPLACE ({FINITE_DISTANCE} AS total_distance)
    FROM {PARSED_RECORDS} WHERE date_for IS NOT NULL)"""

PERSON_DAYS = f"""(
    SELECT * FROM {DATED_RECORDS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, date_for ORDER BY received_at DESC, record_id DESC) = 1)"""

STEP_DAYS = f"(SELECT id, date_for, total_steps FROM {PERSON_DAYS} WHERE total_steps IS NOT NULL)"

DEDUPLICATED_WAREHOUSE_DAYS = f"""(
    SELECT id, date_for, max(total_steps) AS total_steps,
        max({FINITE_DISTANCE}) AS total_distance, max(calories) AS calories
    FROM warehouse_days WHERE id IS NOT NULL AND date_for IS NOT NULL
    GROUP BY id, date_for)"""

FILLED_TOTALS = f"""coalesce(total_steps, 0) AS total_steps,
    coalesce({FINITE_DISTANCE}, 0) AS total_distance, coalesce(calories, 0) AS calories"""


def nullable_deltas_sql(relation: str) -> str:
    """Build a subquery of totals and deltas from each id's previous row, preserving null totals."""
    return f"""(
    SELECT id, date_for, total_steps, total_distance, calories,
        coalesce(TRY_CAST(steps_change AS INTEGER), 0) AS total_steps_diff,
        CASE WHEN isfinite(distance_change) THEN distance_change ELSE 0 END AS total_distance_diff,
        coalesce(TRY_CAST(calories_change AS INTEGER), 0) AS calories_diff
    FROM (
        SELECT *,
            total_steps::BIGINT - lag(total_steps) OVER series AS steps_change,
            total_distance - lag(total_distance) OVER series AS distance_change,
            calories::BIGINT - lag(calories) OVER series AS calories_change
        FROM {relation}
        WINDOW series AS (PARTITION BY id ORDER BY date_for, total_steps NULLS FIRST,
            total_distance NULLS FIRST, calories NULLS FIRST)))"""


def changes(relation: str) -> str:
    """Build the ``nullable_deltas_sql`` subquery with missing totals filled with 0."""
    return f"(SELECT * REPLACE ({FILLED_TOTALS}) FROM {nullable_deltas_sql(relation)})"


def warehouse_deltas_sql(relation: str) -> str:
    """Build the ``changes`` subquery with ``id`` cast to a string."""
    return f"(SELECT * REPLACE (id::VARCHAR AS id) FROM {changes(relation)})"


def records_since_sql(start_date: str) -> str:
    """Build a subquery of records dated on or after the SQL expression ``start_date``."""
    return f"(SELECT * FROM {DATED_RECORDS} WHERE date_for >= {start_date})"


def rounded_mean_sql(column: str) -> str:
    """Build the exact mean of an integer column, rounded half away from zero to three decimals."""
    total = f"sum({column})"
    count = f"count({column})"
    return f"(sign({total}) * ((2000 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 1000"
