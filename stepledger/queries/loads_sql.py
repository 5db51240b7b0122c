"""DuckDB SQL reference implementations of the load and maintenance queries."""

from stepledger.queries.shared_sql import (
    DATED_RECORDS,
    FILLED_TOTALS,
    MAX_STORED_DATE,
    PERSON_DAYS,
    START,
    WATERMARK,
    changes,
    records_since_sql,
    warehouse_deltas_sql,
)

_WHOLE_HISTORY = warehouse_deltas_sql(records_since_sql(START))

# Deduplicate by id and date, keeping the row with the highest totals. Missing totals become 0.
_GREATEST_STORED = f"""(
    SELECT *, count(*) OVER (PARTITION BY id, date_for) AS stored_rows
    FROM (
        SELECT id, date_for, {FILLED_TOTALS} FROM warehouse_days
        WHERE id IS NOT NULL AND date_for IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id, date_for
        ORDER BY total_steps DESC, total_distance DESC, calories DESC) = 1)"""

HIGH_WATERMARK = f"""
SELECT {MAX_STORED_DATE} AS latest_date, {WATERMARK} AS watermark,
    strftime({WATERMARK}, '%m/%d/%Y') AS watermark_text
"""

INITIAL_LOAD = f"SELECT * FROM {_WHOLE_HISTORY}"

INCREMENTAL_LOAD_KEEP_BOUNDARY = (
    f"SELECT * FROM {warehouse_deltas_sql(records_since_sql(WATERMARK))}"
)

INCREMENTAL_LOAD_EXACT = f"""
SELECT * FROM {_WHOLE_HISTORY} WHERE coalesce(date_for > {MAX_STORED_DATE}, true)
"""

INCREMENTAL_LOAD_PER_PERSON = f"""
SELECT history.* FROM {_WHOLE_HISTORY} AS history
LEFT JOIN (SELECT id, max(date_for) AS newest FROM warehouse_days GROUP BY id) USING (id)
WHERE history.id IS NOT NULL AND coalesce(date_for > newest, true)
"""

# Use a composite id (run month, watermark, person) so deltas are computed separately per run.
CONSECUTIVE_LOADS = f"""
WITH arrived AS (SELECT *, date_trunc('month', received_at)::DATE AS arrival FROM {DATED_RECORDS}),
runs AS (
    SELECT arrival AS run_month,
        max(max(date_for) FILTER (date_for >= {START})) OVER (
            ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM arrived GROUP BY arrival),
used AS (
    SELECT arrived.* REPLACE (struct_pack(run_month, newest, person := id) AS id)
    FROM runs JOIN arrived ON arrival <= run_month AND date_for >= coalesce(newest, {START}))
SELECT id.run_month AS run_month, * REPLACE (id.person::VARCHAR AS id)
FROM {changes("used")} WHERE coalesce(date_for > id.newest, true)
"""

UPSERT_LATE_RECORDS = f"""
WITH incoming AS (
    SELECT id::VARCHAR AS id, date_for, total_steps, total_distance, calories
    FROM {PERSON_DAYS} WHERE date_for >= {START}),
stored AS {_GREATEST_STORED},
merged AS (
    SELECT incoming.*, CASE WHEN stored_rows > 0 THEN 'updated' ELSE 'inserted' END AS action
    FROM incoming LEFT JOIN stored USING (id, date_for)
    UNION ALL
    SELECT * EXCLUDE (stored_rows), 'kept' FROM stored ANTI JOIN incoming USING (id, date_for))
SELECT changed.*, action FROM {changes("merged")} AS changed JOIN merged USING (id, date_for)
"""

_BACKFILLED = "date_for BETWEEN DATE '2016-05-15' AND DATE '2016-06-30'"

BACKFILL_DATE_RANGE = f"""
SELECT * FROM {_WHOLE_HISTORY} WHERE {_BACKFILLED}
UNION ALL
SELECT * FROM warehouse_days WHERE date_for IS NULL OR NOT {_BACKFILLED}
"""

REPAIR_WAREHOUSE = f"""
WITH greatest_rows AS {_GREATEST_STORED},
repaired AS (
    SELECT changed.*, stored_rows
    FROM {changes("greatest_rows")} AS changed JOIN greatest_rows USING (id, date_for))
SELECT * FROM repaired EXCEPT SELECT *, 1 FROM warehouse_days
"""

EXPORT_WAREHOUSE_TABLE = """
SELECT date_for, count(*) AS row_count, count(DISTINCT id) AS people,
    sum(total_steps)::BIGINT AS steps_sum,
    sum(total_distance) FILTER (isfinite(total_distance)) AS distance_sum,
    sum(calories)::BIGINT AS calories_sum
FROM warehouse_days GROUP BY date_for
"""

WAREHOUSE_LOAD_GAPS = """
WITH dates AS (
    SELECT date_for, count(*) AS people, count(*) FILTER (stored > 1) AS repeated_people
    FROM (
        SELECT id, date_for, count(*) AS stored FROM warehouse_days
        WHERE id IS NOT NULL AND date_for IS NOT NULL GROUP BY ALL)
    GROUP BY date_for)
SELECT *,
    median(people::DOUBLE) OVER (ORDER BY date_for
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS usual_people,
    coalesce(10 * people < 9 * usual_people, false) AS is_short,
    2 * repeated_people > people AS is_repeated
FROM dates
"""
