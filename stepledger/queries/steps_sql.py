"""DuckDB reference SQL for the individual load pipeline steps."""

from stepledger.queries.records_sql import DAILY_DELTAS, PERSON_AVERAGES
from stepledger.queries.shared_sql import (
    DATED_RECORDS,
    FILLED_TOTALS,
    MEASURES,
    MAX_STORED_DATE,
    PARSED_RECORDS,
    SUM_OF_MINUTES,
    WATERMARK,
    changes,
    records_since_sql,
    nullable_deltas_sql,
)

SCAN_LANDING_TREE = (
    "SELECT file_path, octet_length(file_bytes) AS size_bytes FROM landing_files"
)

SCAN_WAREHOUSE_TABLE = "SELECT * FROM warehouse_days"

CREATE_TARGET_TABLE = SCAN_WAREHOUSE_TABLE

FILTER_REQUIRED_FIELD = f"""
SELECT id, activity_date, {MEASURES} FROM activity_records WHERE activity_date IS NOT NULL
"""

FILTER_SINCE_WATERMARK = f"""
SELECT id, date_for, {MEASURES} FROM {PARSED_RECORDS} WHERE date_for >= {WATERMARK}
"""

FILTER_DROP_BOUNDARY = f"""
SELECT * FROM {changes(records_since_sql(WATERMARK))} WHERE date_for IS DISTINCT FROM {MAX_STORED_DATE}
"""

SINK_CSV = DAILY_DELTAS

SINK_RUN_ARCHIVE = f"SELECT * REPLACE (id::VARCHAR AS id) FROM ({FILTER_DROP_BOUNDARY})"

SINK_WAREHOUSE_APPEND = f"{SCAN_WAREHOUSE_TABLE} UNION ALL {SINK_RUN_ARCHIVE}"

BATCH_HAS_ROWS = f"SELECT EXISTS ({FILTER_SINCE_WATERMARK}) AS has_rows"

LATEST_DATE_TOP1 = (
    "SELECT max(date_for) AS date_for FROM warehouse_days HAVING count(date_for) > 0"
)

PARSE_ACTIVITY_DATE = f"SELECT record_id, activity_date, date_for FROM {PARSED_RECORDS}"

FORMAT_DATES = f"""
SELECT record_id, strftime(date_for, '%m/%d/%Y') AS watermark_text,
    strftime(date_for, '%Y-%m-%d') AS load_date_text,
    strftime(received_at, '%Y%m%d_%H%M%S') AS run_stamp
FROM {DATED_RECORDS}
"""

RENAME_DATE_COLUMN = f"SELECT id, date_for, {MEASURES} FROM {PARSED_RECORDS}"

PROJECT_MEASURES = (
    f"SELECT id, date_for, total_steps, total_distance, calories FROM {DATED_RECORDS}"
)

FILL_NUMERIC_NULLS = f"SELECT id, date_for, {FILLED_TOTALS} FROM {DATED_RECORDS}"

LAG_DELTAS = f"SELECT * FROM {nullable_deltas_sql(DATED_RECORDS)}"

TOTAL_MINUTES = (
    f"SELECT id, date_for, {SUM_OF_MINUTES} AS total_minutes FROM {DATED_RECORDS}"
)

ENTITY_AVERAGES = PERSON_AVERAGES

ENTITY_LEADERBOARD = f"""
{PERSON_AVERAGES} ORDER BY average_daily_steps DESC NULLS LAST, id NULLS LAST
"""
