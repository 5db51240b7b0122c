"""Schemas for activity records and the warehouse table."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple


class Field(NamedTuple):
    """A record field: its name in files, its column name and its Spark data type."""

    key: str
    column: str
    kind: str


# Start date for the initial load into an empty warehouse.
START_DATE = date(2016, 3, 24)

# File name of a tracker export, which contains a JSON array of records.
EXPORT_FILE_NAME = "daily-activity.json"

# Raw record fields, with the names used in JSON exports and CSV hand-offs.
RECORD_FIELDS = (
    Field("Id", "id", "bigint"),
    Field("ActivityDate", "activity_date", "string"),
    Field("TotalSteps", "total_steps", "int"),
    Field("TotalDistance", "total_distance", "double"),
    Field("Calories", "calories", "int"),
    Field("VeryActiveMinutes", "very_active_minutes", "int"),
    Field("FairlyActiveMinutes", "fairly_active_minutes", "int"),
    Field("LightlyActiveMinutes", "lightly_active_minutes", "int"),
    Field("SedentaryMinutes", "sedentary_minutes", "int"),
)

# Warehouse columns in load order, with the names used in output files and databases.
WAREHOUSE_FIELDS = (
    Field("Id", "id", "string"),
    Field("dateFor", "date_for", "date"),
    Field("TotalSteps", "total_steps", "int"),
    Field("TotalDistance", "total_distance", "double"),
    Field("Calories", "calories", "int"),
    Field("TotalStepsDiff", "total_steps_diff", "int"),
    Field("TotalDistanceDiff", "total_distance_diff", "double"),
    Field("CaloriesDiff", "calories_diff", "int"),
)

# Output columns for daily deltas: the warehouse columns with a numeric id.
CHANGE_FIELDS = (Field("Id", "id", "bigint"), *WAREHOUSE_FIELDS[1:])

# Output columns for intensity percentages.
PERCENTAGE_FIELDS = (
    Field("Id", "id", "bigint"),
    Field("ActivityDate", "date_for", "date"),
    Field("VeryActivePercentage", "very_active_percentage", "double"),
    Field("FairlyActivePercentage", "fairly_active_percentage", "double"),
    Field("LightlyActivePercentage", "lightly_active_percentage", "double"),
    Field("SedentaryPercentage", "sedentary_percentage", "double"),
)

NUMBER_FIELDS = tuple(field for field in RECORD_FIELDS if field.kind != "string")
RECORD_COLUMNS = tuple(field.column for field in RECORD_FIELDS)
WAREHOUSE_COLUMNS = tuple(field.column for field in WAREHOUSE_FIELDS)

TOTALS = ("total_steps", "total_distance", "calories")
DIFFS = tuple(f"{name}_diff" for name in TOTALS)
ACTIVE_MINUTES = (
    "very_active_minutes",
    "fairly_active_minutes",
    "lightly_active_minutes",
)
MINUTES = (*ACTIVE_MINUTES, "sedentary_minutes")
MEASURES = TOTALS + MINUTES

MINUTES_PER_DAY = 1440
STEP_GOAL = 10_000

# Sentinel value a tracker reports when its step counter overflows.
STEP_COUNTER_LIMIT = 65_535


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Build a Spark DDL schema string from the fields' column names and types."""
    return ", ".join(f"{field.column} {field.kind}" for field in fields)


WAREHOUSE_SCHEMA = to_ddl(WAREHOUSE_FIELDS)

# A typed record with its delivery metadata.
DELIVERY_SCHEMA = f"record_id bigint, received_at timestamp_ntz, {to_ddl(RECORD_FIELDS)}, other_keys string"

# A raw record from the JSON lines feed.
LINE_SCHEMA = "line_id bigint, received_at timestamp_ntz, payload string"
