"""Date parsing and formatting, independent of the session time zone and parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    replace,
    struct,
    substring_index,
    timestamp_add,
    to_csv,
    trunc,
    when,
)

# Output formats for watermarks, run timestamps and load dates.
WATERMARK_FORMAT = "MM/dd/yyyy"
RUN_STAMP_FORMAT = "yyyyMMdd_HHmmss"
LOAD_DATE_FORMAT = "yyyy-MM-dd"

_EPOCH = "1970-01-01"
_YEAR = "(?!0000)[0-9]{4}"
_ACTIVITY_DATE = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}\z"
_LOAD_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_RUN_STAMP = (
    rf"\A({_YEAR})([0-9]{{2}})([0-9]{{2}})_([0-9]{{2}})([0-9]{{2}})([0-9]{{2}})\z"
)


def parse_activity_date(text: Column) -> Column:
    """Parse a month/day/year string, zero-padded or not, as a date; null if invalid."""
    year = substring_index(text, "/", -1)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return when(
        text.rlike(_ACTIVITY_DATE), concat_ws("-", year, month_day).try_cast("date")
    )


def parse_load_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date; null if invalid."""
    return when(text.rlike(_LOAD_DATE), text.try_cast("date"))


def parse_run_stamp(text: Column) -> Column:
    """Parse a YYYYMMDD_HHMMSS string as a ``timestamp_ntz``; null if invalid."""
    iso_text = regexp_replace(text, _RUN_STAMP, "$1-$2-$3 $4:$5:$6")
    return when(text.rlike(_RUN_STAMP), iso_text.try_cast("timestamp_ntz"))


def format_watermark(date_col: Column) -> Column:
    """Format a date as zero-padded MM/DD/YYYY."""
    return date_format(date_col, WATERMARK_FORMAT)


def format_load_date(date_col: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return date_format(date_col, LOAD_DATE_FORMAT)


def format_run_stamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as YYYYMMDD_HHMMSS.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    text = to_csv(struct(timestamp), {"timestampNTZFormat": RUN_STAMP_FORMAT})
    return when(timestamp.isNotNull(), text)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a date's month as a YYYYMM integer, or 0 if the date is null."""
    return coalesce(F.year(date_col) * 100 + month(date_col), lit(0))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def to_microseconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (timestamp - lit(_EPOCH).cast("timestamp_ntz")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_microseconds(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of ``to_microseconds``."""
    return timestamp_add("MICROSECOND", micros, lit(_EPOCH).cast("timestamp_ntz"))
