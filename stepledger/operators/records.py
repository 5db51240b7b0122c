"""Validate activity records and parse their numeric and date fields."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, to_json, transform, trim, when

from stepledger.errors import RejectedInput
from stepledger.functions.columns import all_of, evaluate_once
from stepledger.functions.dates import parse_activity_date
from stepledger.functions.json_text import parse_json_object
from stepledger.functions.numbers import (
    blank_to_null,
    finite_or_null,
    parse_double,
    parse_whole_number,
)
from stepledger.schemas import MEASURES, NUMBER_FIELDS, Field

OK = "ok"
UNREADABLE = "unreadable"
MALFORMED = "malformed"
NO_DATE = "no_date"
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"
NO_ID = "no_id"

TYPED_COLUMNS = ("id", "date_for", *MEASURES)


class ValidationResult(NamedTuple):
    """Input split into accepted and rejected records."""

    accepted: DataFrame
    rejected: DataFrame

    def requiring_id(self) -> ValidationResult:
        """Return a result that also rejects records with a null id."""
        missing_id = self.accepted.where(col("id").isNull()).withColumn(
            "status", lit(NO_ID)
        )
        rejected = self.rejected.unionByName(missing_id, allowMissingColumns=True)
        return ValidationResult(drop_null_rows(self.accepted, "id"), rejected)

    def require_clean(self) -> None:
        """Raise if any input was rejected for a reason other than a missing date."""
        first_error = self.rejected.where(is_fatal_error()).first()
        if first_error is not None:
            raise RejectedInput(f"strict mode refuses {first_error.asDict()}")


def validate_records(
    df: DataFrame, status_without_record: str = MALFORMED
) -> DataFrame:
    """Parse the string values in ``raw``, adding ``status`` and the typed columns.

    The status is the first that applies: ``status_without_record`` where ``raw`` is null,
    ``no_date``, ``bad_date``, ``bad_value`` (a number is invalid for its type) or ``ok``. The typed
    columns are null unless it is ``ok``.
    """
    raw = col("raw")
    raw_values = {field: raw[field.key] for field in NUMBER_FIELDS}
    parsed = with_parsed_numbers(df, raw_values).withColumn(
        "date_for", parse_activity_date(raw["ActivityDate"])
    )
    status = (
        when(raw.isNull(), status_without_record)
        .when(raw["ActivityDate"].isNull(), NO_DATE)
        .when(col("date_for").isNull(), BAD_DATE)
        .when(~col("numbers_fit"), BAD_VALUE)
        .otherwise(OK)
    )
    return parsed.withColumn("status", evaluate_once(status)).select(
        *df.columns,
        "status",
        *(when(is_valid_record(), col(name)).alias(name) for name in TYPED_COLUMNS),
    )


def with_parsed_numbers(df: DataFrame, raw_values: Mapping[Field, Column]) -> DataFrame:
    """Add a typed column per field, plus ``numbers_fit``: whether all non-blank values parsed."""
    integer_fields = [field for field in raw_values if field.kind != "double"]
    # Use one transform: an expression per field would generate too much code for the JVM's JIT.
    integers = transform(
        array(*(trim(raw_values[field]) for field in integer_fields)),
        parse_whole_number,
    )
    typed_cols = {
        field.column: (
            col("wholes")[integer_fields.index(field)].try_cast(field.kind)
            if field in integer_fields
            else parse_double(trim(raw_value))
        )
        for field, raw_value in raw_values.items()
    }
    all_valid = all_of(
        col(field.column).isNotNull() | blank_to_null(raw_value).isNull()
        for field, raw_value in raw_values.items()
    )
    parsed = df.withColumn("wholes", evaluate_once(integers)).withColumns(typed_cols)
    return parsed.withColumn("numbers_fit", all_valid).drop("wholes")


def validate_json_lines(lines: DataFrame) -> DataFrame:
    """Parse ``payload`` as a JSON record, adding ``status`` and the typed columns."""
    parsed = lines.withColumn("raw", evaluate_once(parse_json_object(col("payload"))))
    return validate_records(parsed).drop("raw")


def is_valid_record() -> Column:
    """Return a predicate matching records that passed validation."""
    return col("status") == OK


def is_fatal_error() -> Column:
    """Return a predicate matching records or files that fail a job in strict mode."""
    return ~col("status").isin(OK, NO_DATE)


def keep_raw_for_rejected(validated: DataFrame) -> DataFrame:
    """Serialize ``raw`` to JSON for debugging rejected records, and set it to null otherwise."""
    return validated.withColumn("raw", when(~is_valid_record(), to_json("raw")))


def split_by_status(df: DataFrame) -> ValidationResult:
    """Split validated records into accepted and rejected by ``status``."""
    return ValidationResult(
        df.where(is_valid_record()).drop("status"),
        df.where(~is_valid_record()).drop(*TYPED_COLUMNS),
    )


def with_parsed_date(records: DataFrame) -> DataFrame:
    """Parse ``activity_date`` into ``date_for``, which is null for missing or invalid dates."""
    parsed_date = parse_activity_date(col("activity_date"))
    return records.withColumn("date_for", evaluate_once(parsed_date))


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Keep typed records with a valid date, adding it as ``date_for``."""
    return drop_null_rows(with_parsed_date(records), "date_for")


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Keep typed records with a non-null id and a valid date, adding the date as ``date_for``."""
    return filter_valid_dates(drop_null_rows(records, "id"))


def split_by_key_validity(
    records: DataFrame, require_id: bool = False
) -> ValidationResult:
    """Accept typed records with a valid date (and an id, if required), and reject the rest."""
    status = when(col("activity_date").isNull(), NO_DATE)
    status = status.when(col("date_for").isNull(), BAD_DATE)
    if require_id:
        status = status.when(col("id").isNull(), NO_ID)
    rejected = drop_null_rows(
        with_parsed_date(records).withColumn("status", status), "status"
    )
    return ValidationResult(
        filter_valid_keys(records) if require_id else filter_valid_dates(records),
        rejected,
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.where(all_of(col(name).isNotNull() for name in columns))


def filter_since(df: DataFrame, start_date: date) -> DataFrame:
    """Keep rows dated on or after ``start_date``."""
    return df.where(col("date_for") >= start_date)


def with_finite_distance(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite distances with null."""
    return df.withColumn("total_distance", finite_or_null("total_distance"))


def with_numeric_id(df: DataFrame) -> DataFrame:
    """Cast string ids to bigint, dropping rows with invalid or non-canonical ids ("007", "7.0")."""
    raw_id = col("id")
    canonical = df.where(raw_id.rlike(r"\A(0|-?[1-9][0-9]*)\z"))
    return drop_null_rows(canonical.withColumn("id", raw_id.try_cast("bigint")), "id")
