"""Jobs that validate, deduplicate and quarantine records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from stepledger.operators.days import get_versioned_person_days
from stepledger.operators.plausibility import split_by_plausibility
from stepledger.operators.records import (
    TYPED_COLUMNS,
    validate_json_lines,
    is_valid_record,
    split_by_status,
)
from stepledger.schemas import START_DATE
from stepledger.storage.outputs import publish_parquet
from stepledger.storage.scratch import materialize


def validate_lines(
    lines: DataFrame, output_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write valid JSON lines as typed records, and quarantine invalid ones with their payload.

    With ``strict``, a malformed line, a bad date or a bad value fails the job before it writes.
    Returns every line's status and typed values.
    """
    rejected_payload = when(~is_valid_record(), col("payload"))
    validated = materialize(
        validate_json_lines(lines).withColumn("payload", rejected_payload)
    )
    result = split_by_status(validated)
    if strict:
        result.require_clean()
    publish_parquet(result.accepted.drop("payload"), output_path)
    publish_parquet(result.rejected, quarantine_path)
    return validated.select("line_id", "status", *TYPED_COLUMNS)


def validate_plausibility(
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
    start_date: date = START_DATE,
) -> DataFrame:
    """Write distinct plausible records, and quarantine the rest with the ``rules`` they violate.

    Returns one row per quarantined record and violated rule.
    """
    accepted, rejected = split_by_plausibility(records, start_date)
    publish_parquet(accepted, output_path)
    rejected = publish_parquet(rejected, quarantine_path)
    return rejected.select("record_id", explode("rules").alias("rule_name"), "id")


def publish_person_days(records: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with the latest record per person and day, and read it back."""
    return publish_parquet(get_versioned_person_days(records), output_path)
