"""Tasks that write and consume the intermediate CSV hand-off."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, trim, when

from stepledger.functions.columns import constant_array, row_index_in_partition
from stepledger.functions.csv_text import format_csv_line
from stepledger.functions.json_text import ALL_KEYS_SCHEMA
from stepledger.operators.averages import build_leaderboard
from stepledger.operators.deltas import daily_deltas
from stepledger.operators.records import keep_raw_for_rejected, split_by_status
from stepledger.operators.shares import build_activity_profile
from stepledger.operators.wide import collect_header_keys
from stepledger.schemas import CHANGE_FIELDS, NUMBER_FIELDS, PERCENTAGE_FIELDS
from stepledger.sources.csv_files import (
    read_csv_chunks,
    list_csv_files,
    parse_handoff_records,
)
from stepledger.sources.exports import validate_export_records, read_exports
from stepledger.storage.outputs import (
    REJECTED,
    mark_output,
    publish_csv,
    publish_parquet,
    replacing,
)
from stepledger.storage.scratch import materialize

log = logging.getLogger(__name__)


class ProfileResult(NamedTuple):
    """The two outputs of the profile job, read back from storage."""

    shares: DataFrame
    changes: DataFrame


def extract_to_handoff(
    spark: SparkSession, source: str, handoff: str, watermark: date
) -> bool:
    """Overwrite the CSV hand-off with valid export records dated on or after the watermark.

    The hand-off has one column per key found in those records. Invalid input is quarantined under
    ``_rejected``. Returns whether any records were written; if not, the previous hand-off is kept.
    """
    validated = validate_export_records(read_exports(spark, source, ALL_KEYS_SCHEMA))
    before_watermark = coalesce(col("date_for") < watermark, lit(False))
    pending = validated.where(~before_watermark).select(
        "file_path", "position", "raw", "status"
    )
    accepted, rejected = split_by_status(materialize(pending))
    mark_output(spark, handoff)
    publish_parquet(keep_raw_for_rejected(rejected), f"{handoff}/{REJECTED}")
    keys = collect_header_keys(accepted, "raw")
    if not keys:
        log.info("no record is dated %s or later; no hand-off was written", watermark)
        return False

    with replacing(spark, handoff) as output_dir:
        _write_handoff(accepted, keys, output_dir)
    return True


def transform(spark: SparkSession, handoff: str, output: str) -> DataFrame:
    """Overwrite ``output`` with the hand-off's daily deltas as CSV and return the written rows."""
    return publish_csv(
        daily_deltas(_read_valid_records(spark, handoff, output)), output, CHANGE_FIELDS
    )


def profile(spark: SparkSession, handoff: str, output: str) -> ProfileResult:
    """Publish the hand-off's intensity shares and daily deltas under ``shares`` and ``changes``."""
    records = _read_valid_records(spark, handoff, output)
    return ProfileResult(
        publish_csv(
            build_activity_profile(records), f"{output}/shares", PERCENTAGE_FIELDS
        ),
        publish_csv(daily_deltas(records), f"{output}/changes", CHANGE_FIELDS),
    )


def rank_people(spark: SparkSession, handoff: str, output: str) -> DataFrame:
    """Overwrite ``output`` with per-person averages and step ranks and return the written rows."""
    return publish_parquet(
        build_leaderboard(_read_valid_records(spark, handoff, output)), output
    )


def _read_valid_records(spark: SparkSession, handoff: str, output: str) -> DataFrame:
    """Parse the hand-off once and quarantine invalid records. Raises if it has no files."""
    tree = list_csv_files(spark, handoff)
    if tree.is_empty:
        raise FileNotFoundError(f"there is no hand-off file under {tree.root}")
    validated = materialize(
        keep_raw_for_rejected(parse_handoff_records(read_csv_chunks(tree)))
    )
    accepted, rejected = split_by_status(validated)
    publish_parquet(rejected, f"{output}/{REJECTED}")
    return accepted


def _write_handoff(records: DataFrame, keys: list[str], output_dir: str) -> None:
    """Write each ``raw`` map as a CSV line, with a header in every part file.

    Uses the text writer because the CSV writer rejects column names that differ only by case.
    """

    def get_value(key: Column) -> Column:
        is_numeric = key.isin([field.key for field in NUMBER_FIELDS])
        return when(is_numeric, trim(col("raw")[key])).otherwise(col("raw")[key])

    header = constant_array(keys, "string")
    line = format_csv_line(F.transform(header, get_value))
    text = concat_ws(
        "\n", when(row_index_in_partition() == 0, format_csv_line(header)), line
    )
    records.select(text).write.option("maxRecordsPerFile", 0).text(output_dir)
