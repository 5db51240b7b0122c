"""Queries that process and profile a dataset's raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stepledger.analytics import audits, profiles
from stepledger.plans import cleaning, handoff, landing
from stepledger.schemas import RECORD_COLUMNS, RECORD_FIELDS, to_ddl
from stepledger.session import create_empty_df
from stepledger.sources.csv_files import parse_handoff_records, read_csv_files
from stepledger.sources.dataset import Dataset
from stepledger.sources.exports import is_export, is_json, parse_files


def ingest_landing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the landing files into storage and return each file's path, size and checksum."""
    data = Dataset(spark, data_dir)
    return landing.ingest_tree(
        spark, data.unpack("landing_files"), data.folder("stored")
    )


def extract_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records on or after the watermark to a CSV hand-off and return the written rows."""
    data = Dataset(spark, data_dir)
    handoff_dir = data.folder("handoff")
    if not handoff.extract_to_handoff(
        spark, data.unpack("landing_files"), handoff_dir, data.watermark()
    ):
        return create_empty_df(spark, StructType.fromDDL(to_ddl(RECORD_FIELDS)))
    records = parse_handoff_records(read_csv_files(spark, handoff_dir))
    return records.withColumn("activity_date", col("raw.ActivityDate")).select(
        *RECORD_COLUMNS
    )


def transform_handoff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hand-off's daily deltas as CSV and return the written rows."""
    data = Dataset(spark, data_dir)
    return handoff.transform(spark, data.handoff(), data.folder("results"))


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hand-off's intensity shares and daily deltas and return the written shares."""
    data = Dataset(spark, data_dir)
    return handoff.profile(spark, data.handoff(), data.folder("profile")).shares


def source_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict load would reject, skip (no new records) or load each export."""
    data = Dataset(spark, data_dir)
    exports = data.files("landing_files").where(is_export())
    return profiles.validate_exports(parse_files(exports), data.watermark())


def recover_invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned copies of JSON files with invalid UTF-8 and report bytes dropped per file."""
    data = Dataset(spark, data_dir)
    return landing.recover_utf8(
        spark, data.unpack("landing_files"), data.folder("recovered")
    )


def json_union_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key in the raw JSON records with its frequency and value types."""
    files = Dataset(spark, data_dir).files("landing_files")
    return profiles.json_key_profile(files.where(is_json()))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each hand-off file."""
    return profiles.csv_column_profile(Dataset(spark, data_dir).files("handoff_files"))


def validate_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON lines, quarantine the rest and return each line's status and values."""
    data = Dataset(spark, data_dir)
    lines = data.lines()
    return cleaning.validate_lines(
        lines, data.folder("typed"), data.folder("quarantine")
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run against the warehouse, reporting archived, missing and reloaded rows."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_archives(data.files("run_archives"), data.stored_days())


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports with duplicate content, which would be loaded more than once."""
    exports = Dataset(spark, data_dir).table("landing_files").where(is_export())
    return audits.find_duplicate_files(exports)
