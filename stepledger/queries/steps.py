"""Individual load pipeline steps, exposed as queries for inspecting their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stepledger.functions import dates
from stepledger.functions.json_text import ALL_KEYS_SCHEMA
from stepledger.functions.utf8 import is_utf8
from stepledger.operators import averages, deltas, shares, watermarks
from stepledger.operators.records import (
    filter_valid_dates,
    drop_null_rows,
    filter_since,
    split_by_status,
    with_parsed_date,
)
from stepledger.schemas import CHANGE_FIELDS, MEASURES, RECORD_COLUMNS
from stepledger.sources import csv_files, exports
from stepledger.sources.dataset import Dataset
from stepledger.sources.tree import FileTree
from stepledger.storage.archive import RunArchive
from stepledger.storage.outputs import publish_csv


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exports recursively and return valid typed records with their file and position."""
    parsed_df = exports.read_exports(
        spark, Dataset(spark, data_dir).unpack("landing_files")
    )
    return split_by_status(exports.validate_export_records(parsed_df)).accepted.drop(
        "raw"
    )


def scan_json_lenient_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid records from corrupt exports by dropping invalid UTF-8 bytes."""
    files_df = Dataset(spark, data_dir).files("landing_files")
    parsed_df = exports.parse_files(
        files_df.where(exports.is_export() & ~is_utf8(col("file_bytes")))
    )
    return split_by_status(exports.validate_export_records(parsed_df)).accepted.drop(
        "raw"
    )


def scan_json_union_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable exports using the union of their keys and return one row per value."""
    files_df = Dataset(spark, data_dir).files("landing_files")
    return exports.explode_export_cells(
        exports.parse_files(files_df.where(exports.is_export()), ALL_KEYS_SCHEMA)
    )


def scan_csv_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-off CSV files and return each trimmed cell with its inferred column type."""
    handoff_dir = Dataset(spark, data_dir).unpack("handoff_files")
    return csv_files.infer_typed_cells(
        csv_files.read_csv_chunks(csv_files.list_csv_files(spark, handoff_dir))
    )


def scan_landing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the relative path and size of every file under the landing directory."""
    tree = FileTree.scan(spark, Dataset(spark, data_dir).unpack("landing_files"))
    return tree.listing.select("file_path", "size_bytes")


def scan_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows from the warehouse table."""
    return Dataset(spark, data_dir).warehouse_copy().read()


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all daily deltas as CSV with a header and read them back."""
    dataset = Dataset(spark, data_dir)
    deltas_df = deltas.daily_deltas(filter_valid_dates(dataset.records()))
    return publish_csv(deltas_df, dataset.folder("results"), CHANGE_FIELDS)


def sink_run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the next batch under a new run timestamp and read it back."""
    archive = RunArchive(spark, Dataset(spark, data_dir).folder("archive"))
    run_stamp = archive.new_stamp()
    archive.stage(filter_drop_boundary(spark, data_dir), run_stamp)
    archive.publish(run_stamp)
    return archive.read(run_stamp)


def create_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new warehouse table, load the stored rows into it and return its contents."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_warehouse()
    target.create()
    target.append(dataset.stored_days())
    return target.read()


def sink_warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next batch, cast to the warehouse schema, and return the full table."""
    target = Dataset(spark, data_dir).warehouse_copy()
    target.append(filter_drop_boundary(spark, data_dir))
    return target.read()


def filter_required_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a non-null ``activity_date``, whether or not it is valid."""
    return drop_null_rows(Dataset(spark, data_dir).records(), "activity_date").select(
        *RECORD_COLUMNS
    )


def filter_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records dated on or after the watermark."""
    dataset = Dataset(spark, data_dir)
    return filter_since(
        filter_valid_dates(dataset.records()), dataset.watermark()
    ).select("id", "date_for", *MEASURES)


def filter_drop_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next batch's deltas from the watermark date onward, then drop that date."""
    dataset = Dataset(spark, data_dir)
    high_watermark = (
        watermarks.get_high_watermark(dataset.stored_days()).first().latest_date
    )
    load_mode = watermarks.LoadMode.OVERLAP
    return deltas.daily_deltas(
        *watermarks.split_at_watermark(
            filter_valid_dates(dataset.records()), high_watermark, load_mode
        )
    )


def batch_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any record is dated on or after the watermark."""
    first_row_df = filter_since_watermark(spark, data_dir).limit(1)
    return first_row_df.agg((count("*") > 0).alias("has_rows"))


def latest_date_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the warehouse, or an empty DataFrame if there is none."""
    return watermarks.latest_date(Dataset(spark, data_dir).stored_days())


def parse_activity_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date string and parsed date (null if invalid)."""
    records_df = with_parsed_date(Dataset(spark, data_dir).records())
    return records_df.select("record_id", "activity_date", "date_for")


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format valid dates as watermark and load date strings, and ``received_at`` as a run stamp."""
    return filter_valid_dates(Dataset(spark, data_dir).records()).select(
        "record_id",
        dates.format_watermark(col("date_for")).alias("watermark_text"),
        dates.format_load_date(col("date_for")).alias("load_date_text"),
        dates.format_run_stamp(col("received_at")).alias("run_stamp"),
    )


def rename_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``activity_date`` string column with the parsed ``date_for`` column."""
    return with_parsed_date(Dataset(spark, data_dir).records()).select(
        "id", "date_for", *MEASURES
    )


def project_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select id, date, steps, distance and calories from records with a valid date."""
    return deltas.project_measures(
        filter_valid_dates(Dataset(spark, data_dir).records())
    )


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of records with a valid date, filling nulls with 0."""
    return deltas.fill_null_measures(project_measures(spark, data_dir))


def lag_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas from each person's previous record, preserving null totals."""
    return deltas.compute_lag_deltas(
        filter_valid_dates(Dataset(spark, data_dir).records())
    )


def total_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the four minute columns for each record with a valid date."""
    records_df = filter_valid_dates(Dataset(spark, data_dir).records())
    return records_df.select(
        "id", "date_for", shares.total_minutes().alias("total_minutes")
    )


def entity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rounded mean steps, distance and calories per person."""
    return averages.compute_person_averages(
        filter_valid_dates(Dataset(spark, data_dir).records())
    )


def entity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-person averages sorted by steps."""
    return averages.sort_by_steps(entity_averages(spark, data_dir))
