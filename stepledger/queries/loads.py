"""Queries that load and maintain a dataset's warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stepledger.analytics import audits, dashboard
from stepledger.functions.dates import month_start, parse_run_stamp
from stepledger.operators.watermarks import LoadMode
from stepledger.plans import erasure, export, handoff, load, maintenance, results
from stepledger.schemas import WAREHOUSE_COLUMNS
from stepledger.sources.dataset import Dataset


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loaded date, from which the next load resumes."""
    return load.read_watermark(Dataset(spark, data_dir).warehouse_copy())


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and load new days from the JSON exports and return the appended rows."""
    data = Dataset(spark, data_dir)
    source = data.unpack("landing_files")
    return load.load_exports(
        spark, source, data.warehouse_copy(), data.folder("archive")
    ).appended


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse, load all records from the start date and return the new table."""
    data = Dataset(spark, data_dir)
    target = data.new_warehouse()
    load.load_records(data.records(), target, data.folder("archive"))
    return target.read()


def incremental_load_keep_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new days plus the watermark date (for late arrivals) and return the appended rows."""
    return _run_incremental_load(Dataset(spark, data_dir), LoadMode.KEEP_BOUNDARY)


def incremental_load_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new days with deltas matching a full recomputation and return the appended rows."""
    return _run_incremental_load(Dataset(spark, data_dir), LoadMode.EXACT)


def incremental_load_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the days after each person's own watermark and return the appended rows."""
    return _run_incremental_load(Dataset(spark, data_dir), LoadMode.PER_PERSON)


def consecutive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty warehouse with one load per arrival month and return each run's rows."""
    data = Dataset(spark, data_dir)
    archive = load.load_month_by_month(
        data.records(), data.new_warehouse(), data.folder("archive")
    )
    run_month = month_start(parse_run_stamp(col("run_stamp")).cast("date"))
    return archive.read_all().select(run_month.alias("run_month"), *WAREHOUSE_COLUMNS)


def load_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transformed hand-off, excluding the watermark date, and return the appended rows."""
    data = Dataset(spark, data_dir)
    results_dir = data.folder("results")
    archive_dir = data.folder("archive")
    handoff.transform(spark, data.handoff(), results_dir)
    return results.load_results(
        spark, results_dir, data.warehouse_copy(), archive_dir
    ).appended


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2016, 3, 25),
    person: str = "4207315886",
) -> DataFrame:
    """Load new records into a catalog table and return its daily listing and one person's trend."""
    data = Dataset(spark, data_dir)
    target = data.catalog_copy()
    load.load_records(
        data.records(), target, data.folder("archive"), mode=LoadMode.EXACT
    )
    stored = target.read()
    listing = dashboard.daily_listing(stored, first).select(
        lit("listing").alias("report"), "*"
    )
    trend = dashboard.person_trend(stored, person).withColumn("report", lit("trend"))
    return listing.unionByName(trend, allowMissingColumns=True)


def erase_people(
    spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (4207315886, 9348821576)
) -> DataFrame:
    """Erase people from the warehouse, archives and hand-offs and report deletions from each."""
    data = Dataset(spark, data_dir)
    directories = data.unpack("run_archives"), data.unpack("handoff_files")
    return erasure.erase_people(ids, data.warehouse_copy(), *directories)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently replay the archives into the warehouse and return the appended rows."""
    data = Dataset(spark, data_dir)
    archive_dir = data.unpack("run_archives")
    target = data.warehouse_copy()
    return maintenance.replay_archives(
        spark, archive_dir, target, data.folder("quarantine")
    ).appended


def upsert_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected records into the warehouse and return the merged table."""
    data = Dataset(spark, data_dir)
    target = data.warehouse_copy()
    return maintenance.upsert_records(data.records(), target, data.folder("quarantine"))


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2016, 5, 15),
    last: date = date(2016, 6, 30),
) -> DataFrame:
    """Recompute and overwrite a date range and return the full warehouse table."""
    data = Dataset(spark, data_dir)
    target = data.warehouse_copy()
    maintenance.backfill(data.records(), target, first, last)
    return target.read()


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the warehouse by person-day, recompute deltas and return the modified rows."""
    data = Dataset(spark, data_dir)
    return maintenance.repair_target(data.warehouse_copy(), data.folder("quarantine"))


def export_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a verified copy of the warehouse by date and return its control totals."""
    data = Dataset(spark, data_dir)
    return export.export_warehouse(spark, data.warehouse_copy(), data.folder("export"))


def warehouse_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates that were left incomplete by an interrupted load or loaded more than once."""
    return audits.detect_load_gaps(Dataset(spark, data_dir).stored_days())


def _run_incremental_load(data: Dataset, mode: LoadMode) -> DataFrame:
    target = data.warehouse_copy()
    archive_dir = data.folder("archive")
    return load.load_records(data.records(), target, archive_dir, mode=mode).appended
