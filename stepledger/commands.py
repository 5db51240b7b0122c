"""CLI subcommands, which take directory paths and dates as arguments."""

from __future__ import annotations

import os
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stepledger.analytics import dashboard
from stepledger.analytics.profiles import validate_exports
from stepledger.errors import RejectedInput
from stepledger.operators.watermarks import LoadMode
from stepledger.plans import cleaning, erasure, handoff, landing, maintenance, results
from stepledger.plans.export import export_warehouse
from stepledger.plans.load import (
    load_exports,
    load_month_by_month,
    load_records,
    read_watermark,
)
from stepledger.queries.index import discover_queries
from stepledger.schemas import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    START_DATE,
    WAREHOUSE_FIELDS,
)
from stepledger.sources.exports import read_exports
from stepledger.sources.feeds import read_parquet_stream
from stepledger.storage.catalog import CatalogWarehouse
from stepledger.storage.database import DatabaseWarehouse
from stepledger.storage.outputs import publish_csv, publish_parquet
from stepledger.storage.warehouse import LoadTarget, Warehouse
from stepledger.streaming import baselines, deltas, ingest, sessions, totals
from stepledger.streaming.jobs import StreamSink

CATALOG = "catalog"
DEFAULT_TABLE = "activity_days"

_DB_CREDENTIAL_ENV_VARS = {
    "user": "STEPLEDGER_DB_USER",
    "password": "STEPLEDGER_DB_PASSWORD",
}

_RECORD_STREAMS = {
    "drop-redeliveries": ingest.drop_redeliveries,
    "daily-deltas": deltas.daily_deltas,
    "person-averages": totals.person_averages,
    "sliding-activity": totals.sliding_activity,
    "sync-sessions": sessions.sync_sessions,
    "silence-alerts": sessions.silence_alerts,
}


def ingest_tree(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a directory tree of raw files into storage, preserving relative paths."""
    print(landing.ingest_tree(spark, source, destination).count(), "files stored")


def create(spark: SparkSession, target: str, starting_from: str | None = None) -> None:
    """Create a warehouse directory, optionally seeded from an existing Parquet table."""
    Warehouse(spark, target, starting_from).create()


def watermark(
    spark: SparkSession,
    target: str,
    table: str = DEFAULT_TABLE,
    start_date: date = START_DATE,
) -> None:
    """Print the watermark date from which the next incremental load resumes."""
    print(
        read_watermark(_resolve_load_target(spark, target, table), start_date)
        .first()
        .watermark_text
    )


def load(
    spark: SparkSession,
    source: str,
    target: str,
    archive: str,
    table: str = DEFAULT_TABLE,
    start_date: date = START_DATE,
    mode: LoadMode = LoadMode.OVERLAP,
    strict: bool = False,
) -> None:
    """Incrementally load JSON exports into the archive and the warehouse.

    The target is a directory, a JDBC URL or "catalog". The last two use --table.
    """
    result = load_exports(
        spark,
        source,
        _resolve_load_target(spark, target, table),
        archive,
        start_date,
        mode,
        strict,
    )
    print(result.appended.count(), "rows appended")


def load_typed(
    spark: SparkSession,
    records: str,
    target: str,
    archive: str,
    table: str = DEFAULT_TABLE,
    start_date: date = START_DATE,
    mode: LoadMode = LoadMode.OVERLAP,
) -> None:
    """Incrementally load a Parquet table of typed records."""
    warehouse = _resolve_load_target(spark, target, table)
    result = load_records(
        _read_records(spark, records), warehouse, archive, start_date, mode
    )
    print(result.appended.count(), "rows appended")


def catch_up(
    spark: SparkSession,
    records: str,
    target: str,
    archive: str,
    start_date: date = START_DATE,
) -> None:
    """Load typed records in batches, one run per arrival month."""
    load_month_by_month(
        _read_records(spark, records), Warehouse(spark, target), archive, start_date
    )


def extract(
    spark: SparkSession,
    source: str,
    target: str,
    output: str,
    table: str = DEFAULT_TABLE,
    start_date: date = START_DATE,
) -> None:
    """Extract export records dated on or after the warehouse watermark to a CSV hand-off."""
    since = (
        read_watermark(_resolve_load_target(spark, target, table), start_date)
        .first()
        .watermark
    )
    handoff.extract_to_handoff(spark, source, output, since)


def transform(spark: SparkSession, source: str, output: str) -> None:
    """Compute per-person deltas from a CSV hand-off and write them as CSV."""
    handoff.transform(spark, source, output)


def load_results(
    spark: SparkSession,
    source: str,
    target: str,
    archive: str,
    table: str = DEFAULT_TABLE,
) -> None:
    """Idempotently archive and append the transform output, excluding the watermark date."""
    result = results.load_results(
        spark, source, _resolve_load_target(spark, target, table), archive
    )
    print(result.appended.count(), "rows appended")


def profile(spark: SparkSession, source: str, output: str) -> None:
    """Compute intensity shares and deltas from a CSV hand-off and write them as CSV."""
    handoff.profile(spark, source, output)


def leaderboard(spark: SparkSession, source: str, output: str) -> None:
    """Write per-person mean steps, distance and calories from a CSV hand-off, ranked by steps."""
    handoff.rank_people(spark, source, output).orderBy("position").show()


def replay(
    spark: SparkSession,
    archive: str,
    target: str,
    quarantine: str,
    table: str = DEFAULT_TABLE,
) -> None:
    """Replay archived CSV files, appending the rows missing from the warehouse."""
    result = maintenance.replay_archives(
        spark, archive, _resolve_load_target(spark, target, table), quarantine
    )
    print(result.appended.count(), "rows appended")
    print(result.rejected_files.count(), "files rejected")


def backfill(
    spark: SparkSession, records: str, target: str, first: date, last: date
) -> None:
    """Recompute a date range from typed records and overwrite only those dates."""
    maintenance.backfill(
        _read_records(spark, records), Warehouse(spark, target), first, last
    )


def upsert(spark: SparkSession, records: str, target: str, quarantine: str) -> None:
    """Upsert new, late-arriving and corrected typed records into the warehouse."""
    warehouse = Warehouse(spark, target)
    merged_df = maintenance.upsert_records(
        _read_records(spark, records), warehouse, quarantine
    )
    merged_df.groupBy("action").count().show()


def repair(spark: SparkSession, target: str, quarantine: str) -> None:
    """Deduplicate the warehouse's daily records and correct its deltas."""
    print(
        maintenance.repair_target(Warehouse(spark, target), quarantine).count(),
        "rows altered",
    )


def erase(
    spark: SparkSession,
    ids: str,
    target: str,
    archive: str,
    handoffs: str,
    output: str,
    table: str = DEFAULT_TABLE,
) -> None:
    """Erase the records of comma-separated person IDs from the warehouse and its CSV files."""
    if not re.fullmatch(r"-?\d+(,-?\d+)*", ids):
        raise RejectedInput(f"{ids} is no list of ids")
    person_ids = [int(person) for person in ids.split(",")]
    report_df = erasure.erase_people(
        person_ids, _resolve_load_target(spark, target, table), archive, handoffs
    )
    publish_parquet(report_df, output).groupBy("store").sum(
        "removed_records", "kept_records"
    ).show()


def export(
    spark: SparkSession, source: str, output: str, table: str = DEFAULT_TABLE
) -> None:
    """Publish a verified copy of the warehouse, organised by date.

    The source is a directory, a JDBC URL or "catalog". The last two use --table.
    """
    export_warehouse(spark, _resolve_load_target(spark, source, table), output).orderBy(
        "date_for"
    ).show()


def listing(
    spark: SparkSession,
    target: str,
    first: date,
    last: date,
    output: str,
    table: str = DEFAULT_TABLE,
) -> None:
    """Write all stored results in a date range as CSV, sorted by person and date."""
    warehouse_df = _resolve_load_target(spark, target, table).read_dates(first, last)
    publish_csv(
        dashboard.daily_listing(warehouse_df, first, last), output, WAREHOUSE_FIELDS
    )


def trend(
    spark: SparkSession,
    target: str,
    person: str,
    output: str,
    table: str = DEFAULT_TABLE,
) -> None:
    """Write a time series of one person's calories and distance."""
    warehouse_df = _resolve_load_target(spark, target, table).read()
    publish_parquet(dashboard.person_trend(warehouse_df, person), output).show()


def gate(
    spark: SparkSession, source: str, output: str, since: date = START_DATE
) -> None:
    """Report whether a strict load would reject each export, find no new records or load it."""
    validation_df = publish_parquet(
        validate_exports(read_exports(spark, source), since), output
    )
    validation_df.groupBy("verdict").count().show()


def recover(spark: SparkSession, source: str, destination: str) -> None:
    """Write cleaned copies of the JSON files that contain invalid UTF-8."""
    landing.recover_utf8(spark, source, destination).show(truncate=False)


def validate(
    spark: SparkSession, lines: str, output: str, quarantine: str, strict: bool = False
) -> None:
    """Parse a Parquet table of JSON lines into typed records and quarantine invalid lines."""
    raw_df = spark.read.schema(LINE_SCHEMA).parquet(lines)
    cleaning.validate_lines(raw_df, output, quarantine, strict).groupBy(
        "status"
    ).count().show()


def screen(spark: SparkSession, records: str, output: str, quarantine: str) -> None:
    """Run plausibility checks on typed records and quarantine those that fail."""
    violations_df = cleaning.validate_plausibility(
        _read_records(spark, records), output, quarantine
    )
    violations_df.groupBy("rule_name").count().show()


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    every_seconds: int = 0,
    target: str | None = None,
) -> None:
    """Run a streaming job on a directory until caught up, or on an --every-seconds trigger.

    The jobs are export-ingest, line-quality, drop-redeliveries, daily-deltas, person-averages,
    sliding-activity, sync-sessions, silence-alerts, and baseline-alerts, which requires --target.
    """
    sink = StreamSink(output, every_seconds)
    if job == "export-ingest":
        running_job = ingest.ingest_exports(spark, source, sink)
    elif job == "line-quality":
        running_job = ingest.line_quality(
            read_parquet_stream(spark, source, LINE_SCHEMA), sink
        )
    elif job == "baseline-alerts" and target:
        records = read_parquet_stream(spark, source, DELIVERY_SCHEMA)
        running_job = baselines.start_baseline_alerts(
            records, Warehouse(spark, target).read(), sink
        )
    elif job in _RECORD_STREAMS:
        running_job = _RECORD_STREAMS[job](
            read_parquet_stream(spark, source, DELIVERY_SCHEMA), sink
        )
    else:
        raise RejectedInput(f"{job} is no streaming job, or it lacks --target")
    running_job.finish().show()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a dataset and show the first rows, or write all rows to --output."""
    queries = discover_queries()
    if name not in queries:
        raise RejectedInput(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data)
    if output:
        publish_parquet(result_df, output)
    else:
        result_df.show()


COMMANDS = (
    *(create, watermark, load, load_typed, catch_up),
    *(ingest_tree, extract, transform, load_results),
    *(replay, backfill, upsert, repair, erase, export),
    *(profile, leaderboard, listing, trend),
    *(gate, recover, validate, screen),
    *(stream, query),
)


def _resolve_load_target(spark: SparkSession, location: str, table: str) -> LoadTarget:
    if location == CATALOG:
        return CatalogWarehouse(spark, table)
    if not location.startswith("jdbc:"):
        return Warehouse(spark, location)
    credentials = {
        key: os.environ[name]
        for key, name in _DB_CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return DatabaseWarehouse(spark, location, table, credentials)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)
