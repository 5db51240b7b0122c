"""Incremental load of new records and their daily deltas into the archive and the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from stepledger.functions.dates import month_number
from stepledger.operators.deltas import daily_deltas, project_measures
from stepledger.operators.records import (
    ValidationResult,
    keep_raw_for_rejected,
    split_by_key_validity,
    filter_since,
    split_by_status,
)
from stepledger.operators.watermarks import (
    LoadMode,
    get_high_watermark,
    split_at_watermark,
    split_at_person_watermarks,
)
from stepledger.schemas import START_DATE, TOTALS
from stepledger.sources.export_index import ExportIndex
from stepledger.sources.exports import validate_export_records, is_export, parse_tree
from stepledger.sources.tree import FileTree
from stepledger.storage.archive import RunArchive
from stepledger.storage.location import Location
from stepledger.storage.outputs import INDEX
from stepledger.storage.scratch import materialize, scratch_folder, scratch_scope
from stepledger.storage.warehouse import LoadTarget

log = logging.getLogger(__name__)

_MONTH_PARTITION_COLUMNS = ["arrival_month", "month"]


class LoadResult(NamedTuple):
    """A run's stamp and appended rows. The stamp is ``None`` if there was nothing to load."""

    run_stamp: str | None
    appended: DataFrame


def read_watermark(target: LoadTarget, start_date: date = START_DATE) -> DataFrame:
    """Return the high watermark. Creates the target if missing and raises if it is unreadable."""
    target.create()
    max_date_df = target.spark.range(1).select(lit(target.newest_date()).cast("date"))
    return get_high_watermark(max_date_df.toDF("date_for"), start_date)


def load_exports(
    spark: SparkSession,
    source: str,
    target: LoadTarget,
    archive_dir: str,
    start_date: date = START_DATE,
    mode: LoadMode = LoadMode.OVERLAP,
    strict: bool = False,
) -> LoadResult:
    """Load the JSON exports in the ``source`` directory.

    Unreadable files and invalid records are quarantined with the run's archive. With ``strict``
    they fail the load before it writes anything. Previously indexed exports that end before the
    watermark are skipped, unless the mode requires earlier history.
    """
    tree = FileTree.scan(spark, source).where(is_export())
    index = ExportIndex(spark, f"{archive_dir}/{INDEX}")
    archive = RunArchive(spark, archive_dir)
    run = None
    if index.exists() and not mode.looks_back:
        run = LoadRun.begin(target, archive)
        tree = index.due(tree, run.watermark, strict)
    validated = materialize(
        keep_raw_for_rejected(validate_export_records(parse_tree(tree)))
    )
    validation_result = split_by_status(validated)
    if strict:
        validation_result.require_clean()
    if mode == LoadMode.PER_PERSON:
        validation_result = validation_result.requiring_id()
    result = (run or LoadRun.begin(target, archive)).load(
        validation_result, start_date, mode
    )
    if result.run_stamp:
        index.update(tree, validated)
    return result


def load_records(
    records: DataFrame,
    target: LoadTarget,
    archive_dir: str,
    start_date: date = START_DATE,
    mode: LoadMode = LoadMode.OVERLAP,
) -> LoadResult:
    """Load typed records and quarantine those without a valid date, unless already quarantined.

    The input is scanned twice: for the required columns and dates, and for the rejected records.
    """
    run = LoadRun.begin(target, RunArchive(records.sparkSession, archive_dir))
    accepted, rejected = split_by_key_validity(
        records, require_id=mode == LoadMode.PER_PERSON
    )
    measures = project_measures(
        filter_since(accepted, run.first_needed(start_date, mode))
    )
    source = ValidationResult(
        materialize(measures), run.archive.not_set_aside(rejected)
    )
    return run.load(source, start_date, mode)


def load_month_by_month(
    records: DataFrame,
    target: LoadTarget,
    archive_dir: str,
    start_date: date = START_DATE,
) -> RunArchive:
    """Run one catch-up load per arrival month, using the records received by that month's end.

    Records are staged once, partitioned by arrival month and activity month, so each run can prune
    partitions before its watermark. Runs are stamped with their month and quarantine the invalid
    records received since the previous run. Restarts are idempotent because months that are
    already loaded yield no new records.
    """
    spark = records.sparkSession
    archive = RunArchive(spark, archive_dir)
    arrival = col("arrival_month")
    received = records.withColumn(
        "arrival_month", month_number(col("received_at").cast("date"))
    )
    accepted, rejected = split_by_key_validity(received)
    staged = accepted.select("id", "date_for", *TOTALS, arrival)
    staged = staged.withColumn("month", _month_partition(col("date_for"), start_date))
    staging_dir = Location(spark, scratch_folder(spark, "months")) / "records"
    staged.hint("rebalance", *_MONTH_PARTITION_COLUMNS).write.parquet(
        staging_dir.uri, partitionBy=_MONTH_PARTITION_COLUMNS
    )
    accepted = spark.read.schema(staged.schema).parquet(staging_dir.uri)
    rejected = materialize(rejected)

    for month in sorted(
        int(name.partition("=")[2]) for name in staging_dir.names() if "=" in name
    ):
        run = LoadRun.begin(target, archive, datetime(*divmod(month, 100), 1))
        first_month = _month_partition(lit(run.first_needed(start_date)), start_date)
        available = accepted.where((arrival <= month) & (col("month") >= first_month))
        last_run_month = int((run.last_run or "0")[:6])
        is_new_arrival = (arrival == month) | arrival.between(last_run_month + 1, month)
        with scratch_scope():
            run.load(
                ValidationResult(available, rejected.where(is_new_arrival)), start_date
            )
    return archive


def _month_partition(date_col: Column, start_date: date) -> Column:
    """Return a date's month partition value, clamping earlier dates to ``start_date``."""
    return month_number(greatest(date_col, lit(start_date)))


@dataclass(frozen=True)
class LoadRun:
    """A single load run, initialized with the target's last run stamp and watermark.

    A batch is computed once, staged in the archive, and then committed to the target. The commit
    determines the outcome: a run that fails before it has no effect, and if a run fails after it,
    the next run publishes the staged archive. A run writes nothing if there are no new records or
    the target is unreadable.
    """

    target: LoadTarget
    archive: RunArchive
    last_run: str | None
    watermark: date | None
    stamp: str

    @classmethod
    def begin(
        cls, target: LoadTarget, archive: RunArchive, started_at: datetime | None = None
    ) -> LoadRun:
        """Create the target if missing, publish the last run's archive and read the watermark."""
        target.create()
        if last_run := target.last_run():
            archive.publish(last_run)
        stamp = archive.new_stamp(started_at, after=last_run)
        return cls(target, archive, last_run, target.newest_date(), stamp)

    def first_needed(self, start_date: date, mode: LoadMode = LoadMode.OVERLAP) -> date:
        """Return the earliest record date this run needs to read."""
        return (
            start_date if mode.looks_back or self.watermark is None else self.watermark
        )

    def load(
        self,
        source: ValidationResult,
        start_date: date,
        mode: LoadMode = LoadMode.OVERLAP,
    ) -> LoadResult:
        """Append new valid records and their daily deltas to the target."""
        if mode == LoadMode.PER_PERSON:
            new_records, history = split_at_person_watermarks(
                source.accepted, self.target.read(), start_date
            )
        else:
            new_records, history = split_at_watermark(
                source.accepted, self.watermark, mode, start_date
            )
        if new_records.isEmpty():
            return self.nothing_new()
        quarantine_rejected = partial(
            self.archive.set_aside, source.rejected, self.stamp
        )
        return self.commit(daily_deltas(new_records, history), quarantine_rejected)

    def commit(
        self, rows: DataFrame, pre_commit_hook: Callable[[], None]
    ) -> LoadResult:
        """Archive and append a batch, calling ``pre_commit_hook`` just before the commit."""
        with self.target.appending(rows, self.stamp) as batch:
            self.archive.stage(batch, self.stamp)
            pre_commit_hook()
        self.archive.publish(self.stamp)
        log.info("run %s is loaded and archived", self.stamp)
        return LoadResult(self.stamp, batch)

    def nothing_new(self) -> LoadResult:
        """Return an empty result for a run with no new records."""
        log.info("no record is new; nothing was appended")
        return LoadResult(None, self.target.read().limit(0))
