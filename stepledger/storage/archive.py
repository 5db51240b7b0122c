"""Archive every loaded batch as CSV, keyed by run timestamp."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stepledger.schemas import WAREHOUSE_FIELDS, WAREHOUSE_SCHEMA
from stepledger.session import create_empty_df
from stepledger.storage.location import Location
from stepledger.storage.outputs import (
    ARCHIVE_MARKER,
    REJECTED,
    STAGING,
    read_csv,
    write_csv,
)

# Run directories are named results_YYYYMMDD_HHMMSS.
RUN_PREFIX = "results_"
_STAMP_FORMAT = "%Y%m%d_%H%M%S"


class RunArchive:
    """A directory of archived runs.

    Each run is staged before its rows are loaded and published afterwards, so retrying a load
    never exposes duplicate batches in the archive.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Location(spark, root)

    def new_stamp(
        self, started_at: datetime | None = None, after: str | None = None
    ) -> str:
        """Format the run's start time, adding seconds until it is unique and past ``after``."""
        run_time = started_at or datetime.now(UTC).replace(tzinfo=None)
        if after:
            run_time = max(
                run_time, datetime.strptime(after, _STAMP_FORMAT) + timedelta(seconds=1)
            )
        while True:
            run_stamp = f"{run_time:{_STAMP_FORMAT}}".zfill(15)
            if (
                not self._staged(run_stamp).exists()
                and not self._published(run_stamp).exists()
            ):
                return run_stamp
            run_time += timedelta(seconds=1)

    def stage(self, batch_df: DataFrame, run_stamp: str) -> None:
        """Write a run's batch to the staging directory, where it is not yet visible to readers."""
        (self._root / ARCHIVE_MARKER).make_folder()
        write_csv(batch_df, self._staged(run_stamp).uri, WAREHOUSE_FIELDS)

    def set_aside(self, rejected_df: DataFrame, run_stamp: str) -> None:
        """Quarantine a run's rejected input."""
        rejected_df.write.parquet(self._rejected(run_stamp).uri)

    def not_set_aside(self, records_df: DataFrame) -> DataFrame:
        """Return the typed records not already quarantined by a published run."""
        published_runs = {f"{RUN_PREFIX}{run_stamp}" for run_stamp in self.stamps()}
        rejected_dir = self._root / REJECTED
        if not (
            rejected_paths := [
                (rejected_dir / name).uri
                for name in rejected_dir.names()
                if name in published_runs
            ]
        ):
            return records_df
        rejected_ids_df = self.spark.read.schema("record_id bigint").parquet(
            *rejected_paths
        )
        return records_df.join(rejected_ids_df, "record_id", "left_anti")

    def publish(self, run_stamp: str) -> None:
        """Publish a staged run to the archive; a no-op if it is already published."""
        staging_dir = self._staged(run_stamp)
        if staging_dir.exists():
            staging_dir.move_to(self._published(run_stamp))

    def stamps(self) -> list[str]:
        """Return the timestamps of published runs, oldest first."""
        names = self._root.names()
        return [
            name.removeprefix(RUN_PREFIX)
            for name in names
            if name.startswith(RUN_PREFIX)
        ]

    def read(self, run_stamp: str) -> DataFrame:
        """Read a published run's batch."""
        return read_csv(self.spark, self._published(run_stamp).uri, WAREHOUSE_FIELDS)

    def read_all(self) -> DataFrame:
        """Union the batches of all published runs, adding a ``run_stamp`` column."""
        run_dfs = [
            self.read(run_stamp).withColumn("run_stamp", lit(run_stamp))
            for run_stamp in self.stamps()
        ]
        if not run_dfs:
            return create_empty_df(
                self.spark, StructType.fromDDL(f"{WAREHOUSE_SCHEMA}, run_stamp string")
            )
        return reduce(DataFrame.union, run_dfs)

    def read_rejected(self, run_stamp: str) -> DataFrame:
        """Read the input quarantined by a run."""
        return self.spark.read.parquet(self._rejected(run_stamp).uri)

    def _published(self, run_stamp: str) -> Location:
        return self._root / f"{RUN_PREFIX}{run_stamp}"

    def _staged(self, run_stamp: str) -> Location:
        return self._root / f"{STAGING}/{RUN_PREFIX}{run_stamp}"

    def _rejected(self, run_stamp: str) -> Location:
        return self._root / f"{REJECTED}/{RUN_PREFIX}{run_stamp}"
