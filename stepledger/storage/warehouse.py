"""The warehouse table of daily measures and their deltas."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from stepledger.functions.dates import month_number
from stepledger.schemas import WAREHOUSE_FIELDS, WAREHOUSE_SCHEMA
from stepledger.storage.table import Table

_LAST_RUN_KEY = "last_run"
_IS_DEDUPLICATED_KEY = "is_tidy"

PendingAppend = AbstractContextManager[DataFrame]


class LoadTarget(Protocol):
    """Interface for the target table of a load."""

    spark: SparkSession

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range."""
        return self.read().where(col("date_for").between(start_date, end_date))

    def read_months_of(self, df: DataFrame) -> DataFrame:
        """Read at least the rows for the months in ``df``; null dates count as their own month."""
        return self.read()

    def newest_date(self) -> date | None:
        """Return the latest stored date, or None if the table has no dates."""

    def last_run(self) -> str | None:
        """Return the timestamp of the latest run that appended to the table."""

    def appending(self, df: DataFrame, run_stamp: str | None = None) -> PendingAppend:
        """Materialize the rows and yield them as they will be stored.

        The rows and the run timestamp are committed atomically, and only if the block succeeds.
        """

    def append(self, df: DataFrame, run_stamp: str | None = None) -> DataFrame:
        """Atomically append the rows and return them as stored."""
        with self.appending(df, run_stamp) as stored_df:
            return stored_df

    def remove(self, condition: Column) -> None:
        """Atomically delete the rows whose ``id`` matches the condition."""


class Warehouse(LoadTarget):
    """A warehouse backed by a Parquet directory, partitioned by month and sorted by date.

    A new table is initialized with the Parquet data at ``starting_from``. That data is referenced
    in place and is never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, starting_from: str | None = None
    ):
        self.spark = spark
        self._starting_from = starting_from
        self._table = Table(
            spark, root, partition=month_number("date_for"), sort_by=("date_for",)
        )

    def create(self) -> None:
        self._table.create(
            StructType.fromDDL(WAREHOUSE_SCHEMA), adopt=self._starting_from
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        months_df = self._table.read(_month_partition_range(start_date, end_date))
        return months_df.where(col("date_for").between(start_date, end_date))

    def read_months_of(self, df: DataFrame) -> DataFrame:
        return self._table.read(_collect_month_partitions(df))

    def newest_date(self) -> date | None:
        latest_month_df = self._table.read(sorted(self._table.partitions())[-1:])
        return latest_month_df.agg(F.max("date_for")).first()[0]

    def last_run(self) -> str | None:
        return self._table.mark(_LAST_RUN_KEY)

    def appending(self, df: DataFrame, run_stamp: str | None = None) -> PendingAppend:
        run_metadata = {_LAST_RUN_KEY: run_stamp} if run_stamp else {}
        return self._table.appending(df, run_metadata | {_IS_DEDUPLICATED_KEY: False})

    def is_tidy(self) -> bool:
        """Return whether the table is marked deduplicated by person-day, with consistent deltas."""
        return bool(self._table.mark(_IS_DEDUPLICATED_KEY))

    def replace_with_tidy(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Overwrite the table with deduplicated rows.

        Return the rows as stored, including ``extra_columns``.
        """
        return self._table.replace(
            df, marks={_IS_DEDUPLICATED_KEY: True}, notes=extra_columns
        )

    def replace_days(self, df: DataFrame) -> None:
        """Upsert rows by person and date, rewriting only the affected month partitions."""
        if months := _collect_month_partitions(df):
            retained_df = self._table.read(months).join(
                df, ["id", "date_for"], "left_anti"
            )
            self._table.replace(
                retained_df.unionByName(cast_to_warehouse_schema(df)), months
            )

    def remove(self, condition: Column) -> None:
        """Delete rows that match the condition, rewriting only the affected month partitions."""
        if months := _collect_month_partitions(self.read().where(condition)):
            retained_df = self._table.read(months).where(~condition.eqNullSafe(True))
            self._table.replace(retained_df, months, {_IS_DEDUPLICATED_KEY: False})

    def replace_dates(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite an inclusive date range, rewriting only the affected month partitions."""
        boundary_months_df = self._table.read(
            {_month_partition(start_date), _month_partition(end_date)}
        )
        retained_df = boundary_months_df.where(
            ~col("date_for").between(start_date, end_date).eqNullSafe(True)
        )
        df = cast_to_warehouse_schema(df).unionByName(retained_df)
        self._table.replace(
            df,
            _month_partition_range(start_date, end_date),
            {_IS_DEDUPLICATED_KEY: False},
        )


def cast_to_warehouse_schema(df: DataFrame) -> DataFrame:
    """Select the eight warehouse columns by name and cast them to the schema's types."""
    return df.select(
        *(col(field.column).cast(field.kind) for field in WAREHOUSE_FIELDS)
    )


def _collect_month_partitions(df: DataFrame) -> set[int]:
    return set(df.agg(collect_set(month_number("date_for"))).first()[0])


def _month_partition(day: date) -> int:
    return day.year * 100 + day.month


def _month_partition_range(start_date: date, end_date: date) -> range:
    return range(_month_partition(start_date), _month_partition(end_date) + 1)
