"""Warehouse backed by a relational database table, accessed over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession

from stepledger.errors import StorageError
from stepledger.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_FIELDS
from stepledger.storage.scratch import materialize
from stepledger.storage.warehouse import LoadTarget, cast_to_warehouse_schema

_SQL_TYPES = {
    "string": "VARCHAR(256)",
    "date": "DATE",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
}
_COLUMN_NAMES = tuple(field.key for field in WAREHOUSE_FIELDS)
_COLUMN_DDL = ", ".join(
    f"{field.key} {_SQL_TYPES[field.kind]}" for field in WAREHOUSE_FIELDS
)


class DatabaseWarehouse(LoadTarget):
    """A JDBC load target; ``properties`` holds connection properties such as user and password.

    Spark commits each partition of a JDBC write separately. Rows are therefore written to a staging
    table first, and one transaction copies them to the target and records the run in
    ``<table>_runs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        self.spark = spark
        self._url = url
        self._table = table
        self._runs = f"{table}_runs"
        self._properties = dict(properties or {})
        self._options = {
            **self._properties,
            "url": url,
            "numPartitions": str(max_connections),
        }

    def create(self) -> None:
        for table, column_ddl in (
            (self._table, _COLUMN_DDL),
            (self._runs, "RunStamp VARCHAR(15)"),
        ):
            try:
                self._execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                self._execute(f"CREATE TABLE {table} ({column_ddl})")

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by date range."""
        reader = self._reader().options(dbtable=self._table, fetchsize=10_000)
        min_date, max_date = self._fetch(
            f"SELECT MIN(dateFor) AS a, MAX(dateFor) AS b FROM {self._table}"
        )
        if min_date is not None:
            reader = reader.options(
                partitionColumn="dateFor", lowerBound=min_date, upperBound=max_date
            )
        return cast_to_warehouse_schema(
            reader.load().select(*_COLUMN_NAMES).toDF(*WAREHOUSE_COLUMNS)
        )

    def newest_date(self) -> date | None:
        return self._fetch(f"SELECT MAX(dateFor) AS newest FROM {self._table}")[0]

    def last_run(self) -> str | None:
        return self._fetch(f"SELECT MAX(RunStamp) AS newest FROM {self._runs}")[0]

    @contextmanager
    def appending(
        self, df: DataFrame, run_stamp: str | None = None
    ) -> Iterator[DataFrame]:
        df = materialize(cast_to_warehouse_schema(df))
        yield df
        staging_table = f"{self._table}_{uuid.uuid4().hex[:12]}"
        self._execute(f"CREATE TABLE {staging_table} ({_COLUMN_DDL})")
        try:
            # Some dialects cannot bind a null string to VARCHAR, so null IDs are staged as ''.
            writer = (
                df.fillna({"id": ""})
                .toDF(*_COLUMN_NAMES)
                .write.format("jdbc")
                .mode("append")
            )
            writer.options(
                **self._options, dbtable=staging_table, batchsize=10_000
            ).save()
            self._move(staging_table, df.count(), run_stamp)
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def remove(self, condition: Column) -> None:
        """Collect the raw IDs that match the condition and delete their rows in one transaction."""
        raw_ids = self.read().where(condition).select("id").distinct().collect()
        with self._transaction() as connection:
            delete_statement = connection.prepareStatement(
                f"DELETE FROM {self._table} WHERE Id = ?"
            )
            for (raw_id,) in raw_ids:
                delete_statement.setString(1, raw_id)
                delete_statement.execute()

    def _move(
        self, staging_table: str, expected_count: int, run_stamp: str | None
    ) -> None:
        staged_count = self._fetch(f"SELECT COUNT(*) AS staged FROM {staging_table}")[0]
        if staged_count != expected_count:
            raise StorageError(
                f"a retried task left {staged_count} staged rows instead of {expected_count}"
            )
        with self._transaction() as connection:
            connection.createStatement().execute(
                f"INSERT INTO {self._table} ({', '.join(_COLUMN_NAMES)}) "
                f"SELECT NULLIF(Id, ''), {', '.join(_COLUMN_NAMES[1:])} FROM {staging_table}"
            )
            if run_stamp:
                insert_statement = connection.prepareStatement(
                    f"INSERT INTO {self._runs} VALUES (?)"
                )
                insert_statement.setString(1, run_stamp)
                insert_statement.execute()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _fetch(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _execute(self, statement: str) -> None:
        with self._transaction() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
