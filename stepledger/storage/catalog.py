"""Warehouse backed by a Spark catalog table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from stepledger.errors import StorageError
from stepledger.schemas import WAREHOUSE_SCHEMA
from stepledger.storage.location import Location
from stepledger.storage.warehouse import LoadTarget, cast_to_warehouse_schema

_LOAD_ID_COLUMN = "load_id"
_REWRITE_PROPERTY = "stepledger.rewrite"


class CatalogWarehouse(LoadTarget):
    """A Parquet catalog table with one ``load_id`` partition per append.

    An append writes to an unregistered directory, then adds it as a partition named after the run
    in a single statement, so the rows and their run timestamp are committed atomically. Any table
    with the warehouse columns can be read. A new table is created at ``location``, or at the
    catalog's default location if none is given.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self._name = name
        self._location = location

    def create(self) -> None:
        location_clause = "LOCATION :folder" if self._location else ""
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({WAREHOUSE_SCHEMA}, {_LOAD_ID_COLUMN} string) "
            f"USING parquet PARTITIONED BY ({_LOAD_ID_COLUMN}) {location_clause}",
            folder=self._location,
        )

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self._name):
            raise StorageError(f"there is no table {self._name}")
        df = self.spark.table(self._name)
        if _LOAD_ID_COLUMN not in df.columns:
            return cast_to_warehouse_schema(df)
        rewritten_paths = self._rewritten_loads()
        # Filter on explicit load IDs so the returned DataFrame excludes later appends.
        unchanged_load_ids = [
            load_id for load_id in self._loads() if load_id not in rewritten_paths
        ]
        df = cast_to_warehouse_schema(
            df.where(col(_LOAD_ID_COLUMN).isin(unchanged_load_ids))
        )
        return (
            df.union(self._scan(*rewritten_paths.values())) if rewritten_paths else df
        )

    def newest_date(self) -> date | None:
        return self.read().agg(F.max("date_for")).first()[0]

    def last_run(self) -> str | None:
        return (
            max((load_id.partition("-")[0] for load_id in self._loads()), default="")
            or None
        )

    @contextmanager
    def appending(
        self, df: DataFrame, run_stamp: str | None = None
    ) -> Iterator[DataFrame]:
        self._require_loads()
        load_id = f"{run_stamp or ''}-{uuid.uuid4().hex}"
        path = self._folder(load_id).uri
        cast_to_warehouse_schema(df).sortWithinPartitions("date_for").write.parquet(
            path
        )
        yield self._scan(path)
        self._commit(load_id, path)

    def remove(self, condition: Column) -> None:
        """Delete matching rows by rewriting the affected partitions and updating their locations.

        Locations are updated one at a time, so the new directory is first recorded in a table
        property. Once it is set, ``read`` reflects the entire delete, and if the operation is
        interrupted, the next ``remove`` call completes it.
        """
        self._require_loads()
        self._move_partitions()
        df = self.spark.table(self._name)
        if not (
            load_ids := df.where(condition).agg(collect_set(_LOAD_ID_COLUMN)).first()[0]
        ):
            return
        rewrite_id = uuid.uuid4().hex
        rewrite_dir = self._folder(rewrite_id)
        retained_df = df.where(
            col(_LOAD_ID_COLUMN).isin(load_ids) & ~condition.eqNullSafe(True)
        )
        retained_df.sortWithinPartitions(_LOAD_ID_COLUMN, "date_for").write.parquet(
            rewrite_dir.uri, partitionBy=_LOAD_ID_COLUMN
        )
        for load_id in load_ids:
            (rewrite_dir / f"{_LOAD_ID_COLUMN}={load_id}").make_folder()
        self._alter(
            f"SET TBLPROPERTIES ('{_REWRITE_PROPERTY}' = :rewrite)", rewrite=rewrite_id
        )
        self._move_partitions()

    def _rewritten_loads(self) -> dict[str, str]:
        """Return the new path of each load in a delete whose location updates are incomplete."""
        properties = dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect())
        if _REWRITE_PROPERTY not in properties:
            return {}
        rewrite_dir = self._folder(properties[_REWRITE_PROPERTY])
        partition_dirs = (
            name
            for name in rewrite_dir.names()
            if name.startswith(f"{_LOAD_ID_COLUMN}=")
        )
        return {
            dir_name.removeprefix(f"{_LOAD_ID_COLUMN}="): (rewrite_dir / dir_name).uri
            for dir_name in partition_dirs
        }

    def _move_partitions(self) -> None:
        if rewritten_paths := self._rewritten_loads():
            for load_id, path in rewritten_paths.items():
                self._move(load_id, path)
            self._alter(f"UNSET TBLPROPERTIES ('{_REWRITE_PROPERTY}')")

    def _move(self, load_id: str, path: str) -> None:
        self._alter(
            f"PARTITION ({_LOAD_ID_COLUMN} = :load) SET LOCATION :folder",
            load=load_id,
            folder=path,
        )

    def _commit(self, load_id: str, path: str) -> None:
        self._alter(
            f"ADD PARTITION ({_LOAD_ID_COLUMN} = :load) LOCATION :folder",
            load=load_id,
            folder=path,
        )

    def _folder(self, name: str) -> Location:
        table_metadata = self._sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)"
        ).collect()
        root = next(
            row.data_type for row in table_metadata if row.col_name == "Location"
        )
        return Location(self.spark, f"{root}/_loads/{name}")

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_SCHEMA).parquet(*paths)

    def _loads(self) -> list[str]:
        self._require_loads()
        partitions = self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        return [row[0].removeprefix(f"{_LOAD_ID_COLUMN}=") for row in partitions]

    def _require_loads(self) -> None:
        if _LOAD_ID_COLUMN not in self.spark.table(self._name).columns:
            raise StorageError(
                f"{self._name} must be partitioned by {_LOAD_ID_COLUMN} to take whole loads"
            )

    def _alter(self, clause: str, **params: str) -> None:
        self._sql(f"ALTER TABLE IDENTIFIER(:name) {clause}", **params)

    def _sql(self, statement: str, **params: str | None) -> DataFrame:
        return self.spark.sql(statement, args={"name": self._name, **params})
