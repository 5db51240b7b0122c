"""A Parquet table with atomic writes.

Spark's built-in append exposes files one at a time, so an interrupted load could advance the
watermark past rows that were never written. Here each write goes to a new directory and becomes
visible only once a small commit file references it. A table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stepledger.errors import StorageError
from stepledger.session import create_empty_df
from stepledger.storage.location import Location

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "part"

CommitMetadata = dict[str, int | str]


@dataclasses.dataclass(frozen=True)
class _Commit:
    version: int
    schema: dict
    adopted: list[str]
    folders: dict[str, int]
    marks: CommitMetadata

    def followed_by(self, **changes: object) -> _Commit:
        return dataclasses.replace(self, version=self.version + 1, **changes)

    def within(self, partitions: Container[int] | None) -> set[str]:
        selected_partitions = (
            set(self.folders.values()) if partitions is None else partitions
        )
        return {
            path
            for path, partition in self.folders.items()
            if partition in selected_partitions
        }


class Table:
    """A directory-based table with a commit log.

    ``partition`` is an integer expression that assigns each row to a partition; partitions can be
    read and replaced independently. ``sort_by`` orders the rows in each file. A write can include
    commit metadata (``marks``), such as the run timestamp, which is committed atomically with the
    rows so that the next run knows where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition: Column | None = None,
        sort_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self._root = Location(spark, root)
        self._partition = lit(0) if partition is None else partition
        self._sort_by = sort_by
        self._seen = 0

    def create(self, schema: StructType, adopt: str | None = None) -> None:
        """Create the table if it does not exist; an existing table is left unchanged.

        ``adopt`` is the path of Parquet data to register as the table's initial rows. That data is
        never copied or modified. It is unpartitioned, so it is included whenever any partition is
        read or replaced.
        """
        if self._commit_file(0).exists():
            return
        if set(self._root.names()) - {_COMMITS_DIR}:
            raise StorageError(f"{self._root.uri} holds files but is not a table")
        external_paths = [Location(self.spark, adopt).uri] if adopt else []
        if adopt and (
            missing_columns := set(schema.names)
            - set(self.spark.read.parquet(adopt).columns)
        ):
            raise StorageError(
                f"{adopt} lacks the columns {', '.join(sorted(missing_columns))}"
            )
        self._commit(
            _Commit(0, schema.toNullable().jsonValue(), external_paths, {}, {})
        )

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default), unaffected by later writes."""
        head = self._head()
        df = self._scan(head, self._paths(head.within(partitions)))
        return df.unionByName(self._scan(head, head.adopted)) if head.adopted else df

    def partitions(self) -> set[int]:
        """Return the non-empty partitions."""
        return set(self._head().folders.values())

    def mark(self, key: str) -> int | str | None:
        """Return the latest value of a commit metadata key, or None if it was never set."""
        return self._head().marks.get(key)

    @contextmanager
    def appending(
        self, rows: DataFrame, marks: CommitMetadata | None = None
    ) -> Iterator[DataFrame]:
        """Write the rows, yield them as stored, and commit the append if the block succeeds."""
        head = self._head()
        added_dirs = self._write(rows, head)
        yield self._scan(head, self._paths(added_dirs))
        marks = head.marks | (marks or {})
        self._commit(head.followed_by(folders=head.folders | added_dirs, marks=marks))

    def append(self, rows: DataFrame, marks: CommitMetadata | None = None) -> DataFrame:
        """Append the rows and return them as stored."""
        with self.appending(rows, marks) as stored_df:
            return stored_df

    def replace(
        self,
        rows: DataFrame,
        partitions: Container[int] | None = None,
        marks: CommitMetadata | None = None,
        notes: tuple[str, ...] = (),
    ) -> DataFrame:
        """Overwrite the data selected by ``read(partitions)`` and return the new rows as stored.

        ``notes`` lists extra columns that are written and returned but not added to the table
        schema. Replaced files are retained for readers that still reference them.
        """
        head = self._head()
        replaced_dirs = head.within(partitions)
        retained_dirs = {
            path: partition
            for path, partition in head.folders.items()
            if path not in replaced_dirs
        }
        extended_schema = StructType(
            [*StructType.fromJson(head.schema), *(rows.schema[name] for name in notes)]
        )
        extended_commit = dataclasses.replace(head, schema=extended_schema.jsonValue())
        added_dirs = self._write(rows, extended_commit)
        marks = head.marks | (marks or {})
        self._commit(
            head.followed_by(
                adopted=[], folders=retained_dirs | added_dirs, marks=marks
            )
        )
        return self._scan(extended_commit, self._paths(added_dirs))

    def _write(self, rows: DataFrame, commit: _Commit) -> dict[str, int]:
        schema = StructType.fromJson(commit.schema)
        relative_path = f"data/{uuid.uuid4().hex}"
        data_dir = self._root / relative_path
        (
            rows.select(*(col(field.name).cast(field.dataType) for field in schema))
            .withColumn(_PARTITION_COLUMN, self._partition)
            .sortWithinPartitions(_PARTITION_COLUMN, *self._sort_by)
            .write.parquet(data_dir.uri, partitionBy=_PARTITION_COLUMN)
        )
        partition_dirs = (
            dir_name
            for dir_name in data_dir.names()
            if dir_name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            f"{relative_path}/{dir_name}": int(dir_name.partition("=")[2])
            for dir_name in partition_dirs
        }

    def _paths(self, relative_paths: Iterable[str]) -> list[str]:
        return [f"{self._root.uri}/{path}" for path in sorted(relative_paths)]

    def _scan(self, commit: _Commit, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit_file(self, version: int) -> Location:
        return self._root / f"{_COMMITS_DIR}/{version:010d}.json"

    def _head(self) -> _Commit:
        """Find the latest commit by exponential search from the last seen version."""
        if not self._commit_file(self._seen).exists():
            raise StorageError(f"there is no table at {self._root.uri}")
        stride = 1
        while stride:
            if self._commit_file(self._seen + stride).exists():
                self._seen, stride = self._seen + stride, stride * 2
            else:
                stride //= 2
        return _Commit(**json.loads(self._commit_file(self._seen).read_text()))

    def _commit(self, commit: _Commit) -> None:
        self._commit_file(commit.version).write_new_text(
            json.dumps(dataclasses.asdict(commit))
        )
        self._seen = commit.version
