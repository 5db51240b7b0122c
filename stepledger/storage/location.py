"""Paths on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from stepledger.errors import StorageError


class Location:
    """A file or directory path, resolved the same way as by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, destination: Location) -> None:
        """Rename this file or directory, failing if the destination already exists."""
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise StorageError(f"cannot move {self.uri} to {destination.uri}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        """Atomically create a small text file at this path, failing if it already exists."""
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark.sparkContext._jvm, class_name)


class TemporaryFolder(Location):
    """A randomly named directory, created on initialization and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
