"""Shared scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stepledger.errors import StorageError
from stepledger.session import is_single_machine
from stepledger.storage.location import TemporaryFolder

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def scratch_folder(spark: SparkSession, label: str, *, lasting: bool = False) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It is freed with the surrounding ``scratch_scope``. Without one, or if it is ``lasting``, it
    stays until the application ends.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_single_machine(spark):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    temp_dir = TemporaryFolder(spark, base_dir, f"stepledger-{label}")
    if not lasting and (scope := _scope.get(None)) is not None:
        scope.callback(temp_dir.discard)
    return temp_dir.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame, rows_per_file: int = 0, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, so it is computed only once.

    Set ``rows_per_file`` for very large rows, because readers buffer thousands of rows per batch.
    ``options`` are passed to both the writer and the reader.
    """
    spark, options = df.sparkSession, options or {}
    path = f"{scratch_folder(spark, 'step')}/rows"
    df.write.option("maxRecordsPerFile", rows_per_file).options(**options).parquet(path)
    return spark.read.schema(df.schema).options(**options).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch directories."""
    path = f"{scratch_folder(spark, 'step')}/rows"
    with scratch_scope():
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
