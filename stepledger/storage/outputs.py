"""Outputs that are fully replaced on each run.

An output directory holds its latest files in ``current``. A run writes to a staging directory and
promotes it only on success, so a failed run leaves the previous output in place. Nothing is
deleted: previous versions are retained under ``_replaced``. A marker identifies the directory as a
managed output, so that readers load only ``current``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stepledger.schemas import Field, to_ddl
from stepledger.storage.location import Location

CURRENT = "current"
STAGING = "_staging"
REPLACED = "_replaced"
REJECTED = "_rejected"
INDEX = "_index"

# Empty marker directories that identify outputs and archives managed by this library.
OUTPUT_MARKER = ".stepledger-output"
ARCHIVE_MARKER = ".stepledger-archive"


def current_folder(output: str) -> str:
    """Return the path of the directory that holds an output's latest files."""
    return f"{output}/{CURRENT}"


def mark_output(spark: SparkSession, output: str) -> None:
    """Mark a directory as a managed output."""
    (Location(spark, output) / OUTPUT_MARKER).make_folder()


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path and promote it to the current output if the block succeeds."""
    mark_output(spark, output)
    root = Location(spark, output)
    run_id = f"{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = root / STAGING / run_id
    current_dir = root / CURRENT
    yield staging_dir.uri
    if current_dir.exists():
        current_dir.move_to(root / REPLACED / run_id)
    staging_dir.move_to(current_dir)


def publish_parquet(df: DataFrame, output: str) -> DataFrame:
    """Replace the output with ``df`` in Parquet format and read it back."""
    spark = df.sparkSession
    with replacing(spark, output) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(current_folder(output))


def publish_csv(df: DataFrame, output: str, fields: tuple[Field, ...]) -> DataFrame:
    """Replace the output with ``df`` in CSV format and read it back."""
    with replacing(df.sparkSession, output) as staging_path:
        write_csv(df, staging_path, fields)
    return read_csv(df.sparkSession, current_folder(output), fields)


def write_csv(df: DataFrame, path: str, fields: tuple[Field, ...]) -> None:
    """Write the fields to a new directory as UTF-8 CSV with a header and ISO dates."""
    renamed_df = df.select(*(col(field.column).alias(field.key) for field in fields))
    renamed_df.write.csv(path, header=True, escape='"')


def read_csv(spark: SparkSession, path: str, fields: tuple[Field, ...]) -> DataFrame:
    """Read CSV written by ``write_csv``, failing on any row that does not match the schema."""
    return spark.read.csv(
        path, schema=to_ddl(fields), header=True, escape='"', mode="FAILFAST"
    )
