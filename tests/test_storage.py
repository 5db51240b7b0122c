"""Tests for scratch storage, output publishing, tables and the run archive."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from stepledger.errors import StorageError
from stepledger.storage.archive import RunArchive
from stepledger.storage.location import Location
from stepledger.storage.outputs import current_folder, publish_parquet
from stepledger.storage.scratch import materialize, scratch_folder, scratch_scope
from stepledger.storage.table import Table
from tests.support.builders import make_warehouse_df
from tests.support.compare import assert_same_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    paths = [
        Location(spark, path).uri for path in materialize(spark.range(9)).inputFiles()
    ]
    assert paths and all(
        path.startswith(Location(spark, checkpoint_dir).uri) for path in paths
    )


def test_scratch_scope_deletes_only_its_own_directories(spark):
    before = scratch_folder(spark, "before")
    with scratch_scope():
        inside = scratch_folder(spark, "inside")
    after = scratch_folder(spark, "after")
    assert [Location(spark, path).exists() for path in (before, inside, after)] == [
        1,
        0,
        1,
    ]


def test_failed_publish_preserves_previous_output_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for row_count in (5, 3):
        publish_parquet(spark.range(row_count), str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        publish_parquet(
            spark.range(1).where(raise_error("on purpose").isNull()), str(tmp_path)
        )
    assert spark.read.parquet(current_folder(str(tmp_path))).count() == 3
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_table_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition=col("id") % 2)
    table.create(spark.range(0).schema)
    table.append(spark.range(4), {"step": 1})
    snapshot_df = table.read()
    table.replace(spark.range(9, 10), partitions=[1])

    reopened = Table(spark, str(tmp_path))
    reopened.create(spark.range(0).schema)
    assert_same_rows(snapshot_df, [(0,), (1,), (2,), (3,)])
    assert_same_rows(reopened.read(), [(0,), (2,), (9,)])
    assert reopened.mark("step") == 1


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path, monkeypatch):
    slow_writer = Table(spark, str(tmp_path))
    fast_writer = Table(spark, str(tmp_path))
    slow_writer.create(spark.range(0).schema)
    original_write = Location.write_new_text

    def write_after_concurrent_commit(location, text):
        monkeypatch.undo()
        fast_writer.append(spark.range(1))
        original_write(location, text)

    monkeypatch.setattr(Location, "write_new_text", write_after_concurrent_commit)
    with pytest.raises(StorageError):
        slow_writer.append(spark.range(5))
    assert slow_writer.read().count() == 1


def test_table_writes_preserve_adopted_source_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "old"))
    original_files = sorted(Path(tmp_path / "old").iterdir())
    table = Table(spark, str(tmp_path / "new"))
    table.create(spark.range(0).schema, adopt=str(tmp_path / "old"))
    table.append(spark.range(3, 4))
    assert table.read().count() == 4
    table.replace(spark.range(1))
    assert (
        table.read().count() == 1
        and sorted(Path(tmp_path / "old").iterdir()) == original_files
    )


def test_create_rejects_existing_data_with_missing_columns(spark, tmp_path):
    spark.range(3).toDF("other").write.parquet(str(tmp_path / "old"))
    with pytest.raises(StorageError, match="lacks the columns id"):
        Table(spark, str(tmp_path / "new")).create(
            spark.range(0).schema, str(tmp_path / "old")
        )


def test_run_timestamps_are_unique(spark, tmp_path):
    archive = RunArchive(spark, str(tmp_path))
    started_at = datetime(2016, 5, 9, 23, 59, 59)
    assert archive.new_stamp(started_at) == "20160509_235959"
    archive.stage(make_warehouse_df(spark, []), "20160509_235959")
    assert archive.new_stamp(started_at) == "20160510_000000"
    assert archive.new_stamp(started_at, after="20170101_000000") == "20170101_000001"
