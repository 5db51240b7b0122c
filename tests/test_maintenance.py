"""Tests that warehouse maintenance and export jobs are atomic and idempotent."""

from datetime import date

import pytest
from pyspark.sql.functions import now

from stepledger.errors import ControlTotalsDiffer, RejectedInput
from stepledger.plans import export, maintenance
from stepledger.storage.location import Location
from stepledger.storage.outputs import current_folder
from stepledger.storage.warehouse import Warehouse
from tests.support.builders import (
    day,
    make_record,
    make_records_df,
    make_warehouse_df,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import InjectedFailure, inject_failure

APRIL_ROW = ("1", date(2016, 4, 1), 100, 1.0, 2000, 0, 0.0, 0)
NULL_KEY_ROWS = [
    (None, day(0), 1, 1.0, 1, 0, 0.0, 0),
    ("1", None, 2, 1.0, 1, 0, 0.0, 0),
]
WAREHOUSE_ROWS = [
    APRIL_ROW,
    ("1", day(0), 300, 1.0, 2000, 200, 0.0, 0),
    ("1", day(0), 300, 1.0, 2000, 0, 0.0, 0),
    ("1", day(2), 700, 1.0, 2000, 0, 0.0, 0),
    *NULL_KEY_ROWS,
]


@pytest.fixture
def target(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.create()
    warehouse.append(make_warehouse_df(spark, WAREHOUSE_ROWS))
    return warehouse


@pytest.fixture
def aside(tmp_path):
    return str(tmp_path / "aside")


def fail_before_commit(target, job):
    with inject_failure(Location, "write_new_text"), pytest.raises(InjectedFailure):
        job()
    assert_same_rows(target.read(), WAREHOUSE_ROWS)


def test_repair_is_atomic_and_idempotent(spark, target, aside):
    fail_before_commit(target, lambda: maintenance.repair_target(target, aside))
    repaired_rows = [WAREHOUSE_ROWS[1], ("1", day(2), 700, 1.0, 2000, 400, 0.0, 0)]
    assert_same_rows(
        maintenance.repair_target(target, aside),
        [(*repaired_rows[0], 2), (*repaired_rows[1], 1)],
    )
    assert maintenance.repair_target(target, aside).isEmpty()
    assert_same_rows(target.read(), [APRIL_ROW, *repaired_rows])
    assert_same_rows(spark.read.parquet(current_folder(aside)), NULL_KEY_ROWS)


def test_upsert_is_atomic_and_idempotent(spark, target, aside):
    records_df = make_records_df(
        spark,
        [
            make_record(1, day(1), None),
            make_record(1, day(2), 900),
            make_record(None, day(1)),
        ],
    )
    fail_before_commit(
        target, lambda: maintenance.upsert_records(records_df, target, aside)
    )
    expected = [
        APRIL_ROW,
        WAREHOUSE_ROWS[1],
        ("1", day(1), 0, 1.0, 2000, 0, 0.0, 0),
        ("1", day(2), 900, 1.0, 2000, 0, 0.0, 0),
    ]
    for _ in range(2):
        maintenance.upsert_records(records_df, target, aside)
        assert_same_rows(target.read(), expected)
    assert_same_rows(
        spark.read.parquet(current_folder(f"{aside}/stored")), NULL_KEY_ROWS
    )
    assert (
        spark.read.parquet(current_folder(f"{aside}/records")).first().status == "no_id"
    )


def test_backfill_overwrites_date_range_without_rewriting_other_partitions(
    spark, target
):
    records_df = make_records_df(
        spark, [make_record(1, day(-40), 10), make_record(1, day(1), 50)]
    )
    april_files = target.read_dates(APRIL_ROW[1], APRIL_ROW[1]).inputFiles()
    fail_before_commit(
        target, lambda: maintenance.backfill(records_df, target, day(1), day(2))
    )
    for _ in range(2):
        maintenance.backfill(records_df, target, day(1), day(2))
        backfilled_row = ("1", day(1), 50, 1.0, 2000, 40, 0.0, 0)
        assert_same_rows(
            target.read(), [*WAREHOUSE_ROWS[:3], backfilled_row, *NULL_KEY_ROWS]
        )
    assert len(april_files) == 1 and april_files[0] in target.read().inputFiles()
    with pytest.raises(RejectedInput):
        maintenance.backfill(records_df, target, day(2), day(1))


def test_replay_appends_only_missing_rows_and_reports_malformed_files(
    spark, tmp_path, target, aside
):
    csv_line = "1,2016-04-01,100.0,1,2000,0,0,0\n"
    files = {
        "a.csv": f"header\n{csv_line * 3}",
        "b.csv": f"header\n{csv_line}1,2016-04",
    }
    archive = write_files(tmp_path / "archive", files)
    fail_before_commit(
        target, lambda: maintenance.replay_archives(spark, archive, target, aside)
    )
    appended_df, rejected_df = maintenance.replay_archives(
        spark, archive, target, aside
    )
    assert (collect_rows(appended_df), collect_rows(rejected_df)) == (
        [APRIL_ROW] * 2,
        [("b.csv", 1)],
    )
    assert maintenance.replay_archives(spark, archive, target, aside).appended.isEmpty()


def test_catalog_table_export_overwrites_previous_export(spark, tmp_path, target):
    output_dir = tmp_path / "copy"
    export.export_warehouse(spark, target, str(output_dir))
    make_warehouse_df(spark, [APRIL_ROW]).createOrReplaceTempView("april")
    totals_df = export.export_warehouse(spark, "april", str(output_dir))
    assert collect_rows(totals_df) == [(APRIL_ROW[1], 1, 1, 100, 1.0, 2000)]
    assert [path.name for path in output_dir.glob("current/*=*")] == [
        "date_for=2016-04-01"
    ]


def test_export_can_seed_new_warehouse(spark, tmp_path, target):
    export.export_warehouse(spark, target, str(tmp_path / "copy"))
    restored = Warehouse(
        spark, str(tmp_path / "restored"), current_folder(str(tmp_path / "copy"))
    )
    restored.create()
    restored.append(make_warehouse_df(spark, [APRIL_ROW]))
    assert_same_rows(restored.read(), [*WAREHOUSE_ROWS, APRIL_ROW])
    assert restored.newest_date() == day(2)


def test_export_is_not_published_if_source_changes_during_write(
    spark, tmp_path, target
):
    nondeterministic_df = target.read().withColumn(
        "total_distance_diff", now().cast("double")
    )
    with pytest.raises(ControlTotalsDiffer):
        export.export_rows(nondeterministic_df, str(tmp_path / "copy"))
    assert not (tmp_path / "copy" / "current").exists()


def test_incremental_upsert_rewrites_only_changed_partitions(
    spark, tmp_path, target, aside
):
    initial_records = [
        make_record(1, day(offset), 1000 + offset) for offset in (30, 60, 90)
    ]
    late_record = make_record(1, day(40), 5)
    maintenance.upsert_records(make_records_df(spark, initial_records), target, aside)
    files_before = set(target.read().inputFiles())
    merged_df = maintenance.upsert_records(
        make_records_df(spark, [late_record, initial_records[2]]), target, aside
    )

    new_files = set(target.read().inputFiles()) - files_before
    assert {path.split("/")[-2] for path in new_files} == {"part=201607", "part=201608"}
    assert dict(merged_df.groupBy("action").count().collect()) == dict(
        kept=5, inserted=1, updated=1
    )
    single_batch_target = Warehouse(spark, str(tmp_path / "at once"))
    single_batch_target.create()
    single_batch_target.append(make_warehouse_df(spark, WAREHOUSE_ROWS))
    maintenance.upsert_records(
        make_records_df(spark, [*initial_records, late_record]),
        single_batch_target,
        aside,
    )
    for df in (target.read(), merged_df.drop("action")):
        assert_same_rows(df, collect_rows(single_batch_target.read()))

    target.append(make_warehouse_df(spark, [APRIL_ROW]))
    maintenance.upsert_records(make_records_df(spark, [late_record]), target, aside)
    assert_same_rows(target.read(), collect_rows(single_batch_target.read()))
