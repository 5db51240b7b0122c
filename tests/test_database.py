"""JDBC warehouse tests using in-memory Derby, which ships with Spark and needs no server."""

import uuid

import pytest

from stepledger.errors import StorageError
from stepledger.plans.erasure import erase_people
from stepledger.plans.export import export_warehouse
from stepledger.plans.load import load_records
from stepledger.storage.database import DatabaseWarehouse
from tests.support.builders import (
    day,
    make_record,
    make_records_df,
    make_warehouse_df,
    write_files,
)
from tests.support.compare import assert_same_rows

ROW = ("1", day(0), 10, 1.0, 2000, 0, 0.0, 0)


@pytest.fixture
def target(spark, tmp_path):
    jvm_system = spark.sparkContext._jvm.System
    jvm_system.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    return DatabaseWarehouse(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "days"
    )


def test_database_supports_incremental_load_and_export(spark, tmp_path, target):
    records = [
        make_record(1, day(0), 10),
        make_record(None, day(0), 5),
        make_record(1, day(3), 40),
    ]
    run_stamps = [
        load_records(
            make_records_df(spark, batch), target, str(tmp_path / "archive")
        ).run_stamp
        for batch in (records[:2], records, records)
    ]
    assert run_stamps[0] < run_stamps[1] == target.last_run() and run_stamps[2] is None
    assert_same_rows(
        target.read(),
        [
            ROW,
            (None, day(0), 5, 1.0, 2000, 0, 0.0, 0),
            ("1", day(3), 40, 1.0, 2000, 30, 0.0, 0),
        ],
    )
    totals_df = export_warehouse(spark, target, str(tmp_path / "copy"))
    assert_same_rows(
        totals_df, [(day(0), 2, 1, 15, 2.0, 4000), (day(3), 1, 1, 40, 1.0, 2000)]
    )


def test_failed_transaction_rolls_back(spark, target):
    target.create()
    with pytest.raises(Exception, match="truncation"):
        target.append(
            make_warehouse_df(spark, [ROW]), "a stamp that is too long for its column"
        )
    assert target.read().isEmpty() and target.newest_date() is None


def test_rows_staged_twice_are_not_loaded(spark, target, monkeypatch):
    target.create()
    df = make_warehouse_df(spark, [ROW])
    save = type(df.write).save
    monkeypatch.setattr(
        type(df.write), "save", lambda writer: (save(writer), save(writer))
    )
    with pytest.raises(StorageError):
        target.append(df)
    assert target.read().isEmpty()


def test_erasure_deletes_all_representations_of_an_id(spark, tmp_path, target):
    target.create()
    ids = ("12", " 12.0", "120", None)
    target.append(
        make_warehouse_df(spark, [(person_id, *ROW[1:]) for person_id in ids])
    )
    dirs = [
        write_files(tmp_path / name, {"a.csv": "Id\n12\n"})
        for name in ("runs", "handoff")
    ]
    for removed_count in (2, 0):
        report_df = erase_people([12], target, *dirs).where("store = 'target'")
        assert_same_rows(
            report_df.select("removed_records", "kept_records"), [(removed_count, 2)]
        )
    assert_same_rows(target.read().select("id"), [("120",), (None,)])
