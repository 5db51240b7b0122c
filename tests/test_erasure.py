"""Tests that erasure deletes only the given person's records and replay cannot restore them."""

import pytest

from stepledger.plans.erasure import erase_people
from stepledger.plans.load import load_records
from stepledger.plans.maintenance import replay_archives
from stepledger.storage.archive import RunArchive
from stepledger.storage.catalog import CatalogWarehouse
from stepledger.storage.location import Location
from stepledger.storage.warehouse import Warehouse
from tests.support.builders import (
    day,
    make_record,
    make_records_df,
    make_warehouse_df,
    write_files,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import InjectedFailure, inject_failure


def test_erasure_resumes_after_failure_and_is_idempotent(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path / "warehouse"))
    archive = str(tmp_path / "archive")
    records = [
        make_record(12, day(0)),
        make_record(120, day(0)),
        make_record(None, day(0)),
        make_record(7, day(40)),
    ]
    load_records(make_records_df(spark, records), target, archive)
    unaffected_files = target.read_dates(day(40), day(40)).inputFiles()
    files = {
        "a.csv": ' \nid, Id \r\n12,7\r\n\r\n7, "12.0" \r\n12\né,1.2e1',
        "b.csv": "id\n12\n",
    }
    handoff_dir = write_files(tmp_path / "handoff", files)

    with inject_failure(Location, "write_new_text"), pytest.raises(InjectedFailure):
        erase_people([12], target, archive, handoff_dir)
    assert target.read().count() == 4
    for removed_count in (1, 0):
        report_by_store = erase_people([12], target, archive, handoff_dir).groupBy(
            "store"
        )
        expected = [("target", removed_count, 3), ("archive", 0, 3), ("handoff", 0, 3)]
        assert_same_rows(
            report_by_store.sum("removed_records", "kept_records"), expected
        )

    assert (
        tmp_path / "handoff" / "a.csv"
    ).read_bytes() == b" \nid, Id \r\n12,7\r\n\r\n12\n"
    assert replay_archives(
        spark, archive, target, str(tmp_path / "aside")
    ).appended.isEmpty()
    for df in (target.read(), RunArchive(spark, archive).read_all()):
        assert_same_rows(df.select("id"), [("120",), (None,), ("7",)])
    assert target.read_dates(day(40), day(40)).inputFiles() == unaffected_files


def test_interrupted_erasure_is_atomic_for_catalog_table(spark, tmp_path):
    target = CatalogWarehouse(spark, "erased_days")
    target.create()
    ids_by_run = {
        "20160607_000000": ["12", "7"],
        "20160608_000000": ["12.0"],
        "20160609_000000": [None],
    }
    for run_stamp, ids in ids_by_run.items():
        rows = [(person_id, day(0), 10, 1.0, 2000, 0, 0.0, 0) for person_id in ids]
        target.append(make_warehouse_df(spark, rows), run_stamp)
    dirs = [
        write_files(tmp_path / name, {"a.csv": "Id\n12\n"})
        for name in ("runs", "handoff")
    ]
    remaining_ids = [("7",), (None,)]

    with inject_failure(CatalogWarehouse, "_alter"), pytest.raises(InjectedFailure):
        erase_people([12], target, *dirs)
    assert target.read().count() == 4
    with inject_failure(CatalogWarehouse, "_move", on_call=2), pytest.raises(
        InjectedFailure
    ):
        erase_people([12], target, *dirs)
    assert_same_rows(target.read().select("id"), remaining_ids)

    report_df = erase_people([12], target, *dirs).where("store = 'target'")
    assert_same_rows(report_df.select("removed_records", "kept_records"), [(0, 2)])
    assert_same_rows(spark.table("erased_days").select("id"), remaining_ids)
    assert target.last_run() == max(ids_by_run)
