"""Tests for loading export files into the warehouse: load modes, archiving and failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest

from stepledger.errors import RejectedInput, StorageError
from stepledger.operators.watermarks import LoadMode
from stepledger.plans.load import (
    load_exports,
    load_month_by_month,
    load_records,
    read_watermark,
)
from stepledger.plans.maintenance import replay_archives
from stepledger.schemas import EXPORT_FILE_NAME
from stepledger.storage.archive import RunArchive
from stepledger.storage.catalog import CatalogWarehouse
from stepledger.storage.location import Location
from stepledger.storage.outputs import INDEX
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


def make_export_record(person_id, activity_date, steps, distance, calories):
    keys = ("Id", "ActivityDate", "TotalSteps", "TotalDistance", "Calories")
    return dict(
        zip(keys, (person_id, activity_date, steps, distance, calories), strict=True)
    )


INITIAL_EXPORT = [
    make_export_record(1, "3/24/2016", 500, 0.5, 1500),
    make_export_record(1, "3/26/2016", 9000, 6.0, 1700),
    make_export_record(1, "3/25/2016", 11000, 7.25, 1800),
    make_export_record(8000000002, "3/23/2016", 100, 0.25, 1400),
    make_export_record(8000000002, "3/25/2016", 4000, 2.5, 2100) | {"Device": "band"},
    {"Id": 8000000003, "TotalSteps": 777},
]
INCREMENTAL_EXPORT = [
    make_export_record(1, "3/27/2016", None, 4.5, 1600),
    make_export_record(1, "3/28/2016", 12000, 8.0, 1900),
    make_export_record(8000000002, "04/02/2016", 6500, 4.25, 2300),
    make_export_record(8000000003, "3/27/2016", 0, 0.0, 1300),
]
FULL_HISTORY_ROWS = [
    ("1", date(2016, 3, 24), 500, 0.5, 1500, 0, 0.0, 0),
    ("1", date(2016, 3, 25), 11000, 7.25, 1800, 10500, 6.75, 300),
    ("1", date(2016, 3, 26), 9000, 6.0, 1700, -2000, -1.25, -100),
    ("1", date(2016, 3, 27), 0, 4.5, 1600, 0, -1.5, -100),
    ("1", date(2016, 3, 28), 12000, 8.0, 1900, 0, 3.5, 300),
    ("8000000002", date(2016, 3, 25), 4000, 2.5, 2100, 0, 0.0, 0),
    ("8000000003", date(2016, 3, 27), 0, 0.0, 1300, 0, 0.0, 0),
    ("8000000002", date(2016, 4, 2), 6500, 4.25, 2300, 2500, 1.75, 200),
]
ROW_WITHOUT_PREDECESSOR = (*FULL_HISTORY_ROWS[-1][:5], 0, 0.0, 0)
RELOADED_BOUNDARY_ROW = (*FULL_HISTORY_ROWS[2][:5], 0, 0.0, 0)


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def archive(tmp_path):
    return str(tmp_path / "archive")


def list_paths(directory):
    return sorted(Path(directory).rglob("*"))


@pytest.mark.parametrize(
    ("mode", "counts", "stored"),
    [
        (
            LoadMode.OVERLAP,
            [4, 4, 0],
            [*FULL_HISTORY_ROWS[:-1], ROW_WITHOUT_PREDECESSOR],
        ),
        (
            LoadMode.KEEP_BOUNDARY,
            [4, 5, 1],
            [
                *FULL_HISTORY_ROWS[:-1],
                RELOADED_BOUNDARY_ROW,
                ROW_WITHOUT_PREDECESSOR,
                ROW_WITHOUT_PREDECESSOR,
            ],
        ),
        (LoadMode.EXACT, [4, 4, 0], FULL_HISTORY_ROWS),
        (LoadMode.PER_PERSON, [4, 4, 0], FULL_HISTORY_ROWS),
    ],
)
def test_consecutive_loads_append_expected_rows(
    spark, tmp_path, target, archive, mode, counts, stored
):
    appended_counts = []
    for content in (
        INITIAL_EXPORT,
        INITIAL_EXPORT + INCREMENTAL_EXPORT,
        INITIAL_EXPORT + INCREMENTAL_EXPORT,
    ):
        source = write_files(
            tmp_path / "landing", {f"spring/{EXPORT_FILE_NAME}": content}
        )
        appended_counts.append(
            load_exports(spark, source, target, archive, mode=mode).appended.count()
        )
    assert appended_counts == counts
    assert_same_rows(target.read(), stored)
    assert_same_rows(RunArchive(spark, archive).read_all().drop("run_stamp"), stored)


def test_archive_contains_timestamped_csv_and_rejected_records(
    spark, tmp_path, target, archive
):
    bad_record = make_export_record(1, "3/29/2016", 1.5, 1, 1)
    source = write_files(
        tmp_path / "in",
        {EXPORT_FILE_NAME: [*INITIAL_EXPORT, bad_record], f"b/{EXPORT_FILE_NAME}": ""},
    )
    run_stamp = load_exports(spark, source, target, archive).run_stamp

    assert datetime.strptime(run_stamp, "%Y%m%d_%H%M%S")
    header = (
        next(Path(archive, f"results_{run_stamp}").glob("*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header == (
        "Id,dateFor,TotalSteps,TotalDistance,Calories,TotalStepsDiff,TotalDistanceDiff,CaloriesDiff"
    )
    assert_same_rows(
        RunArchive(spark, archive)
        .read_rejected(run_stamp)
        .select("file_path", "position", "status"),
        [
            (EXPORT_FILE_NAME, 6, "no_date"),
            (EXPORT_FILE_NAME, 7, "bad_value"),
            (f"b/{EXPORT_FILE_NAME}", None, "unreadable"),
        ],
    )


def test_fully_processed_exports_are_skipped_until_modified(
    spark, tmp_path, target, archive
):
    def run_load(**exports):
        undated_record = {"Id": 0}
        files = {
            f"{name}/{EXPORT_FILE_NAME}": [undated_record, *rows]
            for name, rows in exports.items()
        }
        run_stamp, appended_df = load_exports(
            spark, write_files(tmp_path / "in", files), target, archive
        )
        rejected_rows = RunArchive(spark, archive).read_rejected(run_stamp).collect()
        scanned_exports = {row.file_path[0] for row in rejected_rows}
        return scanned_exports, sorted(
            row.total_steps_diff for row in appended_df.collect()
        )

    first, second, third, fourth = (
        make_export_record(1, f"4/{n}/2016", n * n, 1, 1) for n in range(1, 5)
    )
    assert run_load(a=[first], b=[second]) == ({"a", "b"}, [0, 3])
    assert run_load(c=[third]) == ({"b", "c"}, [5])
    assert run_load(a=[first, fourth]) == ({"a", "c"}, [7])

    index_df = spark.read.parquet(*map(str, Path(archive, INDEX).rglob("*.parquet")))
    assert sorted(row.file_path[0] for row in index_df.collect()) == [
        "a",
        "a",
        "b",
        "c",
    ]


def test_loads_into_a_catalog_table(spark, archive):
    target = CatalogWarehouse(spark, "loaded_days")
    records = [make_record(1, day(0), 10), make_record(1, day(3), 40)]
    run_stamps = [
        load_records(make_records_df(spark, batch), target, archive).run_stamp
        for batch in (records[:1], records, records)
    ]
    assert run_stamps[1:] == [target.last_run(), None]
    deltas_df = spark.table("loaded_days").select("id", "date_for", "total_steps_diff")
    assert_same_rows(deltas_df, [("1", day(0), 0), ("1", day(3), 30)])


def test_load_without_new_records_writes_nothing(spark, tmp_path, target, archive):
    source = write_files(tmp_path / "landing", {EXPORT_FILE_NAME: INITIAL_EXPORT})
    load_exports(spark, source, target, archive)
    paths_before = list_paths(tmp_path)
    assert load_exports(spark, source, target, archive).run_stamp is None
    assert list_paths(tmp_path) == paths_before


@pytest.mark.parametrize(
    "content", ['[{"Id": 1', [make_export_record(1, "2016-04-02", 1, 1, 1)]]
)
def test_strict_load_raises_on_invalid_input(spark, tmp_path, target, archive, content):
    source = write_files(
        tmp_path / "landing",
        {EXPORT_FILE_NAME: INITIAL_EXPORT, f"b/{EXPORT_FILE_NAME}": content},
    )
    with pytest.raises(RejectedInput, match=f"b/{EXPORT_FILE_NAME}"):
        load_exports(spark, source, target, archive, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_load_raises_on_missing_source(spark, tmp_path, target, archive):
    with pytest.raises(FileNotFoundError):
        load_exports(spark, str(tmp_path / "nowhere"), target, archive)
    assert list_paths(tmp_path) == []


def test_unreadable_target_is_not_treated_as_empty(spark, tmp_path, target, archive):
    assert collect_rows(read_watermark(target)) == [
        (None, date(2016, 3, 24), "03/24/2016")
    ]
    target.append(make_warehouse_df(spark, FULL_HISTORY_ROWS))
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_records(make_records_df(spark, [make_record(1, day(0))]), target, archive)
    assert not Path(archive).exists()
    with pytest.raises(StorageError):
        read_watermark(
            Warehouse(spark, write_files(tmp_path / "other", {"notes.txt": "hello"}))
        )


@pytest.mark.parametrize(
    "step",
    [(RunArchive, "set_aside"), (Location, "write_new_text"), (RunArchive, "publish")],
)
def test_retry_after_failure_does_not_duplicate_rows(
    spark, tmp_path, target, archive, step
):
    records_df = make_records_df(
        spark, [make_record(1, day(0), 10), make_record(1, day(1), 30)]
    )
    target.create()
    with inject_failure(*step), pytest.raises(InjectedFailure):
        load_records(records_df, target, archive)
    assert target.read().count() in (0, 2)

    load_records(records_df, target, archive)
    assert sorted(row.total_steps_diff for row in target.read().collect()) == [0, 20]
    assert len(RunArchive(spark, archive).stamps()) == 1
    assert replay_archives(
        spark, archive, target, str(tmp_path / "aside")
    ).appended.isEmpty()


def test_monthly_load_resumes_after_failure(spark, target, archive):
    def make_received_record(offset, steps, month):
        return make_record(1, day(offset), steps, received_at=datetime(2016, month, 20))

    records = [
        make_received_record(0, 10, 6),
        make_received_record(5, 30, 6),
        make_received_record(2, 99, 7),
        make_received_record(70, 70, 8),
        make_received_record(5, 50, 8),
    ]
    records_df = make_records_df(spark, records)
    with inject_failure(RunArchive, "set_aside", on_call=2), pytest.raises(
        InjectedFailure
    ):
        load_month_by_month(records_df, target, archive)
    run_archive = load_month_by_month(records_df, target, archive)

    assert [run_stamp[:6] for run_stamp in run_archive.stamps()] == ["201606", "201608"]
    deltas_df = target.read().select("date_for", "total_steps_diff")
    assert_same_rows(deltas_df, [(day(0), 0), (day(5), 20), (day(70), 20)])


def test_per_person_mode_loads_late_arriving_records(spark, target, archive):
    initial_records = [make_record(1, day(9)), make_record(2, day(0), 100)]
    load_records(make_records_df(spark, initial_records), target, archive)
    late_df = make_records_df(
        spark,
        [*initial_records, make_record(2, day(1), 150), make_record(None, day(20))],
    )
    run_stamp, appended_df = load_records(
        late_df, target, archive, mode=LoadMode.PER_PERSON
    )
    assert collect_rows(appended_df.select("id", "date_for", "total_steps_diff")) == [
        ("2", day(1), 50)
    ]
    assert RunArchive(spark, archive).read_rejected(run_stamp).first().status == "no_id"


def test_strict_load_raises_on_file_skipped_by_lenient_load(
    spark, tmp_path, target, archive
):
    # The second export is intentionally truncated.
    source = write_files(
        tmp_path / "in",
        {EXPORT_FILE_NAME: INITIAL_EXPORT, f"b/{EXPORT_FILE_NAME}": '[{"Id": 1'},
    )
    load_exports(spark, source, target, archive)
    write_files(tmp_path / "in", {f"c/{EXPORT_FILE_NAME}": INCREMENTAL_EXPORT})
    paths_before = list_paths(tmp_path)
    with pytest.raises(RejectedInput, match=f"b/{EXPORT_FILE_NAME}"):
        load_exports(spark, source, target, archive, strict=True)
    assert list_paths(tmp_path) == paths_before


@pytest.mark.parametrize(
    ("step", "stored"),
    [((CatalogWarehouse, "_commit"), 0), ((RunArchive, "publish"), 2)],
)
def test_failed_catalog_load_completes_on_retry(spark, archive, step, stored):
    table_name = f"stopped_with_{stored}"
    target = CatalogWarehouse(spark, table_name)
    records_df = make_records_df(
        spark, [make_record(1, day(0), 10), make_record(1, day(1), 30)]
    )
    with inject_failure(*step), pytest.raises(InjectedFailure):
        load_records(records_df, target, archive)
    snapshot_df = target.read()
    assert spark.table(table_name).count() == stored

    load_records(records_df, target, archive)
    assert (spark.table(table_name).count(), snapshot_df.count()) == (2, stored)
    assert RunArchive(spark, archive).stamps() == [target.last_run()]


def test_load_records_quarantines_each_invalid_record_once(spark, target, archive):
    records = []
    for offset, invalid_date in enumerate(("never", "soon")):
        records += [make_record(1, day(offset)), make_record(1, invalid_date)]
        run_stamp = load_records(
            make_records_df(spark, records), target, archive
        ).run_stamp
        rejected_df = RunArchive(spark, archive).read_rejected(run_stamp)
        assert collect_rows(rejected_df.select("activity_date")) == [(invalid_date,)]


@pytest.mark.parametrize("mode", [LoadMode.EXACT, LoadMode.PER_PERSON])
def test_load_records_scans_source_twice(spark, target, archive, mode):
    records_df = make_records_df(
        spark, [make_record(1, day(0)), make_record(1, day(1)), make_record(1, "never")]
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    target.create()
    target.append(make_warehouse_df(spark, FULL_HISTORY_ROWS))
    load_records(
        records_df.mapInArrow(count_rows, records_df.schema), target, archive, mode=mode
    )
    assert rows_scanned.value == 2 * 3
