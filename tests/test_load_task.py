"""Tests for the standalone load task that runs after extract and transform."""

import pytest

from stepledger.errors import RejectedInput
from stepledger.plans import handoff, results
from stepledger.plans.load import load_exports, read_watermark
from stepledger.plans.results import load_results
from stepledger.schemas import EXPORT_FILE_NAME
from stepledger.storage.archive import RunArchive
from stepledger.storage.location import Location
from stepledger.storage.warehouse import Warehouse
from tests.support.builders import write_files
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import InjectedFailure, inject_failure

TWO_DAY_CSV = "header\n1,2016-06-01,10,1,1,0,0,0\n1,2016-06-02,30,1,1,20,0,0\n"


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def archive(tmp_path):
    return str(tmp_path / "archive")


def test_separate_etl_tasks_match_end_to_end_load(spark, tmp_path, target, archive):
    reference_target = Warehouse(spark, str(tmp_path / "whole"))
    handoff_dir = str(tmp_path / "handoff")
    results_dir = str(tmp_path / "results")
    for days in ((1, 2), (3,)):
        records = [
            {"Id": 1, "ActivityDate": f"6/{n}/2016", "TotalSteps": n * n} for n in days
        ]
        source = write_files(
            tmp_path / "landing", {f"{days[0]}/{EXPORT_FILE_NAME}": records}
        )
        expected_df = load_exports(
            spark, source, reference_target, str(tmp_path / "runs")
        ).appended

        handoff.extract_to_handoff(
            spark, source, handoff_dir, read_watermark(target).first().watermark
        )
        handoff.transform(spark, handoff_dir, results_dir)
        result = load_results(spark, results_dir, target, archive)
        assert_same_rows(result.appended, collect_rows(expected_df))
        assert load_results(spark, results_dir, target, archive).run_stamp is None
    assert sorted(row.total_steps_diff for row in target.read().collect()) == [0, 3, 5]
    assert_same_rows(
        RunArchive(spark, archive).read_all().drop("run_stamp"),
        collect_rows(reference_target.read()),
    )


@pytest.mark.parametrize(
    "step",
    [
        (Location, "write_new_text"),
        (RunArchive, "publish"),
        (results._LoadManifest, "retire"),
    ],
)
def test_retry_after_failure_does_not_duplicate_rows(
    spark, tmp_path, target, archive, step
):
    source = write_files(tmp_path / "results", {"a.csv": TWO_DAY_CSV})
    target.create()
    with inject_failure(*step), pytest.raises(InjectedFailure):
        load_results(spark, source, target, archive)
    load_results(spark, source, target, archive)
    assert (target.read().count(), len(RunArchive(spark, archive).stamps())) == (2, 1)


def test_drops_only_watermark_date_rows_from_new_files(
    spark, tmp_path, target, archive
):
    def load_and_get_appended_days(file_name, text):
        source = write_files(tmp_path / "results", {file_name: text})
        rows = load_results(spark, source, target, archive).appended.collect()
        return sorted(row.date_for.day for row in rows)

    assert load_and_get_appended_days("a.csv", TWO_DAY_CSV) == [1, 2]
    assert load_and_get_appended_days("b.csv", "header\n2,2016-06-02,1,1,1,0,0,0") == []
    assert load_and_get_appended_days(
        "c.csv", f"{TWO_DAY_CSV}1,2016-06-03,1,1,1,0,0,0"
    ) == [1, 3]


def test_missing_results_or_schema_mismatch_writes_nothing(
    spark, tmp_path, target, archive
):
    with pytest.raises(FileNotFoundError):
        load_results(spark, write_files(tmp_path / "results", {}), target, archive)
    source = write_files(
        tmp_path / "results", {"a.csv": TWO_DAY_CSV.replace("30", "3.5")}
    )
    with pytest.raises(RejectedInput, match="a.csv"):
        load_results(spark, source, target, archive)
    assert [path.name for path in tmp_path.rglob("*")] == ["results", "a.csv"]
