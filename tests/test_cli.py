"""End-to-end CLI tests, from input directories to output directories."""

import pytest

from stepledger.cli import main
from stepledger.commands import COMMANDS
from stepledger.schemas import EXPORT_FILE_NAME
from stepledger.storage.warehouse import Warehouse
from tests.support.builders import write_files
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path, awkward_dir, capsys):
    """Return a CLI runner that expands ``@`` to the temp directory and ``%`` to the dataset path."""
    records = [
        {"Id": 1, "ActivityDate": f"4/{n}/2016", "TotalSteps": n * n} for n in (1, 2, 3)
    ]
    write_files(tmp_path / "raw", {f"json/{EXPORT_FILE_NAME}": records})

    def run_command(command, status=0):
        argv = (
            command.replace("@", f"{tmp_path}/").replace("%", f"{awkward_dir}/").split()
        )
        assert main(argv) == status
        return "".join(capsys.readouterr())

    return run_command


def test_end_to_end_load_matches_separate_etl_tasks(spark, tmp_path, run):
    assert "1 files" in run("ingest-tree --source @raw --destination @landing")
    assert "3 rows" in run(
        "load --source @landing --target @one --archive @archive --strict"
    )
    assert "04/03/2016" in run("watermark --target @one")

    run("extract --source @landing --target @two --output @handoff")
    run("transform --source @handoff --output @results")
    assert "3 rows" in run(
        "load-results --source @results --target @two --archive @runs"
    )
    direct_df, staged_df = (
        Warehouse(spark, str(tmp_path / name)).read() for name in ("one", "two")
    )
    assert_same_rows(direct_df, collect_rows(staged_df))

    run("profile --source @handoff --output @profile")
    assert (
        spark.read.csv(str(tmp_path / "profile/shares/current"), header=True).count()
        == 3
    )
    assert "4.667" in run("leaderboard --source @handoff --output @averages")
    assert "2016-04-02" in run("trend --target @one --person 1 --output @trend")
    run("listing --target @one --first 2016-04-03 --last 2016-05-12 --output @listing")
    (part_file,) = (tmp_path / "listing" / "current").glob("*.csv")
    assert part_file.read_text().splitlines()[1:] == ["1,2016-04-03,9,0.0,0,5,0.0,0"]


def test_reports_and_replay_accept_catalog_table_and_erase_accepts_directory(
    tmp_path, run
):
    table_args = "--target catalog --table replayed_days"
    run("extract --source @raw --target @one --output @handoff")
    run("load --source @raw --target @one --archive @archive")
    assert "3 rows" in run(
        f"replay --archive @archive {table_args} --quarantine @aside"
    )
    assert "2016-04-02" in run(f"trend {table_args} --person 1 --output @trend")
    run(f"listing {table_args} --first 2016-04-03 --last 2016-05-12 --output @listing")
    (part_file,) = (tmp_path / "listing" / "current").glob("*.csv")
    assert part_file.read_text().splitlines()[1:] == ["1,2016-04-03,9,0.0,0,5,0.0,0"]
    run(
        "erase --ids 1,2 --target @one --archive @archive --handoffs @handoff --output @report"
    )
    assert "03/24/2016" in run("watermark --target @one")


def test_catch_up_and_stream_run_against_warehouse(run):
    records_path = "%activity_records.parquet"
    run(f"catch-up --records {records_path} --target @days --archive @archive")
    assert "12/31/2016" in run("watermark --target @days")
    command = f"stream --job baseline-alerts --source {records_path} --output @alerts --target @days"
    assert "baseline_steps" in run(command)


def test_maintenance_commands_run_on_seeded_table(run):
    common_args = "--records %activity_records.parquet --target @days"
    run("create --target @days --starting-from %warehouse_days.parquet")
    run(
        f"load-typed {common_args} --archive @archive --mode exact --start-date 2016-06-01"
    )
    run(f"backfill {common_args} --first 2016-05-20 --last 2016-05-21")
    assert "updated" in run(f"upsert {common_args} --quarantine @aside")
    assert "rows altered" in run("repair --target @days --quarantine @keyless")
    assert "row_count" in run("export --source @days --output @copy")


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("gate --source @raw --output @out --since 2016-05-01", "nothing_new"),
        ("recover --source @raw --destination @out", "bytes_dropped"),
        (
            "validate --lines %activity_lines.parquet --output @out --quarantine @bad",
            "malformed",
        ),
        (
            "screen --records %activity_records.parquet --output @out --quarantine @bad",
            "no_id",
        ),
        ("stream --job export-ingest --source @raw --output @out", "2016-04-03"),
        (
            "stream --job person-averages --source %activity_records.parquet --output @out",
            "42073",
        ),
        (
            "stream --job line-quality --source %activity_lines.parquet --output @out",
            "02:00:00",
        ),
        ("watermark --target catalog --table fresh_days", "03/24/2016"),
        ("query --name high_watermark --data %", "06/04/2016"),
    ],
)
def test_commands_report_their_result(run, command, shown):
    assert shown in run(command)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("transform --source @missing --output @out", "there is nothing at"),
        ("repair --target @missing --quarantine @out", "there is no table"),
        ("query --name unknown --data %", "daily_deltas"),
        ("stream --job baseline-alerts --source @raw --output @out", "--target"),
    ],
)
def test_failed_commands_print_error_and_exit_nonzero(run, command, message):
    assert message in run(command, status=1)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
