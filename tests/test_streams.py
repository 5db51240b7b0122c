"""Test that streaming output is independent of batching, input order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from stepledger.queries import streams, streams_sql
from stepledger.schemas import DELIVERY_SCHEMA, EXPORT_FILE_NAME, LINE_SCHEMA
from stepledger.sources.dataset import Dataset
from stepledger.sources.feeds import read_parquet_stream
from stepledger.storage.location import Location
from stepledger.streaming import baselines, deltas, ingest, sessions, totals
from stepledger.streaming.jobs import StreamSink
from stepledger.streaming.tables import UpsertTable
from tests.support.builders import (
    make_arrow_table,
    day,
    make_df,
    make_record,
    write_files,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.faults import inject_failure

NOON = datetime(2016, 7, 1, 12)


class StreamHarness:
    """Write input files and process them with a streaming job that restarts on each run."""

    def __init__(self, spark, folder, job, schema=DELIVERY_SCHEMA):
        self.folder = folder
        self.schema = schema
        self.deliveries = 0
        (folder / "feed").mkdir()
        source_dir = str(folder / "feed")
        sink = StreamSink(str(folder / "job"))
        self.start = lambda: job(
            read_parquet_stream(spark, source_dir, schema, batch_bytes=1), sink
        )

    def deliver(self, rows):
        self.deliveries += 1
        table = make_arrow_table(rows, self.schema)
        pq.write_table(table, self.folder / "feed" / f"{self.deliveries}.parquet")

    def run(self, *rows):
        if rows:
            self.deliver(rows)
        return self.start().finish()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash just after a batch is written."""
        commits_dir = self.folder / "job" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ):
            path.unlink()

    def run_shuffled_with_a_crash(self, table_path):
        rows = pq.read_table(table_path).to_pylist()
        random.Random(0).shuffle(rows)
        self.deliver(rows[0::3])
        self.run(*rows[1::3])
        self.forget_last_commit()
        return self.run(*rows[2::3])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            ingest.drop_redeliveries, streams_sql.STREAM_DROP_REDELIVERIES, id="once"
        ),
        pytest.param(deltas.daily_deltas, streams_sql.STREAM_DAILY_DELTAS, id="deltas"),
        pytest.param(
            totals.person_averages, streams_sql.STREAM_PERSON_AVERAGES, id="averages"
        ),
        pytest.param(
            totals.sliding_activity, streams_sql.STREAM_SLIDING_ACTIVITY, id="sliding"
        ),
        pytest.param(
            sessions.sync_sessions, streams_sql.STREAM_SYNC_SESSIONS, id="sessions"
        ),
        pytest.param(
            sessions.silence_alerts, streams_sql.STREAM_SILENCE_ALERTS, id="silences"
        ),
    ],
)
def test_record_streams_handle_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, job, sql
):
    harness = StreamHarness(spark, tmp_path, job)
    result_df = harness.run_shuffled_with_a_crash(
        f"{awkward_dir}/activity_records.parquet"
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def test_baseline_alerts_handle_out_of_order_input_and_crash(
    spark, sample_dir, tmp_path
):
    warehouse_df = Dataset(spark, sample_dir).stored_days()
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda df, sink: baselines.start_baseline_alerts(df, warehouse_df, sink),
    )
    result_df = harness.run_shuffled_with_a_crash(
        f"{sample_dir}/activity_records.parquet"
    )
    assert_matches_sql(result_df, streams_sql.STREAM_BASELINE_ALERTS, sample_dir)


def test_line_quality_handles_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path
):
    harness = StreamHarness(spark, tmp_path, ingest.line_quality, LINE_SCHEMA)
    result_df = harness.run_shuffled_with_a_crash(
        f"{awkward_dir}/activity_lines.parquet"
    )
    assert_same_rows(
        result_df, collect_rows(streams.stream_line_quality(spark, awkward_dir))
    )


def test_late_record_updates_next_delta_and_stale_version_is_ignored(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, deltas.daily_deltas)

    def run_and_collect_deltas(*records):
        return sorted(
            collect_rows(harness.run(*records).select("date_for", "total_steps_diff"))
        )

    invalid_records = (make_record(None, day(0)), make_record(1, "2/30/2016"))
    assert run_and_collect_deltas(
        make_record(1, day(0), 100), make_record(1, day(2), 900), *invalid_records
    ) == [
        (day(0), 0),
        (day(2), 800),
    ]
    late_record = make_record(1, day(1), 300)
    stale_record = make_record(1, day(2), 5, received_at=NOON)
    assert run_and_collect_deltas(late_record, stale_record) == [
        (day(0), 0),
        (day(1), 200),
        (day(2), 600),
    ]
    job = harness.start()
    job.finish()
    assert sorted(row.status for row in job.read_rejected().collect()) == [
        "bad_date",
        "no_id",
    ]


def test_late_record_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, sessions.sync_sessions)
    timestamps = [NOON + timedelta(minutes=30 * i) for i in range(3)]
    first, middle, last = (
        make_record(1, day(offset), received_at=ts)
        for offset, ts in enumerate(timestamps)
    )
    after_gap = make_record(
        1, None, received_at=timestamps[2] + timedelta(minutes=30, microseconds=1)
    )
    assert harness.run(first, last, after_gap).count() == 3
    assert_same_rows(
        harness.run(middle, first),
        [
            (1, timestamps[0], timestamps[2], 3, 3),
            (1, after_gap["received_at"], after_gap["received_at"], 1, 0),
        ],
    )


def test_silence_alert_is_opened_closed_and_retracted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, sessions.silence_alerts)

    def run_and_collect_alerts(person_id, days):
        return collect_rows(
            harness.run(
                make_record(person_id, None, received_at=NOON + timedelta(days=days))
            )
        )

    harness.deliver([make_record(1, None, received_at=NOON)])
    assert run_and_collect_alerts(None, 7) == []
    assert run_and_collect_alerts(None, 8) == [(1, NOON, None)]
    assert run_and_collect_alerts(1, 10) == [(1, NOON, NOON + timedelta(days=10))]
    assert run_and_collect_alerts(1, 5) == []


def test_recovers_from_failure_between_table_commits(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, deltas.daily_deltas)
    harness.run(make_record(1, day(1), 100))
    with inject_failure(Location, "write_new_text", on_call=2), pytest.raises(
        StreamingQueryException
    ):
        harness.run(make_record(1, day(0), 30), make_record(None, day(0)))
    job = harness.start()
    assert_same_rows(job.finish().select("total_steps_diff"), [(0,), (70,)])
    assert job.read_rejected().count() == 1


def test_recovers_from_failure_between_state_update_and_table_commit(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, sessions.silence_alerts)
    harness.run(make_record(1, None, received_at=NOON))
    with inject_failure(Location, "write_new_text"), pytest.raises(
        StreamingQueryException
    ):
        harness.run(make_record(2, None, received_at=NOON + timedelta(days=9)))
    assert collect_rows(harness.run()) == [(1, NOON, None)]


@pytest.mark.parametrize(
    "job", [deltas.daily_deltas, sessions.sync_sessions, sessions.silence_alerts]
)
def test_single_record_updates_one_state_row_without_reading_previous_output(
    spark, tmp_path, job
):
    harness = StreamHarness(spark, tmp_path, job)
    harness.run(
        *(
            make_record(person_id, day(offset))
            for person_id in range(50)
            for offset in range(9)
        )
    )
    for path in (tmp_path / "job").rglob("*.parquet"):
        path.write_bytes(b"deliberately damaged for this test")
    harness.deliver([make_record(7, day(9), received_at=datetime(2016, 10, 2))])
    query = harness.start().query
    query.awaitTermination()
    (batch_progress,) = (
        progress for progress in query.recentProgress if progress.numInputRows
    )
    assert {operator.numRowsUpdated for operator in batch_progress.stateOperators} == {
        1
    }


def test_export_backlog_is_split_into_batches_by_size(spark, tmp_path):
    export = [{"Id": 1, "ActivityDate": "6/6/2016", "Note": "x" * 100_000}]
    root = write_files(
        tmp_path / "in", {f"{site}/{EXPORT_FILE_NAME}": export for site in range(12)}
    )
    job = ingest.ingest_exports(spark, root, StreamSink(str(tmp_path / "job")), 500_000)
    assert job.finish().count() == 12
    assert len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def test_exports_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    def upload_export(site, content):
        write_files(tmp_path / "upload", {EXPORT_FILE_NAME: content})
        (tmp_path / "upload").rename(tmp_path / "landing" / site)

    def start_ingestion(trigger_seconds):
        root = write_files(tmp_path / "landing", {})
        return ingest.ingest_exports(
            spark, root, StreamSink(str(tmp_path / "job"), trigger_seconds)
        )

    job = start_ingestion(1)
    with ThreadPoolExecutor() as executor:
        future = executor.submit(job.finish)
        try:
            for expected_count, site in enumerate(("a", "_b"), 1):
                upload_export(site, [{"Id": 1}, {"Id": 2, "ActivityDate": "6/6/2016"}])
                deadline = time.monotonic() + 120
                while job.read().count() < expected_count:
                    assert time.monotonic() < deadline and not future.done()
        finally:
            job.query.stop()
    upload_export("c", [{"Id": 3, "ActivityDate": "6/7/2016"}])
    upload_export("d", "")

    job = start_ingestion(None)
    assert_same_rows(
        job.finish().select("file_path", "position", "id"),
        [
            (f"a/{EXPORT_FILE_NAME}", 2, 2),
            (f"_b/{EXPORT_FILE_NAME}", 2, 2),
            (f"c/{EXPORT_FILE_NAME}", 1, 3),
        ],
    )
    statuses = sorted(row.status for row in job.read_rejected().collect())
    assert statuses == ["no_date", "no_date", "unreadable"]


def test_starting_stream_preserves_session_config(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    StreamHarness(spark, tmp_path, totals.person_averages).run(make_record(1, day(0)))
    assert dict(spark.conf.getAll) == original_conf


def test_upsert_table_compacts_batches_and_is_idempotent(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL("key int, value int"), ["key"]
    )
    for batch_id in (*range(8), 7, 8):
        rows = [(0, batch_id, False), (batch_id % 3 + 1, batch_id, batch_id == 6)]
        table.upsert(
            make_df(spark, rows, "key int, value int, is_retracted boolean"), batch_id
        )
    assert_same_rows(table.read(), [(0, 8), (2, 7), (3, 8)])
    assert_same_rows(table.read(before=7), [(0, 6), (2, 4), (3, 5)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
