"""Tests that raw-file queries match a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq

from stepledger.queries import files, loads, steps, streams
from stepledger.queries.loads_sql import INCREMENTAL_LOAD_EXACT
from stepledger.schemas import START_DATE
from tests.support import by_hand
from tests.support.compare import assert_same_rows, connect_duckdb


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_warehouse_rows(data_dir):
    return [tuple(row.values()) for row in table(data_dir, "warehouse_days")]


def get_latest_warehouse_date(data_dir):
    return max(
        (row[1] for row in read_warehouse_rows(data_dir) if row[1]), default=None
    )


def read_export_objects(data_dir):
    exports = by_hand.parse_export_files(table(data_dir, "landing_files"))
    return [record for _, objects in exports for record in objects or []]


def get_records_with_positions(landing_files):
    return [
        (path, position, *values)
        for path, objects in by_hand.parse_export_files(landing_files)
        for position, (status, values) in enumerate(
            map(by_hand.check, objects or []), 1
        )
        if status == "ok"
    ]


def read_handoff_records(data_dir):
    texts = (file["file_text"] for file in table(data_dir, "handoff_files"))
    return [record for text in texts for record in by_hand.parse_csv_records(text)]


def strip_invalid_utf8(file):
    return file["file_bytes"].decode("utf-8", "ignore").encode()


def test_ingest_landing_tree(result_of, data_dir):
    expected = [
        (
            file["file_path"],
            len(file["file_bytes"]),
            hashlib.sha256(file["file_bytes"]).hexdigest(),
        )
        for file in table(data_dir, "landing_files")
    ]
    assert_same_rows(result_of(files.ingest_landing_tree), expected)


def test_resent_exports(result_of, data_dir):
    paths_by_content = defaultdict(list)
    for file in table(data_dir, "landing_files"):
        if file["file_bytes"] and dict(by_hand.parse_export_files([file])):
            paths_by_content[file["file_bytes"]].append(file["file_path"])
    expected = [
        (
            hashlib.sha256(content).hexdigest(),
            len(content),
            len(paths),
            min(paths),
            max(paths),
        )
        for content, paths in paths_by_content.items()
        if len(paths) > 1
    ]
    assert_same_rows(result_of(files.resent_exports), expected)


def test_incremental_load(result_of, data_dir):
    latest_date = get_latest_warehouse_date(data_dir)
    incremental_records = [
        r
        for r in by_hand.get_valid_records(read_export_objects(data_dir))
        if r[1] >= (latest_date or START_DATE)
    ]
    expected = [
        row for row in by_hand.changes(incremental_records) if row[1] != latest_date
    ]
    assert_same_rows(
        result_of(loads.incremental_load), by_hand.cast_id_to_string(expected)
    )


def test_extract_new_records(result_of, data_dir):
    watermark = get_latest_warehouse_date(data_dir) or START_DATE
    expected = [
        (person_id, record["ActivityDate"], *measures)
        for record in read_export_objects(data_dir)
        for person_id, day, *measures in by_hand.get_valid_records([record])
        if day >= watermark
    ]
    assert_same_rows(result_of(files.extract_new_records), expected)


def test_transform_handoff_files(result_of, data_dir):
    expected = by_hand.changes(
        by_hand.get_valid_records(read_handoff_records(data_dir))
    )
    assert_same_rows(result_of(files.transform_handoff_files), expected)


def test_activity_profile(result_of, data_dir):
    def compute_percentages(minutes):
        total = 0 if None in minutes else sum(minutes)
        return [value / total * 100 if total else 0.0 for value in minutes]

    expected = [
        (*row[:2], *compute_percentages(row[5:]))
        for row in by_hand.get_valid_records(read_handoff_records(data_dir))
    ]
    assert_same_rows(result_of(files.activity_profile), expected)


def test_source_file_gate(result_of, data_dir):
    watermark = get_latest_warehouse_date(data_dir) or START_DATE

    def classify_export(objects):
        if objects is None:
            return "unreadable", None, None, None, None
        raw_dates = [record.get("ActivityDate") for record in objects]
        dates = [by_hand.activity_date(text) for text in raw_dates if text is not None]
        invalid_count = dates.count(None)
        new_count = sum(day >= watermark for day in dates if day)
        status = "bad_date" if invalid_count else "load" if new_count else "nothing_new"
        return status, len(objects), raw_dates.count(None), invalid_count, new_count

    exports = by_hand.parse_export_files(table(data_dir, "landing_files"))
    expected = [(path, *classify_export(objects)) for path, objects in exports]
    assert_same_rows(result_of(files.source_file_gate), expected)


def test_recover_invalid_utf8(result_of, data_dir):
    expected = []
    for file in table(data_dir, "landing_files"):
        valid_bytes = strip_invalid_utf8(file)
        bytes_dropped = len(file["file_bytes"]) - len(valid_bytes)
        objects = by_hand.parse_json_objects(valid_bytes)
        if bytes_dropped and file["file_path"].endswith(".json"):
            count = None if objects is None else len(objects)
            expected.append(
                (
                    file["file_path"],
                    bytes_dropped,
                    hashlib.sha256(valid_bytes).hexdigest(),
                    count,
                )
            )
    assert_same_rows(result_of(files.recover_invalid_utf8), expected)


def test_json_union_schema(result_of, data_dir):
    record_count, paths_by_key, type_counts_by_key = (
        0,
        defaultdict(set),
        defaultdict(Counter),
    )
    for file in table(data_dir, "landing_files"):
        if not file["file_path"].endswith(".json"):
            continue
        for record in by_hand.parse_json_objects(file["file_bytes"]) or []:
            record_count += 1
            for key, value in record.items():
                paths_by_key[key].add(file["file_path"])
                type_counts_by_key[key][type(value)] += 1
    expected = [
        (key, len(paths_by_key[key]), counts.total(), record_count - counts.total())
        + (
            counts[type(None)],
            counts[by_hand.RawJsonNumber],
            counts[str],
            counts[bool] + counts[list] + counts[dict],
        )
        for key, counts in type_counts_by_key.items()
    ]
    assert_same_rows(result_of(files.json_union_schema), expected)


def test_csv_inferred_schema(result_of, data_dir):
    expected = []
    for file in table(data_dir, "handoff_files"):
        header, *rows = by_hand.parse_csv_rows(file["file_text"]) or [[]]
        for index, name in enumerate(header):
            cells = [row[index] for row in rows if index < len(row) and row[index]]
            counts = (len(cells), len(rows) - len(cells))
            expected.append(
                (
                    file["file_path"],
                    index + 1,
                    name,
                    by_hand.infer_column_type(cells),
                    *counts,
                )
            )
    assert_same_rows(result_of(files.csv_inferred_schema), expected)


def test_validate_json_lines(result_of, data_dir):
    expected = []
    for line in table(data_dir, "activity_lines"):
        status, values = by_hand.check(by_hand.parse_strict_json(line["payload"]))
        expected.append((line["line_id"], status, *values))
    assert_same_rows(result_of(files.validate_json_lines), expected)


def test_resume_interrupted_load(result_of, data_dir):
    texts = (file["file_text"] for file in table(data_dir, "run_archives"))
    archived_counts = Counter(
        row for text in texts for row in by_hand.parse_archive_rows(text) or []
    )
    expected = (archived_counts - Counter(read_warehouse_rows(data_dir))).elements()
    assert_same_rows(result_of(loads.resume_interrupted_load), expected)


def test_archive_reconciliation(result_of, data_dir):
    def parse_run_stamp(run_stamp):
        try:
            return datetime(
                *map(
                    int,
                    re.fullmatch(r"(....)(..)(..)_(..)(..)(..)", run_stamp).groups(),
                )
            )
        except (AttributeError, ValueError):
            return None

    files_by_run = defaultdict(list)
    for file in table(data_dir, "run_archives"):
        files_by_run[file["run_stamp"]].append(
            by_hand.parse_archive_rows(file["file_text"])
        )
    warehouse_rows, seen_keys, expected = set(read_warehouse_rows(data_dir)), set(), []
    for run_stamp, parsed_files in sorted(files_by_run.items()):
        rows = [row for file_rows in parsed_files for row in file_rows or []]
        dates = [row[1] for row in rows if row[1]]
        expected.append(
            (
                run_stamp,
                parse_run_stamp(run_stamp),
                len(parsed_files),
                parsed_files.count(None),
                len(rows),
            )
            + (min(dates, default=None), max(dates, default=None))
            + (
                sum(row not in warehouse_rows for row in rows),
                sum(row[:2] in seen_keys for row in rows),
            )
        )
        seen_keys |= {row[:2] for row in rows}
    assert_same_rows(result_of(files.archive_reconciliation), expected)


def test_stream_export_ingest(result_of, data_dir):
    expected = get_records_with_positions(table(data_dir, "landing_files"))
    assert_same_rows(result_of(streams.stream_export_ingest), expected)


def test_stream_line_quality(result_of, data_dir):
    counts_by_hour = defaultdict(Counter)
    for line in table(data_dir, "activity_lines"):
        status, _ = by_hand.check(by_hand.parse_strict_json(line["payload"]))
        counts_by_hour[line["received_at"].replace(minute=0, second=0, microsecond=0)][
            status
        ] += 1
    statuses = ("malformed", "no_date", "bad_date", "bad_value", "ok")
    expected = [
        (hour, counts.total(), *(counts[s] for s in statuses))
        for hour, counts in counts_by_hour.items()
    ]
    assert_same_rows(result_of(streams.stream_line_quality), expected)


def test_scan_json_array(result_of, data_dir):
    expected = get_records_with_positions(table(data_dir, "landing_files"))
    assert_same_rows(result_of(steps.scan_json_array), expected)


def test_scan_json_lenient_utf8(result_of, data_dir):
    landing_files = table(data_dir, "landing_files")
    invalid_utf8_files = [
        file for file in landing_files if strip_invalid_utf8(file) != file["file_bytes"]
    ]
    assert_same_rows(
        result_of(steps.scan_json_lenient_utf8),
        get_records_with_positions(invalid_utf8_files),
    )


def test_scan_json_union_schema(result_of, data_dir):
    expected = [
        (path, position, key, record[key] if key == "Note" else None)
        for path, objects in by_hand.parse_export_files(
            table(data_dir, "landing_files")
        )
        for position, record in enumerate(objects or [], 1)
        for key in record or [None]
    ]
    cells_df = result_of(steps.scan_json_union_schema)
    notes_df = cells_df.selectExpr(
        "file_path", "position", "key", "if(key = 'Note', text, NULL)"
    )
    assert_same_rows(notes_df, expected)


def test_scan_csv_infer(result_of, data_dir):
    cells = [
        (file["file_path"], position, key, record.get(key) or None)
        for file in table(data_dir, "handoff_files")
        for header in by_hand.parse_csv_rows(file["file_text"])[:1]
        for position, record in enumerate(
            by_hand.parse_csv_records(file["file_text"]), 1
        )
        for key in set(header)
    ]
    column_types = {
        name: by_hand.infer_column_type(
            [text for *_, key, text in cells if key == name and text]
        )
        for name in {key for *_, key, _ in cells}
    }

    def cast_cell(data_type, text):
        int_value = int(text) if text and data_type in ("int", "bigint") else None
        return (
            data_type,
            text,
            int_value,
            float(text) if text and data_type == "double" else None,
        )

    expected = [
        (*location, key, *cast_cell(column_types[key], text))
        for *location, key, text in cells
    ]
    assert_same_rows(result_of(steps.scan_csv_infer), expected)


def test_load_result_files(result_of, data_dir):
    latest_date = get_latest_warehouse_date(data_dir)
    results = by_hand.changes(by_hand.get_valid_records(read_handoff_records(data_dir)))
    expected = by_hand.cast_id_to_string(
        [row for row in results if row[1] != latest_date]
    )
    assert_same_rows(result_of(loads.load_result_files), expected)


def test_refresh_dashboard(result_of, data_dir):
    warehouse_rows = (
        read_warehouse_rows(data_dir)
        + connect_duckdb(data_dir).sql(INCREMENTAL_LOAD_EXACT).fetchall()
    )
    dated_rows = [row for row in warehouse_rows if row[1]]
    listing = [("listing", *row) for row in dated_rows if row[1] >= date(2016, 3, 25)]
    trend = [
        ("trend", person_id, day, None, distance, calories, None, *deltas)
        for person_id, day, _, distance, calories, _, *deltas in dated_rows
        if person_id == "4207315886"
    ]
    assert_same_rows(result_of(loads.refresh_dashboard), listing + trend)


def test_erase_people(result_of, data_dir):
    def is_erased(raw_id):
        try:
            return by_hand.number(raw_id, "bigint") in (4207315886, 9348821576)
        except ValueError:
            return False

    def erase_records(text, extract_id):
        header = None
        retained_lines = []
        erased_flags = []
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            is_record = bool(header and by_hand.parse_csv_rows(line))
            erased_flags += [is_erased(extract_id(header + line))] if is_record else []
            retained_lines += [] if is_record and erased_flags[-1] else [line]
            header = header or (line if by_hand.parse_csv_rows(line) else None)
        digest = hashlib.sha256("".join(retained_lines).encode()).hexdigest()
        return erased_flags.count(True), erased_flags.count(False), digest

    stores = [
        ("archive", "run_archives", lambda text: by_hand.parse_csv_rows(text)[1][0]),
        (
            "handoff",
            "handoff_files",
            lambda text: by_hand.parse_csv_records(text)[0].get("Id"),
        ),
    ]
    target_erased_flags = [is_erased(row[0]) for row in read_warehouse_rows(data_dir)]
    expected = [
        (
            "target",
            None,
            target_erased_flags.count(True),
            target_erased_flags.count(False),
            None,
        )
    ] + [
        (store, file["file_path"], *erase_records(file["file_text"], extract_id))
        for store, table_name, extract_id in stores
        for file in table(data_dir, table_name)
    ]
    assert_same_rows(result_of(loads.erase_people), expected)
