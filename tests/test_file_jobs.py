"""Tests for directory scans, chunked reads of large files and file-based ETL jobs."""

import csv
import hashlib
import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from stepledger.errors import RejectedInput
from stepledger.functions.csv_text import unescape_cell
from stepledger.operators.wide import pivot_cells
from stepledger.plans import cleaning, handoff, landing
from stepledger.schemas import EXPORT_FILE_NAME, LINE_SCHEMA
from stepledger.sources.csv_files import (
    read_csv_chunks,
    list_csv_files,
    parse_handoff_records,
    infer_typed_cells,
    read_csv_files,
)
from stepledger.sources.exports import explode_raw_records, read_exports
from stepledger.sources.tree import FileTree, write_tree
from stepledger.storage.location import Location
from stepledger.storage.outputs import current_folder
from tests.support.builders import (
    day,
    make_df,
    make_record,
    make_records_df,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import InjectedFailure, inject_failure

FILE_SCHEMA = "file_path string, file_bytes binary"


def read_file_tree(root):
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def test_scan_lists_all_files_across_multiple_passes(spark, tmp_path):
    files = {f"{a}/{b}/_deep/.{a}{b}": "x" * b for a in "abc" for b in range(3)} | {
        "top": "xy"
    }
    tree = FileTree.scan(
        spark, write_files(tmp_path / "a tree", files), folders_per_task=1
    )
    expected_sizes = [(path, len(text)) for path, text in files.items()]
    assert_same_rows(tree.listing.select("file_path", "size_bytes"), expected_sizes)
    single_file_tree = FileTree.scan(spark, str(tmp_path / "a tree" / "top"))
    assert collect_rows(single_file_tree.listing.select("file_path", "size_bytes")) == [
        ("top", 2)
    ]


def test_reingestion_overwrites_files_without_duplicates(spark, tmp_path):
    destination = str(tmp_path / "new" / "store")
    for content in (b"first and longer", b"second"):
        files = {"a b/_x": content, ".hidden": b"", "same": content}
        landing.ingest_tree(
            spark, write_files(tmp_path / "landing", files), destination
        )
        assert read_file_tree(destination) == files


def test_write_tree_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="outside the tree"):
        write_tree(
            make_df(spark, [("../escaped", b"")], FILE_SCHEMA), str(tmp_path / "tree")
        )
    assert not (tmp_path / "escaped").exists()


def test_utf8_recovery_writes_only_repaired_files(spark, tmp_path):
    # The invalid UTF-8 byte is intentional.
    files = {"a/x.json": b'[{"a\xffb":1}]', "y.json": b"[]", "z.txt": b"\xff"}
    landing.recover_utf8(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert read_file_tree(tmp_path / "out") == {"a/x.json": b'[{"ab":1}]'}


def test_utf8_recovery_preserves_characters_split_across_chunks(spark, tmp_path):
    # The invalid UTF-8 bytes are intentional.
    valid_bytes = json.dumps(
        [{"Note": "é漢😀\ufffd" * n} for n in range(9)], ensure_ascii=False
    ).encode()
    files = {
        "valid.json": valid_bytes,
        "empty.json": b"",
        "first.json": b"\x80" + valid_bytes,
        "last.json": valid_bytes + b"\xf0\x9f\x98",
        "inside.json": valid_bytes.replace(
            "😀".encode(), "😀".encode() + b"\x80" * 9, 1
        ),
        "cut.json": b"\xed\xa0\x80" + valid_bytes[:-1],
    }
    source = write_files(tmp_path / "in", files)
    destination = tmp_path / "out"
    report_df = landing.recover_utf8(spark, source, str(destination), piece_bytes=7)
    full_digest, truncated_digest = (
        hashlib.sha256(content).hexdigest()
        for content in (valid_bytes, valid_bytes[:-1])
    )
    dropped_by_path = {"first.json": 1, "last.json": 3, "inside.json": 9}
    expected = [
        (path, bytes_dropped, full_digest, 9)
        for path, bytes_dropped in dropped_by_path.items()
    ]
    assert_same_rows(report_df, [*expected, ("cut.json", 3, truncated_digest, None)])
    assert read_file_tree(destination) == dict.fromkeys(
        dropped_by_path, valid_bytes
    ) | {"cut.json": valid_bytes[:-1]}


@pytest.mark.parametrize("piece_bytes", [7, 300])
def test_export_parsing_is_independent_of_chunk_size(spark, tmp_path, piece_bytes):
    simple_records = [{"Id": number} for number in range(100)]
    edge_case_records = [
        {"Id": number, "Note": '"}, {\\', "Laps": [{}, {}]} for number in range(100)
    ]
    valid_json = {
        "plain": json.dumps(simple_records, indent=1),
        "tricky": json.dumps(edge_case_records),
    }
    # These documents are intentionally malformed.
    malformed_json = {
        "cut": json.dumps(simple_records)[:-1],
        "middle": json.dumps(simple_records).replace("50", "5 0"),
        "twice": json.dumps(simple_records) * 2,
        "comma": json.dumps(simple_records)[:-1] + " " * 400 + ",]",
        "quote": json.dumps(simple_records).replace('"Id": 50', 'Id": 50'),
    }
    files = {
        f"{name}/{EXPORT_FILE_NAME}": text
        for name, text in (valid_json | malformed_json).items()
    }
    # Invalid bytes are dropped even when they appear inside an escape sequence.
    files[f"tricky/{EXPORT_FILE_NAME}"] = (
        valid_json["tricky"].encode().replace(b"\\", b"\\\xff")
    )
    parsed_df = read_exports(
        spark, write_files(tmp_path, files), piece_bytes=piece_bytes
    )

    expected = [
        (f"{name}/{EXPORT_FILE_NAME}", n + 1, str(n))
        for name in valid_json
        for n in range(100)
    ]
    expected += [(f"{name}/{EXPORT_FILE_NAME}", None, None) for name in malformed_json]
    assert_same_rows(
        explode_raw_records(parsed_df).select("file_path", "position", "raw.Id"),
        expected,
    )
    assert parsed_df.where("size(records) > 20").isEmpty()


@pytest.mark.parametrize("piece_bytes", [1, 16, 200])
def test_csv_parsing_is_independent_of_chunk_size(spark, tmp_path, piece_bytes):
    lines = [f'6/6/2016,"é, ""{"x" * number}""",{number}' for number in range(40)]
    root = write_files(
        tmp_path, {"a.csv": " \nActivityDate,Note,Id\r\n" + "\r\n".join(lines)}
    )
    chunks_df = read_csv_files(spark, root, piece_bytes)
    assert_same_rows(
        parse_handoff_records(chunks_df).select("id"),
        [(number,) for number in range(40)],
    )
    assert chunks_df.count() > 5


def test_handoff_includes_all_keys_and_overwrites_previous_output(spark, tmp_path):
    handoff_dir = str(tmp_path / "handoff")

    def extract(*records):
        source = write_files(tmp_path / "landing", {EXPORT_FILE_NAME: list(records)})
        return handoff.extract_to_handoff(spark, source, handoff_dir, day(0))

    assert extract({"Id": 9, "ActivityDate": "6/9/2016"})
    assert extract(
        {"Id": 1, "ActivityDate": "6/6/2016", "id": "other", "Note": 'a,"b"\nc'},
        {"ActivityDate": "06/07/2016", "Id": 1, "TotalSteps": 5},
        {"Id": 1, "ActivityDate": "6/5/2016", "TooOld": 1},
        {"Id": "x", "ActivityDate": "6/8/2016", "Unsound": 1},
    )
    snapshot = read_file_tree(current_folder(handoff_dir))
    rejected_dir = current_folder(f"{handoff_dir}/_rejected")
    assert spark.read.parquet(rejected_dir).first().status == "bad_value"
    assert not extract({"Id": 1, "ActivityDate": "1/1/2016"}, {"ActivityDate": "never"})
    assert read_file_tree(current_folder(handoff_dir)) == snapshot
    assert spark.read.parquet(rejected_dir).first().status == "bad_date"

    (part_file,) = Path(current_folder(handoff_dir)).glob("part-*")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["Id", "ActivityDate", "TotalSteps", "Note", "id"],
        ["1", "6/6/2016", "", 'a,"b"\\nc', "other"],
        ["1", "06/07/2016", "5", "", ""],
    ]
    assert handoff.transform(spark, handoff_dir, str(tmp_path / "results")).count() == 2


def test_publish_profile_overwrites_both_outputs(spark, tmp_path):
    header = "Id,ActivityDate,TotalSteps," + ",".join(
        f"{level}Minutes"
        for level in ("VeryActive", "FairlyActive", "LightlyActive", "Sedentary")
    )
    for lines in (
        "9,6/1/2016",
        "1,6/6/2016,10,50,50,100,600\n1,6/7/2016,25,0,0,0,0\n1,never",
    ):
        source = write_files(tmp_path / "handoff", {"part.csv": f"{header}\n{lines}"})
        shares_df, deltas_df = handoff.profile(spark, source, str(tmp_path / "profile"))
    assert_same_rows(
        shares_df, [(1, day(0), 6.25, 6.25, 12.5, 75.0), (1, day(1), 0, 0, 0, 0)]
    )
    assert_same_rows(
        deltas_df.select("date_for", "total_steps_diff"), [(day(0), 0), (day(1), 15)]
    )


def test_transform_without_input_fails_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        handoff.transform(spark, str(tmp_path / "missing"), str(tmp_path / "results"))
    assert not any(tmp_path.iterdir())


def test_validation_quarantines_invalid_lines_or_raises_in_strict_mode(spark, tmp_path):
    payloads = ('{"Id": 1, "ActivityDate": "6/6/2016"}', '{"Id": 1}', "{'Id': 1}")
    lines_df = make_df(
        spark,
        [(line_id, None, text) for line_id, text in enumerate(payloads)],
        LINE_SCHEMA,
    )
    output_dir = str(tmp_path / "typed")
    quarantine_dir = str(tmp_path / "aside")
    with pytest.raises(RejectedInput):
        cleaning.validate_lines(lines_df, output_dir, quarantine_dir, strict=True)
    assert not any(tmp_path.iterdir())
    cleaning.validate_lines(
        lines_df.where("line_id < 2"), output_dir, quarantine_dir, strict=True
    )

    cleaning.validate_lines(lines_df, output_dir, quarantine_dir)
    valid_df, invalid_df = (
        spark.read.parquet(current_folder(path))
        for path in (output_dir, quarantine_dir)
    )
    assert collect_rows(valid_df.select("id", "date_for")) == [(1, day(0))]
    assert_same_rows(
        invalid_df.select("payload", "status"),
        zip(payloads[1:], ("no_date", "malformed")),
    )


def test_plausibility_validation_deduplicates_valid_and_quarantined_records(
    spark, tmp_path
):
    valid_record = make_record(1, day(0))
    invalid_record = make_record(None, day(0), -1)
    output_dir = str(tmp_path / "clean")
    quarantine_dir = str(tmp_path / "aside")
    cleaning.validate_plausibility(
        make_records_df(spark, [valid_record, invalid_record] * 2),
        output_dir,
        quarantine_dir,
    )
    valid_df, invalid_df = (
        spark.read.parquet(current_folder(path))
        for path in (output_dir, quarantine_dir)
    )
    assert collect_rows(valid_df.select("record_id")) == [(valid_record["record_id"],)]
    assert collect_rows(invalid_df.select("record_id", "rules")) == [
        (invalid_record["record_id"], ["no_id", "negative"])
    ]


def test_transform_reads_all_external_files_regardless_of_name(spark, tmp_path):
    paths = [
        "a/x.csv",
        "site/_index/x.csv",
        "_staging/x.csv",
        "current/x",
        ".x.crc",
        "_SUCCESS",
    ]
    files = {
        path: f"Id,ActivityDate\n{person_id},6/6/2016"
        for person_id, path in enumerate(paths)
    }
    source = write_files(tmp_path / "handoff", files)
    results_dir = str(tmp_path / "results")
    for _ in range(2):
        assert handoff.transform(spark, source, results_dir).count() == len(paths)
    for output_dir in (results_dir, current_folder(results_dir)):
        assert parse_handoff_records(read_csv_files(spark, output_dir)).count() == len(
            paths
        )


def test_transform_preserves_results_when_handoff_is_empty_or_partially_replaced(
    spark, tmp_path
):
    source = write_files(
        tmp_path / "in", {EXPORT_FILE_NAME: [{"Id": 1, "ActivityDate": "6/6/2016"}]}
    )
    handoff_dir = str(tmp_path / "handoff")
    results_dir = str(tmp_path / "results")
    handoff.extract_to_handoff(spark, source, handoff_dir, day(0))
    handoff.transform(spark, handoff_dir, results_dir)
    snapshot = read_file_tree(results_dir)
    with inject_failure(Location, "move_to", on_call=4), pytest.raises(InjectedFailure):
        handoff.extract_to_handoff(spark, source, handoff_dir, day(0))
    for incomplete_dir in (handoff_dir, write_files(tmp_path / "empty", {})):
        with pytest.raises(FileNotFoundError):
            handoff.transform(spark, incomplete_dir, results_dir)
    assert read_file_tree(results_dir) == snapshot


def test_handoff_supports_very_wide_schemas(spark, tmp_path):
    wide_records = [
        {"Id": person_id, "ActivityDate": "6/6/2016"}
        | {f"k{person_id}_{n}": n for n in range(100)}
        for person_id in range(206)
    ]
    source = write_files(tmp_path / "in", {EXPORT_FILE_NAME: wide_records})
    handoff_dir = str(tmp_path / "handoff")
    assert handoff.extract_to_handoff(spark, source, handoff_dir, day(0))
    (part_file,) = Path(current_folder(handoff_dir)).glob("part-*")
    rows = list(csv.DictReader(part_file.read_text().splitlines()))
    assert (len(rows), len(rows[0]), rows[205]["k205_99"]) == (206, 20_602, "99")


def test_extra_fields_round_trip_through_handoff(spark, tmp_path):
    string_fields = {"Break": "a\r\nb", "Escape": "a\\nb\\", " Padded ": ' "a", '}
    raw_json_fields = {
        "Nested": '{"Id":1.50,"At":[1e400,"2.5"]}',
        "Long": "0.12345678901234567890123",
    }
    record_json = json.dumps({"Id": 1.0, "ActivityDate": "6/6/2016"} | string_fields)[
        :-1
    ]
    record_json += (
        "".join(f', "{key}": {value}' for key, value in raw_json_fields.items()) + "}"
    )
    source = write_files(tmp_path / "in", {EXPORT_FILE_NAME: f"[{record_json}]"})
    handoff_dir = str(tmp_path / "handoff")
    handoff.extract_to_handoff(spark, source, handoff_dir, day(0))

    cells_df = infer_typed_cells(read_csv_chunks(list_csv_files(spark, handoff_dir)))
    restored = dict(
        cells_df.select(*(unescape_cell(col(c)) for c in ("key", "text"))).collect()
    )
    assert (
        restored
        == {"Id": "1.0", "ActivityDate": "6/6/2016"} | string_fields | raw_json_fields
    )
    pivoted_df = pivot_cells(cells_df, ["Id", "ActivityDate", "Absent"]).drop(
        "file_path"
    )
    assert collect_rows(pivoted_df) == [(1, 7, 1.0, "6/6/2016", None)]
