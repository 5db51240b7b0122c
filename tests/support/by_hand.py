"""Pure-Python, row-by-row reference implementations of file parsing and metric deltas."""

from __future__ import annotations

import csv
import json
import math
import re
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import Decimal
from itertools import groupby

from stepledger.schemas import EXPORT_FILE_NAME, RECORD_FIELDS, WAREHOUSE_FIELDS

_INTEGER_VALUE_BITS = {"int": 31, "bigint": 63}
_DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_strict_json(text: str | None) -> object:
    """Parse standards-compliant JSON, returning None for invalid input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def parse_json_objects(content: bytes) -> list[dict] | None:
    value = parse_strict_json(content.decode("utf-8", "ignore"))
    return (
        value
        if isinstance(value, list) and all(isinstance(v, dict) for v in value)
        else None
    )


def parse_export_files(
    files: Iterable[dict],
) -> Iterator[tuple[str, list[dict] | None]]:
    for file in files:
        if file["file_path"].rpartition("/")[2] == EXPORT_FILE_NAME:
            yield file["file_path"], parse_json_objects(file["file_bytes"])


def activity_date(text: object) -> date | None:
    match = isinstance(text, str) and re.fullmatch(
        r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text
    )
    try:
        return date(int(match[3]), int(match[1]), int(match[2])) if match else None
    except ValueError:
        return None


def number(value: object, dtype: str) -> int | float | None:
    """Parse a value as the given numeric type, raising ValueError if invalid or out of range."""
    text = value.strip(" ") if isinstance(value, str) else value
    if text in (None, ""):
        return None
    if (
        not isinstance(text, str)
        or not _DECIMAL_PATTERN.fullmatch(text)
        or math.isinf(float(text))
    ):
        raise ValueError(text)
    if dtype == "double":
        return float(text)
    decimal_value = Decimal(text)
    if (
        decimal_value != decimal_value.to_integral_value()
        or not -(2 ** _INTEGER_VALUE_BITS[dtype])
        <= decimal_value
        < 2 ** _INTEGER_VALUE_BITS[dtype]
    ):
        raise ValueError(text)
    return int(decimal_value)


def check(record: object) -> tuple[str, tuple]:
    """Return a record's validation status and its ID, date and metrics (all null if invalid)."""
    nulls = (None,) * len(RECORD_FIELDS)
    if not isinstance(record, dict):
        return "malformed", nulls
    if record.get("ActivityDate") is None:
        return "no_date", nulls
    parsed_date = activity_date(record["ActivityDate"])
    if parsed_date is None:
        return "bad_date", nulls
    try:
        return "ok", tuple(
            parsed_date if dtype == "string" else number(record.get(key), dtype)
            for key, _, dtype in RECORD_FIELDS
        )
    except ValueError:
        return "bad_value", nulls


def get_valid_records(records: Iterable[object]) -> list[tuple]:
    return [values for status, values in map(check, records) if status == "ok"]


def parse_csv_rows(text: str) -> list[list[str]]:
    lines = (line for line in re.split(r"\r?\n|\r\Z", text) if line.strip(" "))
    csv.field_size_limit(len(text) + 1)
    return [
        [cell.strip(" ") for cell in row]
        for row in csv.reader(lines, skipinitialspace=True)
    ]


def parse_csv_records(text: str) -> list[dict]:
    header, *rows = parse_csv_rows(text) or [[]]
    return [
        {key: cell or None for key, cell in zip(header, row + [""] * len(header))}
        for row in rows
    ]


def infer_column_type(cells: list[str]) -> str:
    for dtype, bits in _INTEGER_VALUE_BITS.items():
        if cells and all(
            re.fullmatch(r"[+-]?[0-9]+", cell) and -(2**bits) <= int(cell) < 2**bits
            for cell in cells
        ):
            return dtype
    return (
        "double" if cells and all(map(_DECIMAL_PATTERN.fullmatch, cells)) else "string"
    )


def parse_archive_rows(text: str) -> list[tuple] | None:
    """Parse an archive file into typed rows, returning None if any row violates the schema."""

    def cast_cell(cell: str, dtype: str) -> object:
        if not cell or dtype == "string":
            return cell or None
        if dtype == "date" and not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cell):
            raise ValueError(cell)
        return date.fromisoformat(cell) if dtype == "date" else number(cell, dtype)

    dtypes = [field.kind for field in WAREHOUSE_FIELDS]
    try:
        return [
            tuple(
                cast_cell(cell, dtype) for cell, dtype in zip(row, dtypes, strict=True)
            )
            for row in parse_csv_rows(text)[1:]
        ]
    except ValueError:
        return None


def changes(rows: Iterable[tuple]) -> list[tuple]:
    """Return each row's ID, date and three metrics, plus deltas from that user's previous row.

    Input rows must start with ID, date, steps, distance and calories.
    """

    def compute_delta(new: float | None, old: float | None) -> float:
        if new is None or old is None:
            return 0
        in_range = (
            math.isfinite(new - old)
            if isinstance(new, float)
            else -(2**31) <= new - old < 2**31
        )
        return new - old if in_range else 0

    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[:5]]
    )
    result = []
    for _, user_rows in groupby(sorted_rows, key=lambda row: row[0]):
        previous_totals = (None, None, None)
        for row in user_rows:
            totals = row[2:5]
            result.append(
                (
                    *row[:2],
                    *(v or 0 for v in totals),
                    *map(compute_delta, totals, previous_totals),
                )
            )
            previous_totals = totals
    return result


def cast_id_to_string(rows: Iterable[tuple]) -> list[tuple]:
    return [
        (None if user_id is None else str(user_id), *rest) for user_id, *rest in rows
    ]
