"""Generate a small edge-case dataset. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from stepledger.schemas import EXPORT_FILE_NAME, RECORD_FIELDS
from tests.support.builders import format_date, day, make_record, write_dataset

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
SHARED_ID = 9000000009

DATE_TEXTS = (
    *(
        "6/2/2016",
        "06/02/2016",
        "2/29/2016",
        "3/23/2016",
        "1/1/0001",
        "10/10/1582",
        "12/31/2016",
    ),
    *(
        "2/30/2016",
        "2/29/1900",
        "13/1/2016",
        "0/1/2016",
        "1/1/0000",
        "6/2/16",
        "6/2/02016",
    ),
    *(
        "2016-06-02",
        " 6/2/2016",
        "6/2/2016 ",
        "6/2/2016\n",
        "٦/2/2016",
        "006/2/2016",
        "",
    ),
)

NUMBER_TEXTS = (
    *(
        "12",
        "-3",
        "+7",
        "007",
        "12.0",
        "12.",
        "1.2e1",
        "1200E-2",
        ".5e1",
        "0e999999999",
        "-0.0",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "2.147483648e9",
        "9223372036854775807.0",
    ),
    *(
        "9223372036854775808",
        "9007199254740993.0",
        "12.5",
        "12.0000000000000000001",
        "1e-400",
    ),
    *(
        "1e400",
        "1e-999999999",
        "0.99999999999999999999",
        "1,204",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
    ),
    *("0x10", "1_000", "1 2", "--1", "e5", ".", "١٢", " 12 ", "", "  "),
)

JSON_TEXTS = (
    *(
        "",
        " ",
        "null",
        "12",
        '"text"',
        "[]",
        " [ ] ",
        "{}",
        "[{}]",
        "[null]",
        "[1]",
        '[""]',
    ),
    *(
        "[[]]",
        "[[{}]]",
        "[{},]",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}] x",
        "{},{}",
        "{} {}",
        "{}}",
        "[{}",
    ),
    *(
        "{'Id':1}",
        "{Id:1}",
        '{"Id":01}',
        '{"Id":1.}',
        '{"Id":+1}',
        '{"Id":NaN}',
        '{"x":-Infinity}',
    ),
    *('{"x":"\\q"}', '{"Id":"\\q"}', '{"x":"a\tb"}', '{"x":1,}', '{"x":1 /* note */}'),
    "\N{BOM}{}",
    *(
        '[]],"values":[[]',
        '{}],"corrupt":null,"values":[{},{}',
        '{"x":tru}',
        '{"Id":1.0.0}',
    ),
    '{"ActivityDate":"x","ActivityDate":"6/20/2016","Id":1,"Id":2,"values":[],"corrupt":"yes"}',
    '{"ActivityDate":"6/20/2016","ActivityDate":null}',
    '{"activitydate":"6/20/2016","":0,"a.b":"`"}',
    '{"\\u0041ctivityDate":"6\\/21\\/2016","Id":3,"Note":"a \\"b\\",\\r\\nc \\\\"}',
    '{"ActivityDate":"6/23/2016","Id":4," Id":"other","Calories ":9}',
    '{"ActivityDate":20160620}',
    '{"ActivityDate":["6/20/2016"]}',
    '\n {"Nested":{"ActivityDate":"x","k":1,"k":[{},{}]},"ActivityDate":"6/22/2016"}\r\n\t',
)


def write_edge_case_dataset(data_dir: Path) -> str:
    rng = random.Random(7)
    json_records = [_random_json_record(rng) for _ in range(400)]
    run_timestamps = ["20160313_023000", "20160601_235959", "20160631_000000"] * 9
    return write_dataset(
        data_dir,
        activity_records=generate_edge_case_records(rng),
        warehouse_days=[_random_warehouse_row(rng) for _ in range(900)],
        activity_lines=[
            (i, _random_arrival_time(rng), payload)
            for i, payload in enumerate([None, *JSON_TEXTS, *json_records])
        ],
        landing_files=[
            (path, _random_arrival_time(rng), content)
            for path, content in _random_landing_files(rng, json_records)
        ],
        handoff_files=[
            (f"_in/batch {i}/.part.csv", _random_handoff_csv(rng)) for i in range(25)
        ]
        + [
            ("empty.csv", ""),
            ("header.csv", "Id, ActivityDate\r\n"),
            ("blank.csv", " \n\n"),
        ]
        + [("cut.csv", "ActivityDate,Id\r\n6/6/2016,5\r")],
        run_archives=[
            (f"{i}.csv", timestamp, _random_archive_csv(rng))
            for i, timestamp in enumerate(run_timestamps)
        ]
        + [("none.csv", "latest", ""), ("late.csv", "20160601_235960", "header")],
    )


def generate_edge_case_records(rng: random.Random) -> list[dict]:
    """Generate typical time series, a shared account, many duplicates and extreme values."""
    records = [
        make_record(
            user_id,
            day(offset),
            _maybe_edge_case(rng, rng.randrange(0, 16000, 500), None, -1, 65535),
            _maybe_edge_case(
                rng, rng.randrange(80) / 8, None, math.nan, math.inf, -math.inf, -0.0
            ),
            _maybe_edge_case(rng, rng.randrange(1500, 3000), None, 0),
            tuple(
                _maybe_edge_case(rng, rng.randrange(500), None, -1) for _ in range(4)
            ),
            datetime(2016, 6, 7)
            + timedelta(days=offset, minutes=30 * rng.randrange(4)),
        )
        for user_id in (None, 0, -5, 7, 7, 4207315886, 2**63 - 1)
        for offset in range(-30, 115)
        if rng.random() < 0.8 and offset % 50 > (user_id or 0) % 11
    ]
    records += [
        make_record(
            SHARED_ID,
            day(rng.randrange(2)),
            rng.randrange(3),
            received_at=_random_arrival_time(rng),
        )
        | {"calories": rng.choice((None, *range(400)))}
        for _ in range(5000)
    ]
    records += [make_record(SHARED_ID, day(3), 5)] * 4000
    records += [
        make_record(8, text, received_at=_random_arrival_time(rng))
        for text in (None, *DATE_TEXTS)
    ]
    records += [
        make_record(9, day(offset), 10_000, 0.1, minutes=(0, 0, 0, 0))
        for offset in range(45)
    ]
    records += [make_record(9, day(45), 1, 0.0)]
    records += [
        make_record(10, day(offset), extreme, calories=extreme, minutes=(extreme,) * 4)
        for offset, extreme in enumerate((INT_MAX, INT_MIN, INT_MAX, INT_MAX))
    ]
    records += rng.sample(records, 200)
    rng.shuffle(records)
    return records


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _random_arrival_time(rng: random.Random) -> datetime:
    """Return a timestamp in or near the DST gap of the test session's time zone."""
    return datetime(2016, 3, 13, 1) + timedelta(
        minutes=rng.randrange(180), microseconds=1
    )


def _random_warehouse_row(rng: random.Random) -> tuple:
    return (
        rng.choice((None, "0", "7", "7", "007", "7.0", "9", "4207315886", "é", "a,b")),
        _maybe_edge_case(rng, day(rng.randrange(-28, -1)), None, date(2016, 3, 25)),
        _maybe_edge_case(
            rng, rng.choice((0, 1500, 10_000)), None, INT_MIN, INT_MAX, INT_MAX
        ),
        _maybe_edge_case(rng, 1.0, None, math.nan, math.inf, 2.5),
        _maybe_edge_case(rng, 2000, None, 1),
        _maybe_edge_case(rng, 0, None, INT_MIN, 5, -5),
        _maybe_edge_case(rng, 0.0, None, math.nan),
        _maybe_edge_case(rng, 0, None),
    )


def _random_json_record(rng: random.Random) -> str:
    edge_case_values = (
        *(f'"{text}"' for text in NUMBER_TEXTS),
        "null",
        "true",
        "[1]",
        '{"a":1}',
    )
    unquoted_numbers = (
        "12.0",
        "1.2e1",
        "12.5",
        "1e400",
        "9007199254740993.0",
        "1.00000000000000000001",
    )
    values = {
        field.key: _maybe_edge_case(
            rng, rng.randrange(4), *edge_case_values, *unquoted_numbers * 4
        )
        for field in RECORD_FIELDS
    }
    edge_case_dates = (text.replace("\n", "\\n") for text in DATE_TEXTS)
    text = _maybe_edge_case(
        rng, format_date(day(rng.randrange(-4, 3))), *edge_case_dates
    )
    values["ActivityDate"] = f'"{text}"'
    pairs = [
        f'"{key}" : {value}' for key, value in values.items() if rng.random() < 0.95
    ]
    return "{" + ",".join(rng.sample(pairs, len(pairs))) + "}"


def _random_landing_files(
    rng: random.Random, json_records: list[str]
) -> list[tuple[str, bytes]]:
    json_arrays = [f"[{text}]" for text in JSON_TEXTS if text.lstrip().startswith("{")]
    json_arrays += [
        "[\n" + ",\n".join(json_records[i : i + 20]) + "\n]" for i in range(0, 400, 20)
    ]
    contents = [text.encode() for text in (*JSON_TEXTS, *json_arrays)]
    invalid_utf8 = (
        b"\xff",
        b"\xc0\x80",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xef\xbf",
    )
    for content, invalid_bytes in zip(
        contents[-len(invalid_utf8) :], invalid_utf8, strict=True
    ):
        offset = rng.randrange(len(content))
        contents.append(
            invalid_bytes
            + content[:offset]
            + invalid_bytes
            + content[offset:]
            + invalid_bytes
        )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    contents.append(
        f'[{{"{replacement_char}":"{replacement_char} \N{ATHLETIC SHOE}"}}]'.encode()
        + b"\x80"
    )
    contents.append(b"\x01a\x01b\x01\xffb\xef\xbf\xbd")
    files = [
        (f"site {i}/50% + #1?/{EXPORT_FILE_NAME}", content)
        for i, content in enumerate(contents)
    ]
    non_export_content = b'[{"Other":1\xff}]'
    return files + [
        (EXPORT_FILE_NAME, contents[-3]),
        *(
            (path, non_export_content)
            for path in ("_hidden/.other.json", "a:b/[c]*.JSON", f"x{EXPORT_FILE_NAME}")
        ),
        *(
            (path, b"")
            for path in ("_SUCCESS", "deep/ä/b/c/.sync", "log.gz", ".log.gz.crc")
        ),
    ]


def _random_handoff_csv(rng: random.Random) -> str:
    header = rng.sample(
        [field.key for field in RECORD_FIELDS] + ["Note", "id", "Calories"], 10
    )

    def generate_cell(key: str) -> str:
        if key == "ActivityDate":
            text = _maybe_edge_case(
                rng, format_date(day(rng.randrange(5))), *DATE_TEXTS
            ).rstrip("\n")
        elif key == "Note":
            text = rng.choice(('say "hi", then go', "", "plain", '"'))
        else:
            text = _maybe_edge_case(rng, str(rng.randrange(4)), *NUMBER_TEXTS)
        if "," in text or '"' in text or rng.random() < 0.1:
            text = '"' + text.replace('"', '""') + '"'
        return _maybe_edge_case(rng, text, f"  {text} ")

    lines = [
        ",".join(_maybe_edge_case(rng, key, f" {key} ", f'"{key}"') for key in header)
    ]
    for _ in range(rng.randrange(30)):
        cells = [generate_cell(key) for key in header]
        lines.append(
            ",".join(_maybe_edge_case(rng, cells, cells[:6], cells + ["extra"], []))
        )
    return rng.choice(("\n", "\r\n")).join(lines + rng.choice(([], [""])))


def _random_archive_csv(rng: random.Random) -> str:
    def generate_line() -> str:
        cells = [
            "" if value is None else str(value) for value in _random_warehouse_row(rng)
        ]
        cells = ["" if text in ("nan", "inf") else text for text in cells]
        return ",".join(
            [f'"{cells[0]}"', *cells[1:4], f" {cells[4] or 0}.0 ", *cells[5:]]
        )

    lines = [generate_line() for _ in range(rng.randrange(1, 40))]
    malformed_lines = (
        "7,2016-06-01,1",
        "7,6/1/2016,1,1,1,0,0,0",
        "7,2016-06-01,1.5,1,1,0,0,0",
        ",,,,,,,,",
    )
    extra_lines = (
        [rng.choice(malformed_lines)]
        if rng.random() < 0.3
        else ["", ",,,,,,,", *lines[:3]]
    )
    return "\r\n".join(lines + extra_lines)
