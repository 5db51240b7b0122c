"""Test WARC parsing, corruption recovery and revisit resolution using synthetic captures."""

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from stepledger.llm.revisits import canonicalize_url, resolve_revisits
from stepledger.llm.warc import read_warc, with_payloads, write_warc
from tests.llm.corpora import collect_sorted_tuples

URL = "http://example.com/"
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(record_id, record_type, url, hours, block, *fields):
    fields = [f"WARC-Type: {record_type}", f"WARC-Record-ID: {record_id}", *fields]
    fields += [f"WARC-Target-URI: {url}"] if url else []
    if hours is not None:
        captured_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)
        fields.append(f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}")
    warc_header = "\r\n".join(
        ["WARC/1.1", *fields, f"content-length: {len(block)}", "\r\n"]
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id, url, hours, *headers, status=200, body=None, fields=()
):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "\r\n"]).encode()
    return make_warc_record(
        record_id,
        "response",
        url,
        hours,
        http_header + (body or record_id.encode()),
        *fields,
    )


def make_revisit_record(record_id, url, hours, *headers):
    http_header = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "\r\n"]) if headers else ""
    )
    return make_warc_record(
        record_id, "revisit", url, hours, http_header.encode(), NOT_MODIFIED
    )


def resolve_records(spark, warc_dir, records):
    (warc_dir / "crawl.warc").write_bytes(b"".join(records))
    captures_df = read_warc(spark, str(warc_dir)).selectExpr(
        "*", "1 AS resource", "2 AS outcome"
    )
    return with_payloads(resolve_revisits(captures_df)).collect()


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: gzip.compress(b"".join(records)),
    ],
    ids=["plain", "members", "one member"],
)
def test_read_preserves_payload_bytes(spark, tmp_path, pack):
    bodies = {
        "a": b"\r\n\r\nWARC/1.1\r\n\x00\xff",
        "b": random.Random(0).randbytes(3 << 20),
    }
    records = [make_warc_record("c", "warcinfo", None, None, b"x")]
    records += [
        make_response_record(
            record_id, URL, 0, "X-A: one,", "\ttwo", body=bodies[record_id]
        )
        for record_id in bodies
    ]
    (tmp_path / "a b.warc.gz").write_bytes(pack(records))
    captures_df = with_payloads(read_warc(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        captures_df, "record_id", "status", "headers", "payload", "fault"
    ) == [
        *(
            (record_id, 200, [("X-A", "one, two")], body, None)
            for record_id, body in bodies.items()
        ),
        ("c", None, None, b"x", None),
    ]


def test_read_resumes_after_corrupt_records(spark, tmp_path):
    # Both files are deliberately corrupted.
    a, b, c = (make_response_record(record_id, URL, 0) for record_id in "abc")
    (tmp_path / "1.warc").write_bytes(
        a + b"junk\nmore\n" + b"WARC/1.0\r\n\r\n" + b + c[:-6]
    )
    corrupt_member = gzip.compress(b)[:12] + b"\xff" * 30
    (tmp_path / "2.warc.gz").write_bytes(
        gzip.compress(a) + corrupt_member + gzip.compress(c) + corrupt_member[:11]
    )
    captures = (
        with_payloads(read_warc(spark, str(tmp_path))).orderBy("location").collect()
    )
    assert [row.fault or row.payload for row in captures] == [
        *(b"a", "not a record", "no length", b"b", "cut off"),
        *(b"a", "damaged gzip member", b"c", "damaged gzip member"),
    ]


def test_write_read_round_trip(spark, tmp_path):
    input_df = spark.createDataFrame(
        [("a", b"\x00one"), ("b", None)], "name string, body binary"
    )
    fields = {"WARC-Type": lit("resource"), "WARC-Record-ID": col("name")}
    write_warc(input_df, fields, col("body"), str(tmp_path))
    captures_df = with_payloads(read_warc(spark, str(tmp_path)))
    assert collect_sorted_tuples(captures_df, "record_id", "payload") == [
        ("a", b"\x00one"),
        ("b", b""),
    ]


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://Example.COM:80#top": "http://example.com/",
        "https://Me@a.test:443/A/./b/../c?z=1&utm_source=x&a=2": "https://Me@a.test/A/c?a=2&z=1",
        "https://example.com:80/a/b/..?": "https://example.com:80/a/",
        "dns:Example.com": "dns:Example.com",
        "": "",
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_revisit_outcomes_and_merged_headers(spark, tmp_path):
    original_headers = [
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 2",
        "Set-Cookie: a",
        "Age: 1",
    ]
    revisit_headers = [
        'etag: "1"',
        "Content-Length: 0",
        "SET-COOKIE: b",
        "Set-Cookie: c",
    ]
    duplicate_revisit = make_revisit_record("twice", URL, 2, 'ETag: "1"')
    resolved_rows = resolve_records(
        spark,
        tmp_path,
        [
            make_revisit_record("early", URL, 0, 'ETag: "1"'),
            make_response_record("v0", URL, 1, 'ETag: "0"'),
            make_response_record("v1", URL, 1, *original_headers),
            make_revisit_record("same instant", URL, 1, 'ETag: "1"'),
            make_revisit_record(
                "merged",
                "HTTP://EXAMPLE.com",
                2,
                *revisit_headers,
                "Connection: close, Age",
                "Age: 9",
            ),
            *(duplicate_revisit, duplicate_revisit),
            make_response_record("error", URL, 3, status=500),
            make_response_record("cut", URL, 4, fields=["WARC-Truncated: length"]),
            make_revisit_record("weak", URL, 100, 'ETag: W/"1"'),
            make_revisit_record("dated", URL, 101, "Last-Modified: Monday"),
            make_revisit_record("bare", URL, 102),
            make_revisit_record(
                "changed", URL, 103, 'ETag: "2"', "Last-Modified: Monday"
            ),
            make_response_record("v3", URL, 104, 'ETag: W/"3"'),
            make_revisit_record("strong", URL, 105, 'ETag: "3"'),
            make_response_record("plain 304", URL, 106, 'ETag: W/"3"', status=304),
            make_response_record("nowhere", None, 1),
            make_revisit_record("no url", None, 200),
            make_revisit_record("no date", URL, None),
        ],
    )
    assert sorted(
        (row.record_id, row.outcome, row.original_id, row.payload)
        for row in resolved_rows
    ) == [
        ("bare", "unvalidated", "v1", b"v1"),
        ("changed", "mismatch", "v1", None),
        ("dated", "validated", "v1", b"v1"),
        ("early", "no_original", None, None),
        ("merged", "validated", "v1", b"v1"),
        ("no date", "no_original", None, None),
        ("no url", "no_original", None, None),
        ("plain 304", "validated", "v3", b"v3"),
        ("same instant", "no_original", None, None),
        ("strong", "mismatch", "v3", None),
        *[("twice", "validated", "v1", b"v1")] * 2,
        ("weak", "validated", "v1", b"v1"),
    ]
    headers_by_id = {
        row.record_id: [f"{name}: {value}" for name, value in row.headers or []]
        for row in resolved_rows
    }
    assert headers_by_id["bare"] == original_headers
    assert headers_by_id["merged"] == [
        *original_headers[1:3],
        "Age: 1",
        revisit_headers[0],
        *revisit_headers[2:],
    ]


def test_resolves_hot_url_revisits_across_many_days(spark, tmp_path):
    rng = random.Random(0)
    response_hours, revisit_hours = (
        rng.sample(range(2_000), count) for count in (40, 600)
    )
    records = [make_response_record(str(hour), URL, hour) for hour in response_hours]
    resolved_rows = resolve_records(
        spark,
        tmp_path,
        records + [make_revisit_record(str(hour), URL, hour) for hour in revisit_hours],
    )
    assert {int(row.record_id): int(row.payload or -1) for row in resolved_rows} == {
        hour: max(
            (response_hour for response_hour in response_hours if response_hour < hour),
            default=-1,
        )
        for hour in revisit_hours
    }


def test_empty_archive_returns_no_rows(spark, tmp_path):
    assert resolve_records(spark, tmp_path, []) == []
