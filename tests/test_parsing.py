"""Test that the Spark parsers match Python reference parsers on fuzzed input."""

import json
import random

from pyspark.sql.functions import array_size, col

from stepledger.functions.dates import parse_activity_date
from stepledger.functions.json_text import json_objects, json_value_kinds
from stepledger.functions.numbers import parse_double, parse_whole_number
from stepledger.functions.utf8 import drop_invalid_utf8
from tests.support import by_hand
from tests.support.awkward import DATE_TEXTS, NUMBER_TEXTS
from tests.support.builders import make_df

VALUE = "value"


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"{VALUE} {data_type}")
    return [row[0] for row in df.select(function(col(VALUE))).collect()]


def join_random_fragments(rng, fragments, max_fragments):
    return fragments[0][:0].join(
        rng.choices(fragments, k=rng.randint(1, max_fragments))
    )


def test_drop_invalid_utf8_matches_python_decode(spark):
    rng = random.Random(1)
    fragments = list(
        map(
            bytes.fromhex, "61 62 01 80 90 a0 bd bf c0 c2 e0 ed ef f0 f4 efbfbd".split()
        )
    )
    payloads = [
        join_random_fragments(rng, [*fragments, b"\xff"], 8) for _ in range(20_000)
    ]
    expected = [payload.decode("utf-8", "ignore") for payload in payloads]
    assert (
        apply_column_function(spark, drop_invalid_utf8, payloads, "binary") == expected
    )


def test_number_parsing_matches_reference(spark):
    def parse_or_none(text, data_type):
        try:
            return by_hand.number(text, data_type)
        except ValueError:
            return None

    rng = random.Random(2)
    texts = [
        join_random_fragments(rng, [*"00019.e-+", "922337203685477580"], 6)
        for _ in range(5000)
    ]
    texts = [text for text in texts if len(text.partition("e")[2]) < 9]
    texts += [text.strip() for text in NUMBER_TEXTS]
    assert apply_column_function(spark, parse_whole_number, texts) == [
        parse_or_none(t, "bigint") for t in texts
    ]
    assert apply_column_function(spark, parse_double, texts) == [
        parse_or_none(t, "double") for t in texts
    ]


def test_date_parsing_accepts_only_valid_calendar_dates(spark):
    years = ("0001", "1582", "1900", "2000", "2015", "2016", "9999")
    texts = [
        f"{month}/{day}/{year}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    texts += DATE_TEXTS
    assert apply_column_function(spark, parse_activity_date, texts) == list(
        map(by_hand.activity_date, texts)
    )


def test_json_parsing_matches_python_on_corrupted_input(spark):
    rng = random.Random(3)
    valid_json = json.dumps(
        [{"Id": 12.0, "a": [-1e30, None, {"b": True}]}, {"Calories": 'x"\\\n'}, {}]
    )

    def make_corrupted_json():
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"[]{}\",:\\ 0.e-'\t"])
            text = text[:position] + inserted + text[position + rng.randrange(3) :]
        return text

    texts = [make_corrupted_json() for _ in range(5000)]
    parsed = (by_hand.parse_json_objects(text.encode()) for text in texts)
    expected = [None if objects is None else len(objects) for objects in parsed]
    assert 500 < expected.count(None) < 4500
    for parse in (json_objects, json_value_kinds):
        assert (
            apply_column_function(spark, lambda text: array_size(parse(text)), texts)
            == expected
        )
