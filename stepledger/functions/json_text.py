"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes and NaN, ignores content after the first value and
returns partial results for malformed input. These parsers return null unless the input is exactly
one standard JSON value with the expected structure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    left,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    transform_values,
    when,
    xxhash64,
)

from stepledger.functions.columns import last_index_of
from stepledger.schemas import NUMBER_FIELDS, RECORD_FIELDS

# The two schemas for parsing an object. Values remain strings until they are validated and cast.
RECORD_KEYS_SCHEMA = (
    "struct<" + ",".join(f"{field.key}:string" for field in RECORD_FIELDS) + ">"
)
ALL_KEYS_SCHEMA = "map<string,string>"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_INTEGER_KEYS = "|".join(field.key for field in NUMBER_FIELDS if field.kind != "double")
_FLOAT = (
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)
_INTEGER_FIELD_AS_FLOAT = rf'("(?:{_INTEGER_KEYS})"\s*+:\s*+){_FLOAT}'
_NEXT_FLOAT = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+){_FLOAT}'
_FLOAT_TAG = f"{uuid.uuid4().hex[:16]}#"
_STRING = r'"((?:[^"\\]++|\\.)*+")'
_STRING_TAG = "s"


def parse_json_object(text: Column, shape: str = RECORD_KEYS_SCHEMA) -> Column:
    """Parse text as exactly one JSON object; null for any other input."""
    record = _parse_single_value(
        _quote_floats(text, shape), text, shape, is_array=False
    )
    return _strip_tags(record) if shape == ALL_KEYS_SCHEMA else record


def json_objects(text: Column, shape: str = RECORD_KEYS_SCHEMA) -> Column:
    """Parse text as exactly one JSON array of objects; null for any other input."""
    records = _parse_single_value(
        _quote_floats(text, shape), text, shape, is_array=True
    )
    return transform(records, _strip_tags) if shape == ALL_KEYS_SCHEMA else records


def json_value_kinds(text: Column) -> Column:
    """Return the keys and their value types for each object in a JSON array.

    The types are ``null``, ``number``, ``string`` and ``other``. Every string is tagged before
    parsing, because ``12`` and ``"12"`` are indistinguishable afterwards.
    """

    def classify_entry(entry: Column) -> Column:
        kind = (
            when(entry["value"].isNull(), "null")
            .when(entry["value"].startswith(_STRING_TAG), "string")
            .when(left(entry["value"], lit(1)).isin("t", "f", "[", "{"), "other")
            .otherwise("number")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("key_name"), kind.alias("kind")
        )

    tagged = regexp_replace(text, _STRING, f'"{_STRING_TAG}$1')
    return transform(
        _parse_single_value(tagged, text, ALL_KEYS_SCHEMA, is_array=True),
        lambda record: transform(map_entries(deduplicate_keys(record)), classify_entry),
    )


def deduplicate_keys(record: Column) -> Column:
    """Deduplicate the keys of an object parsed with ``ALL_KEYS_SCHEMA``, keeping the last value."""
    keys = map_keys(record)
    values = map_values(record)
    distinct_keys = array_distinct(keys)
    last_values = transform(
        distinct_keys, lambda key: get(values, last_index_of(keys, key))
    )
    has_duplicates = size(distinct_keys) < size(keys)
    return when(has_duplicates, map_from_arrays(distinct_keys, last_values)).otherwise(
        record
    )


def _quote_floats(text: Column, shape: str) -> Column:
    """Quote floats that must keep their exact digits, as the parser would convert them to doubles.

    With ``ALL_KEYS_SCHEMA``, every float at any depth is quoted and tagged so it can be restored.
    """
    if shape == ALL_KEYS_SCHEMA:
        return regexp_replace(text, _NEXT_FLOAT, f'$1"{_FLOAT_TAG}$2"')
    return regexp_replace(text, _INTEGER_FIELD_AS_FLOAT, '$1"$2"')


def _strip_tags(record: Column) -> Column:
    def restore_floats(_: Column, value: Column) -> Column:
        untagged = regexp_replace(value, f'"?{_FLOAT_TAG}([-+.0-9eE]++)"?', "$1")
        return when(value.contains(_FLOAT_TAG), untagged).otherwise(value)

    return transform_values(record, restore_floats)


def _parse_single_value(
    text: Column, original_text: Column, shape: str, is_array: bool
) -> Column:
    """Parse text between two sentinels, accepting it only if it is the middle of three values.

    Each sentinel holds the hash of the original text, so the input cannot forge one.
    """
    digest = xxhash64(original_text).cast("string")
    sentinel = concat(lit('{"Id":"'), digest, lit('"}'))
    if is_array:
        sentinel = concat(lit("["), sentinel, lit("]"))
        shape = f"array<{shape}>"
    wrapped = concat(
        lit('{"values":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def extract_value(parsed: Column) -> Column:
        first, value, last = (get(parsed["values"], i) for i in range(3))
        is_valid = parsed["corrupt"].isNull() & (size(parsed["values"]) == 3)
        for parsed_sentinel in (first, last):
            is_valid &= (get(parsed_sentinel, 0) if is_array else parsed_sentinel)[
                "Id"
            ] == digest
        if is_array:
            is_valid &= forall(value, lambda record: record.isNotNull())
        return when(is_valid, value)

    parsed = from_json(wrapped, f"values array<{shape}>, corrupt string", _JSON_OPTIONS)
    return transform(array(parsed), extract_value)[0]
