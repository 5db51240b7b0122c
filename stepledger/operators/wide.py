"""Pivot records with differing keys into a single wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, explode_outer, map_keys, when

from stepledger.functions.csv_text import infer_column_type
from stepledger.functions.numbers import blank_to_null
from stepledger.operators.skew import salted_left_join
from stepledger.schemas import RECORD_FIELDS
from stepledger.storage.scratch import materialize

_KNOWN_KEY_ORDER = {field.key: i for i, field in enumerate(RECORD_FIELDS)}
_RECORD_KEY = ("file_path", "position")
_VALUE_COLUMN_BY_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "double": "number",
    "string": "text",
}


def collect_header_keys(df: DataFrame, map_col: str) -> list[str]:
    """Collect a map column's distinct keys: known fields in schema order, then the rest by name."""
    key_rows = df.select(explode(map_keys(map_col))).distinct().collect()
    keys = (row[0] for row in key_rows)
    return sorted(
        keys, key=lambda key: (_KNOWN_KEY_ORDER.get(key, len(_KNOWN_KEY_ORDER)), key)
    )


def explode_typed_cells(records: DataFrame) -> DataFrame:
    """Explode each record's ``raw`` string map into one row per ``key``, for any number of keys.

    ``kind`` is the narrowest type inferred from the key's values across all records. The original
    string is kept in ``text``; integer types are also cast into ``whole`` and doubles into
    ``number``. A record with no keys produces one row with a null key.
    """
    cells = materialize(
        records.select(*_RECORD_KEY, explode_outer("raw").alias("key", "text"))
    )
    value = blank_to_null(col("text"))
    dtype = col("kind")
    inferred_types = cells.groupBy("key").agg(infer_column_type(value).alias("kind"))
    return salted_left_join(cells, inferred_types, ["key"]).select(
        *_RECORD_KEY,
        "key",
        dtype,
        "text",
        when(dtype.isin("int", "bigint"), value.try_cast("bigint")).alias("whole"),
        when(dtype == "double", value.try_cast("double")).alias("number"),
    )


def pivot_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot ``explode_typed_cells`` output to a row per record and a typed column per given key."""
    key = col("key")
    dtypes = dict(
        cells.where(key.isin(list(keys))).select(key, "kind").distinct().collect()
    )
    aggregations = [count("key").alias("key_count")]
    for name in keys:
        dtype = dtypes.get(name, "string")
        value = F.max(when(key == name, col(_VALUE_COLUMN_BY_TYPE[dtype])))
        aggregations.append(value.cast(dtype).alias(name))
    return cells.groupBy(*_RECORD_KEY).agg(*aggregations)
