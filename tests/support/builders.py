"""Builders for small synthetic records, files and datasets."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stepledger.schemas import DELIVERY_SCHEMA, MINUTES, WAREHOUSE_SCHEMA
from stepledger.sources.dataset import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_record_ids = count(1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 6 June 2016."""
    return date(2016, 6, 6) + timedelta(days=offset)


def format_date(value: date) -> str:
    return f"{value.month}/{value.day}/{value.year:04d}"


def make_record(
    user_id: int | None,
    activity_date: date | str | None,
    steps: int | None = 1000,
    distance: float | None = 1.0,
    calories: int | None = 2000,
    minutes: tuple = (10, 20, 200, 1000),
    received_at: datetime = datetime(2016, 10, 1),
) -> dict:
    """Build a raw activity record with a monotonically increasing record ID."""
    return {
        "record_id": next(_record_ids),
        "received_at": received_at,
        "id": user_id,
        "activity_date": (
            format_date(activity_date)
            if isinstance(activity_date, date)
            else activity_date
        ),
        "total_steps": steps,
        "total_distance": distance,
        "calories": calories,
        **dict(zip(MINUTES, minutes, strict=True)),
    }


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    column_types = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_records_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, records, DELIVERY_SCHEMA)


def make_warehouse_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, WAREHOUSE_SCHEMA)


def write_dataset(data_dir: Path, **tables: list) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(root: Path, files: Mapping[str, bytes | str | list]) -> str:
    """Write files under ``root`` and return its path. Lists are serialized as JSON."""
    root.mkdir(exist_ok=True)
    for path, content in files.items():
        content = json.dumps(content) if isinstance(content, list) else content
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)
