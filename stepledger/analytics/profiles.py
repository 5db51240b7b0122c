"""Profiling of raw files and measures to detect schema and data drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bool_and,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    stddev_samp,
    when,
)

from stepledger.functions.columns import evaluate_once
from stepledger.functions.csv_text import infer_column_type
from stepledger.functions.dates import month_start, parse_activity_date
from stepledger.functions.json_text import json_value_kinds
from stepledger.functions.numbers import blank_to_null, finite_or_null
from stepledger.functions.utf8 import drop_invalid_utf8
from stepledger.operators.records import BAD_DATE, UNREADABLE, drop_null_rows
from stepledger.schemas import MEASURES
from stepledger.sources.csv_files import explode_cells, split_header
from stepledger.storage.scratch import materialize


def validate_exports(parsed_exports: DataFrame, watermark: date) -> DataFrame:
    """Report how a strict load would handle each parsed export, with supporting counts.

    The verdict is ``unreadable``, ``bad_date``, ``nothing_new`` or ``load``.
    """
    raw_date = col("text")
    parsed_date = col("day")
    dates = parsed_exports.select(
        "file_path",
        col("records").isNotNull().alias("is_readable"),
        posexplode_outer("records.ActivityDate").alias("at", "text"),
    ).withColumn("day", parse_activity_date(raw_date))
    counts = {
        "records": F.count("at"),
        "undated": F.count("at") - F.count(raw_date),
        "bad_dates": F.count(raw_date) - F.count(parsed_date),
        "due": count_if(parsed_date >= watermark),
    }
    verdict = (
        when(col("records").isNull(), UNREADABLE)
        .when(col("bad_dates") > 0, BAD_DATE)
        .when(col("due") == 0, "nothing_new")
        .otherwise("load")
    )
    is_readable = bool_and("is_readable")
    return (
        dates.groupBy("file_path")
        .agg(*(when(is_readable, count).alias(name) for name, count in counts.items()))
        .select("file_path", verdict.alias("verdict"), *counts)
    )


def json_key_profile(files: DataFrame) -> DataFrame:
    """Profile the frequency and value types of each top-level key in the readable JSON files."""
    decoded = files.select(
        "file_path", drop_invalid_utf8(col("file_bytes")).alias("text")
    )
    parsed = decoded.withColumn("objects", evaluate_once(json_value_kinds(col("text"))))
    # Append a null sentinel entry to each object, so the null-key group gives the object count.
    entries = parsed.select("file_path", explode("objects").alias("entries")).select(
        "file_path", inline(array_append("entries", None))
    )
    value_types = ("null", "number", "string", "other")
    key_stats = materialize(
        entries.groupBy("key_name").agg(
            count_distinct("file_path").alias("files"),
            F.count("*").alias("present"),
            *(
                count_if(col("kind") == value_type).alias(f"{value_type}_values")
                for value_type in value_types
            ),
        )
    )
    object_count = key_stats.where(col("key_name").isNull()).select("present").scalar()
    return drop_null_rows(key_stats, "key_name").select(
        "key_name",
        "files",
        "present",
        (object_count - col("present")).alias("absent"),
        *(f"{value_type}_values" for value_type in value_types),
    )


def csv_column_profile(files: DataFrame) -> DataFrame:
    """Profile each column of each CSV file: inferred type, non-null count and null count."""
    split_files = split_header(files)
    column_names = split_files.select(
        "file_path", posexplode("header").alias("at", "column_name")
    )
    column_indices = sequence(lit(0), col("width") - 1)
    cells = (
        explode_cells(
            split_files.withColumn("width", size("header")), "file_path", "width"
        )
        .withColumn("at", explode(column_indices))
        .select("file_path", "at", blank_to_null(get("cells", "at")).alias("cell"))
    )
    column_stats = cells.groupBy("file_path", "at").agg(
        infer_column_type(col("cell")).alias("inferred_type"),
        F.count("cell").alias("filled_cells"),
        count_if(col("cell").isNull()).alias("null_cells"),
    )
    header_only_defaults = {
        "inferred_type": "string",
        "filled_cells": 0,
        "null_cells": 0,
    }
    return (
        column_names.distinct()
        .join(column_stats, ["file_path", "at"], "left")
        .fillna(header_only_defaults)
        .select(
            "file_path",
            (col("at") + 1).alias("position"),
            "column_name",
            *header_only_defaults,
        )
    )


def monthly_measure_profile(records: DataFrame) -> DataFrame:
    """Profile each measure by arrival month: missing values, zeros, range, mean and stddev."""
    month = month_start(col("received_at").cast("date")).alias("month_start")
    value = col("value")
    return (
        records.select(
            month,
            *(
                finite_or_null(col(name).cast("double")).alias(name)
                for name in MEASURES
            ),
        )
        .unpivot("month_start", list(MEASURES), "measure", "value")
        .groupBy("month_start", "measure")
        .agg(
            F.count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing"),
            count_if(value == 0).alias("zeros"),
            count_distinct(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_dev"),
        )
    )
