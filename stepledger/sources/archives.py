"""Validation of archived batches: CSV files whose cells map to warehouse columns by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, size, trim

from stepledger.functions.dates import parse_load_date
from stepledger.functions.numbers import blank_to_null
from stepledger.operators.records import ValidationResult, with_parsed_numbers
from stepledger.operators.skew import salted_left_join
from stepledger.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_FIELDS
from stepledger.sources.csv_files import explode_cells, split_header
from stepledger.storage.scratch import materialize


def validate_archives(files_df: DataFrame) -> ValidationResult:
    """Return the rows from valid files, and the rejected files with their ``bad_lines`` count.

    A file is valid if every line after the header has eight cells, each empty or parseable as its
    column's type. Both results retain all columns of ``files_df`` except ``file_text``.
    """
    metadata_columns = [name for name in files_df.columns if name != "file_text"]
    id_cell, date_cell, *numeric_cells = (
        get("cells", index) for index in range(len(WAREHOUSE_FIELDS))
    )
    cells_df = explode_cells(split_header(files_df), *metadata_columns)
    typed_df = with_parsed_numbers(
        cells_df, dict(zip(WAREHOUSE_FIELDS[2:], numeric_cells, strict=True))
    ).withColumns(
        {"id": blank_to_null(id_cell), "date_for": parse_load_date(trim(date_cell))}
    )
    is_valid_date = col("date_for").isNotNull() | blank_to_null(date_cell).isNull()
    is_valid_line = (
        (size("cells") == len(WAREHOUSE_FIELDS)) & is_valid_date & col("numbers_fit")
    )
    lines_df = materialize(
        typed_df.select(
            *metadata_columns, *WAREHOUSE_COLUMNS, is_valid_line.alias("fits")
        )
    )
    rejected_df = materialize(
        lines_df.where(~col("fits"))
        .groupBy(*metadata_columns)
        .agg(count("*").alias("bad_lines"))
    )
    accepted_df = lines_df.drop("fits")
    if not rejected_df.isEmpty():
        joined_df = salted_left_join(
            accepted_df, rejected_df.select("file_path", "bad_lines"), ["file_path"]
        )
        accepted_df = joined_df.where(col("bad_lines").isNull()).drop("bad_lines")
    return ValidationResult(accepted_df, rejected_df)
