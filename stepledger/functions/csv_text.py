"""CSV parsing and formatting for files that each have their own header.

Spark's CSV reader applies one header to every file it reads, so it cannot handle files with
different columns. Each line holds one record, and spaces around a cell are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from stepledger.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT

# Cell types from narrowest to widest: each accepts every value that the preceding types accept.
CELL_TYPES = ("int", "bigint", "double", "string")

_QUOTED_CELL = r' *+"(?:[^"]++|"")*+" *+'


def split_csv_lines(text: Column) -> Column:
    """Split text into lines, dropping blank ones."""
    return F.filter(split(text, r"\r?\n|\r\z"), lambda line: trim(line) != "")


def split_csv_cells(line: Column) -> Column:
    """Split a line into cells and unquote them, without trimming."""

    def unquote(cell: Column) -> Column:
        inner = substr(trim(cell), lit(2), length(trim(cell)) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unescaped).otherwise(cell)

    cells = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_QUOTED_CELL}|[^,]*+),")
    )
    return when(line.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )


def format_csv_line(cells: Column) -> Column:
    """Format cells as one CSV line, escaped so that ``unescape_cell`` restores each exactly.

    Nulls become empty cells and empty strings are quoted. Backslashes, line breaks and leading or
    trailing spaces use JSON escape sequences.
    """

    def quote(cell: Column) -> Column:
        escaped = cell
        for char, escape_seq in (
            ("\\", r"\\"),
            ('"', '""'),
            ("\r", r"\r"),
            ("\n", r"\n"),
        ):
            escaped = replace(escaped, lit(char), lit(escape_seq))
        escaped = regexp_replace(escaped, r"\A | \z", r"\\u0020")
        quoted = concat(lit('"'), escaped, lit('"'))
        return when(cell.rlike(r'[",\r\n\\]|\A\z|\A | \z'), quoted).otherwise(cell)

    return array_join(transform(cells, quote), ",", null_replacement="")


def unescape_cell(cell: Column) -> Column:
    """Undo the escaping of ``format_csv_line`` on a cell returned by ``split_csv_cells``."""

    def unescape(part: Column) -> Column:
        for escape_seq, char in ((r"\r", "\r"), (r"\n", "\n"), (r"\u0020", " ")):
            part = replace(part, lit(escape_seq), lit(char))
        return part

    return array_join(transform(split(cell, r"\\\\"), unescape), "\\")


def infer_column_type(cell: Column) -> Column:
    """Aggregate trimmed cells to the narrowest type that fits all, or ``string`` if none exist."""
    int_value = when(cell.rlike(INTEGER_TEXT), cell.try_cast("bigint"))
    type_index = (
        when(int_value.between(-(2**31), 2**31 - 1), CELL_TYPES.index("int"))
        .when(int_value.isNotNull(), CELL_TYPES.index("bigint"))
        .when(cell.rlike(DECIMAL_TEXT), CELL_TYPES.index("double"))
        .when(cell.isNotNull(), CELL_TYPES.index("string"))
    )
    return coalesce(get(lit(list(CELL_TYPES)), F.max(type_index)), lit("string"))
