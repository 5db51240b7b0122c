"""Validation and decoding of bytes that may contain invalid UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import is_valid_utf8, lit, make_valid_utf8, replace, when

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Escapes that preserve the input's replacement characters while those Spark inserts are removed.
_ESCAPE_SEQUENCES = (("\x01", "\x01a"), (_REPLACEMENT_CHAR, "\x01b"))


def is_utf8(content: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def drop_invalid_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping any byte that is not part of a valid sequence."""
    text = content.cast("string")
    repaired = text
    for char, escape_seq in _ESCAPE_SEQUENCES:
        repaired = replace(repaired, lit(char), lit(escape_seq))
    repaired = replace(make_valid_utf8(repaired), lit(_REPLACEMENT_CHAR), lit(""))
    for char, escape_seq in reversed(_ESCAPE_SEQUENCES):
        repaired = replace(repaired, lit(escape_seq), lit(char))
    return when(is_utf8(content), text).otherwise(repaired)
