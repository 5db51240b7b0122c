"""Column expressions for normalizing document text and splitting it into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.where(col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_version() -> Column:
    """Return a content hash that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(text_or_empty())


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return drop_null_ids(documents).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def words(text: Column) -> Column:
    """Split text on whitespace into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # The pattern skips single spaces, which avoids a replacement after nearly every word.
    return regexp_replace(text, rf"{SPACE}(?:{SPACE}+|(?<!\x20))", " ")
