"""Exact numeric parsing and safe arithmetic that never raises."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    col,
    lit,
    regexp_replace,
    signum,
    substring_index,
    trim,
    try_divide,
    when,
)

INTEGER_TEXT = r"\A[+-]?[0-9]++\z"
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_PLAIN_INTEGRAL_TEXT = r"\A[+-]?[0-9]++(?:\.0*+)?\z"

# A floating-point mean within this tolerance of a rounding boundary is treated as exactly on it.
_ROUNDING_TOLERANCE = 1e-9


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces and return null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def parse_double(text: Column) -> Column:
    """Parse a trimmed decimal string as a ``double``; null if invalid or out of range."""
    return when(text.rlike(DECIMAL_TEXT), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a trimmed decimal string as a ``bigint``: ``12``, ``12.0`` and ``1.2e1`` all give 12.

    Values are never rounded or clamped. Fractional, out-of-range and invalid input returns null.
    """
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_PLAIN_INTEGRAL_TEXT), integer_part).when(
        text.rlike(DECIMAL_TEXT), _parse_integral_decimal(text).try_cast("bigint")
    )


def _parse_integral_decimal(text: Column) -> Column:
    """Parse a decimal string as an integer; null if rounding changes its significant digits."""
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(38,0)")
    # Check the range first, because casting a decimal with a huge exponent is very slow.
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    is_exact = _significant_digits(rounded.cast("string")) == digits
    return when(digits == "", 0).when(in_range, when(is_exact, rounded))


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"[eE].*|[+.-]", ""), lit("0"))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage (0 to 100) of ``total``; null if the total is null or zero."""
    return try_divide(part, total) * 100


def mean_in_thousandths(col_name: str) -> Column:
    """Aggregate an integer column to its exact mean times 1000, rounding half away from zero."""
    total = F.sum(col_name).cast("decimal(19,0)")
    count = F.count(col_name)
    numerator = total * 2000 + when(total < 0, -count).otherwise(count)
    return when(count > 0, call_function("div", numerator, count * 2))


def round_mean(mean: Column) -> Column:
    """Round a floating-point mean to three decimals, independent of summation order."""
    return F.round(mean + signum(mean) * _ROUNDING_TOLERANCE, 3)
