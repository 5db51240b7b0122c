"""Small helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    reverse,
    size,
    transform,
    when,
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines an expression into every filter pushed below the projection. Filters
    on a generator's output are not pushed down, so the value goes through a one-row generator.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` or its lambdas reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def constant_array(values: list, element_type: str) -> Column:
    """Build an array from one literal, which is far cheaper to plan than a literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or null if any term is null."""
    return reduce(operator.add, terms)


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the low 33 bits of Spark's monotonic ID."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def last_index_of(keys: Column, key: Column | str) -> Column:
    """Return the 0-based index of a key's last occurrence in an array, or null if absent."""
    reverse_position = array_position(reverse(keys), key)
    return when(reverse_position > 0, size(keys) - reverse_position).cast("int")
