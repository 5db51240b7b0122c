"""Exponential smoothing with window functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, lit, row_number, when

from stepledger.operators.days import person_window

# Terms are scaled up by at most this power of e, far below the largest double.
_MAX_EXPONENT = 400


def with_exponential_smoothing(
    df: DataFrame, value_col: str, weights: Mapping[str, float]
) -> DataFrame:
    """Add an exponentially weighted moving average column for each entry in ``weights``.

    For a weight ``w`` between 0 and 1, ``level = w * value + (1 - w) * level``, initialised to the
    person's first value. The recurrence is computed as a running sum of values scaled by powers
    of ``1 - w``. To avoid overflow, the sum restarts for each block of rows and the final levels
    of earlier blocks are carried forward.
    """
    block_size = max(
        1, min(int(_MAX_EXPONENT / -math.log1p(-w)) for w in weights.values())
    )
    index = col("place")
    block_offset = col("place") % block_size
    indexed = df.withColumn("place", row_number().over(person_window()) - 1)
    indexed = indexed.withColumn("block", index - block_offset)
    block_window = (
        Window.partitionBy("id", "block")
        .orderBy(index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_window = (
        Window.partitionBy("id")
        .orderBy("block", index)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_block_level(weight: float) -> Column:
        scale = F.pow(1 - weight, block_offset)
        term = col(value_col) * when(index == 0, 1.0).otherwise(weight)
        return F.sum(term / scale).over(block_window) * scale

    def compute_carryover(name: str, weight: float) -> Column:
        end_levels = collect_list(when(block_offset == block_size - 1, col(name))).over(
            prior_window
        )
        level = aggregate(
            end_levels, lit(0.0), lambda acc, x: acc * (1 - weight) ** block_size + x
        )
        return level * F.pow(1 - weight, block_offset + 1)

    return (
        indexed.withColumns(
            {name: compute_block_level(w) for name, w in weights.items()}
        )
        .withColumns(
            {
                name: col(name) + compute_carryover(name, w)
                for name, w in weights.items()
            }
        )
        .drop("place", "block")
    )
