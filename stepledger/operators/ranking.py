"""Exact row numbers and ranks over groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, spark_partition_id

from stepledger.functions.columns import row_index_in_partition
from stepledger.operators.skew import salted_left_join
from stepledger.storage.scratch import materialize


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number as ``position``. The ordering must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    indexed = materialize(
        df.orderBy(*order_by).select(
            "*",
            spark_partition_id().alias("range"),
            row_index_in_partition().alias("in_range"),
        )
    )
    sizes = dict(indexed.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[col("range")]
    return indexed.select(*df.columns, (offset + col("in_range") + 1).alias("position"))


def with_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    value_bits: int = 32,
) -> DataFrame:
    """Add the cumulative count ``below`` each integer histogram value, and the group ``total``.

    Values are bucketed by their high bits, and the running sum is computed within and then across
    buckets. No window partition exceeds the square root of the number of possible values.
    """
    bucketed = histogram.withColumn("band", shiftright(value_col, value_bits // 2))
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum(count_col).alias("size"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_count = F.sum(count_col).over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    count_below = col("below_band") + running_count - col(count_col)
    return bucketed.join(bucket_offsets, [*keys, "band"]).select(
        *histogram.columns, count_below.alias("below"), "total"
    )


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, value_bits: int = 32
) -> DataFrame:
    """Add per-group counts of lower (``below``), equal (``tied``) and all (``total``) values."""
    df = materialize(df)
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("tied"))
    rank_counts = with_cumulative_counts(histogram, keys, value_col, "tied", value_bits)
    return salted_left_join(df, rank_counts, [*keys, value_col])
