"""Detect skewed keys and distribute their rows across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from stepledger.session import get_core_count, get_shuffle_partitions

# Data is modelled as equal-sized buckets, a few per task. A key is skewed if it fills a bucket.
SAMPLES_PER_BUCKET = 16
_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 65_536
_MIN_BUCKET_SIZE = 1024

_COPIES_PER_CHUNK = 10_000


def sample_for_partitioning(df: DataFrame) -> DataFrame:
    """Take a random sample in one scan. It only guides partitioning and never affects results.

    The sample has at most ``SAMPLES_PER_BUCKET`` rows per bucket. The bucket count depends on the
    session's shuffle partitions and is capped at 65,536, so the sample size is bounded regardless
    of input size. One row of each full bucket holds its estimated row count in ``share_rows``.
    """
    num_buckets = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    row_number = F.row_number().over(Window.partitionBy(floor("draw")).orderBy("draw"))
    # K-minimum-values estimate: the larger a bucket, the lower its k-th smallest random value.
    size = try_divide(
        lit(_MIN_BUCKET_SIZE * (1 - 1 / SAMPLES_PER_BUCKET)), col("draw") % 1
    )
    return (
        df.sample(fraction=SAMPLES_PER_BUCKET / _MIN_BUCKET_SIZE, seed=1)
        .withColumn("draw", rand(seed=1 << 32) * num_buckets)
        .withColumn("place", row_number)
        .where(col("place") <= SAMPLES_PER_BUCKET)
        .withColumn("share_rows", when(col("place") == SAMPLES_PER_BUCKET, size))
        .drop("draw", "place")
    )


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate matching rows where the ``xxhash64`` of ``keys`` is in ``hashes``."""
    in_list = ", ".join(f"{value}L" for value in hashes)
    return (
        expr(f"xxhash64({', '.join(keys)}) IN ({in_list})") if in_list else lit(False)
    )


def detect_skewed_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys estimated to have at least one bucket's worth of rows."""
    counts = sample_for_partitioning(df.select(*keys)).groupBy(xxhash64(*keys)).count()
    skewed_keys = counts.where(col("count") >= SAMPLES_PER_BUCKET)
    return key_hash_in(keys, (row[0] for row in skewed_keys.collect()))


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_skewed: Column | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join keys skewed in ``df``.

    Streaming DataFrames cannot be sampled, so they require an explicit ``is_skewed`` predicate.
    """
    is_skewed = detect_skewed_keys(df, keys) if is_skewed is None else is_skewed
    num_salts = when(is_skewed, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    # The salt is deterministic across task retries, but still distributes exact duplicates.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        df.withColumn("salt", salt)
        .join(replicated, [*keys, "salt"], "left")
        .drop("salt")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, splitting large counts across tasks."""
    count, offset = col(count_col), col("done")
    chunk_offsets = sequence(lit(0).cast("bigint"), count - 1, lit(_COPIES_PER_CHUNK))
    chunks = df.where(count > 0).withColumn("done", explode(chunk_offsets))
    chunk_size = least(count - offset, lit(_COPIES_PER_CHUNK)).cast("int")
    return (
        chunks.repartition(get_core_count(df.sparkSession), *chunks.columns)
        .withColumn("copy", explode(array_repeat(lit(0), chunk_size)))
        .drop(count_col, "done", "copy")
    )
