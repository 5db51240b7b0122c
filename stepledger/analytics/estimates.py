"""Estimates from sketches and samples, whose size does not grow with the number of people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stepledger.functions.dates import week_start
from stepledger.operators.records import (
    filter_valid_dates,
    drop_null_rows,
    filter_valid_keys,
    with_finite_distance,
)
from stepledger.schemas import RECORD_COLUMNS, TOTALS

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def active_people(
    records: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate the distinct people with records in each trailing window, per date.

    Builds one HyperLogLog sketch of ids per date and merges the sketches for longer windows.
    """
    day_offset = col("age")
    counts = (
        hll_sketch_estimate(hll_union_agg(when(day_offset < days, col("ids")))).alias(
            f"people_{days}"
        )
        for days in window_days
    )
    return (
        filter_valid_keys(records)
        .groupBy("date_for")
        .agg(hll_sketch_agg("id", _HLL_PRECISION).alias("ids"))
        .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("date_for", day_offset).alias("date_for"))
        .agg(*counts, bool_or(day_offset == 0).alias("has_records"))
        .where("has_records")
        .drop("has_records")
    )


def measure_quantiles(
    records: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute exact value counts and approximate percentiles of each total per activity week."""
    fractions = [percent / 100 for percent in percentiles]
    summaries = (
        struct(
            lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), fractions, _QUANTILE_ACCURACY
            ).alias("bands"),
        )
        for name in TOTALS
    )
    percentile_columns = (
        col("bands")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(percentiles)
    )
    return (
        with_finite_distance(filter_valid_dates(records))
        .groupBy(week_start("date_for").alias("week_start"))
        .agg(array(*summaries).alias("summaries"))
        .select("week_start", inline("summaries"))
        .where(col("value_count") > 0)
        .select("week_start", "measure", "value_count", *percentile_columns)
    )


def shared_accounts(records: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find heavy hitters: ids with at least ``min_percent`` percent of the records that have an id.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second
    scan counts only those candidates, which avoids shuffling every distinct id.
    """
    ids = drop_null_rows(records.select("id"), "id")
    candidates = ids.freqItems(["id"], support=min_percent / 200).first()[0]
    total = col("total")
    count = col("estimated_records")
    id_counts = ids.groupBy(
        when(col("id").isin(candidates), col("id")).alias("id")
    ).agg(F.count("*").alias("estimated_records"))
    accounts = id_counts.agg(
        F.sum(count).alias("total"), collect_list(struct("id", count)).alias("accounts")
    ).select(total, inline("accounts"))
    return (
        drop_null_rows(accounts, "id")
        .where(100 * count >= min_percent * total)
        .drop("total")
    )


def sample_people(
    records: DataFrame, fraction: float = 0.1, seed: int = 20160324
) -> DataFrame:
    """Return all records for a deterministic sample of people, based only on the id and seed."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / 2**53
    return (
        drop_null_rows(records, "id")
        .where(normalized_hash < fraction)
        .select("record_id", *RECORD_COLUMNS)
    )
