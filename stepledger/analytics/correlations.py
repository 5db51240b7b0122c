"""Overall and within-person correlations between measures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from stepledger.operators.days import get_latest_person_days
from stepledger.operators.records import drop_null_rows
from stepledger.schemas import MEASURES

_MEASURE_PAIRS = tuple(combinations(sorted(MEASURES), 2))


def measure_correlations(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each measure pair over person-days with both values.

    The within-person correlation first centers the values on each person's means. Either
    correlation is null if one of the measures has zero variance.
    """
    pair_values = array(
        *(
            struct(col(a).cast("double").alias("a"), col(b).cast("double").alias("b"))
            for a, b in _MEASURE_PAIRS
        )
    )
    # Both aggregations below reuse this shuffle.
    person_days = get_latest_person_days(records, *MEASURES).repartition("id")
    pairs = person_days.select("id", posexplode(pair_values).alias("pair", "value"))
    pairs = drop_null_rows(pairs.select("id", "pair", "value.*"), "a", "b")
    overall = _sums_of_squares(pairs, "pair").select(
        "pair", "pairs", _correlation("correlation")
    )
    within_person = (
        _sums_of_squares(pairs, "id", "pair")
        .groupBy("pair")
        .agg(*(F.sum(name).alias(name) for name in ("aa", "bb", "ab")))
        .select("pair", _correlation("within_person_correlation"))
    )
    pair_names = array(
        *(
            struct(lit(a).alias("measure_a"), lit(b).alias("measure_b"))
            for a, b in _MEASURE_PAIRS
        )
    )
    return (
        records.sparkSession.tvf.posexplode(pair_names)
        .select(col("pos").alias("pair"), "col.*")
        .join(overall, "pair", "left")
        .join(within_person, "pair", "left")
        .fillna({"pairs": 0})
        .drop("pair")
    )


def _sums_of_squares(pairs: DataFrame, *group_keys: str) -> DataFrame:
    """Compute centered sums of squares and cross products per group.

    Any sum involving a constant column is exactly 0.
    """
    count = F.count("*")
    has_variance = {column: F.min(column) < F.max(column) for column in "ab"}
    return pairs.groupBy(*group_keys).agg(
        count.alias("pairs"),
        *(
            when(has_variance[x] & has_variance[y], covar_pop(x, y) * count)
            .otherwise(0.0)
            .alias(x + y)
            for x, y in ("aa", "bb", "ab")
        ),
    )


def _correlation(name: str) -> Column:
    return try_divide("ab", sqrt("aa") * sqrt("bb")).alias(name)
