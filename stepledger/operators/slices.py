"""Range-partition ordered series that may be too large for one task.

A window partitioned by id would sort all records of a shared account in one task. Large series
are therefore split into slices at boundary rows chosen from a bounded sample. Each slice excludes
its lower boundary and includes its upper one, so the lower boundary is the lag value for its first
row and no second pass is needed to merge slices. Results do not depend on the chosen boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    inline,
    lag,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stepledger.functions.columns import all_of
from stepledger.operators.skew import (
    SAMPLES_PER_BUCKET,
    key_hash_in,
    sample_for_partitioning,
)
from stepledger.session import get_core_count

# Spark sizes tasks by compressed bytes, but sorting narrow rows takes many times that much memory.
_ROWS_PER_TASK = 500_000

_LOSSLESS_JSON = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class SlicedSeries:
    """Skew-tolerant windowing over ``rows``, with one series per value of ``keys``.

    Each series is ordered by all non-key columns, ascending with nulls first. ``rows`` is scanned
    more than once.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._order = [name for name in rows.columns if name not in keys]
        self._rows = rows.select(*self._keys, *self._order)
        self._row = struct(*self._rows.columns)
        candidates, estimated_rows = self._draw()
        self._tasks = math.ceil(estimated_rows / _ROWS_PER_TASK)
        self._cuts = [boundary for boundary in candidates if boundary.repeats == 0]
        self._floods = [boundary for boundary in candidates if boundary.repeats == 1]

    @property
    def is_cut(self) -> bool:
        """Whether any series is split into slices. The total number of slices is bounded."""
        return bool(self._cuts)

    @property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by the keys and ``slice``."""
        return Window.partitionBy(*self._keys, "slice").orderBy(*self._order)

    def with_previous(self, lookback: DataFrame | None = None) -> DataFrame:
        """Return the rows with their ``slice`` index and the preceding row as struct ``previous``.

        ``slice`` is null for unsplit series. ``lookback`` may supply one row per series that
        precedes all its other rows. Duplicates counted by ``surplus_copies`` are excluded.
        """
        df = self._without_surplus().withColumn("is_own", lit(True))
        if lookback is not None:
            df = df.unionByName(lookback.withColumn("is_own", lit(False)))
        previous = lag(self._row).over(self.window)
        if self.is_cut:
            boundary = get(self._literal(self._cuts), col("slice") - 1)
            same_series = all_of(
                boundary[name].eqNullSafe(col(name)) for name in self._keys
            )
            previous = coalesce(previous, when(same_series, boundary))
            df = df.withColumn("slice", self._count_before(self._cuts))
        else:
            df = df.withColumn("slice", lit(None).cast("int"))
        if self._tasks > get_core_count(df.sparkSession):
            df = df.repartition(
                self._tasks, *self._keys, *(["slice"] if self.is_cut else [])
            )
        return df.withColumn("previous", previous).where("is_own").drop("is_own")

    def surplus_copies(self) -> DataFrame | None:
        """Return heavily duplicated rows with their count of extra ``copies``, or None if absent.

        A slice boundary cannot separate identical rows, so they are counted instead of sorted.
        """
        if not self._floods:
            return None
        duplicates = self._rows.where(self._is_flood())
        return duplicates.groupBy(*duplicates.columns).agg(
            (count("*") - 1).alias("copies")
        )

    def _draw(self) -> tuple[list[Row], float]:
        """Return sorted boundary candidates and the estimated total row count.

        One candidate is sampled per bucket that a series fills. Identical candidates are numbered
        from 0 in ``repeats``.
        """
        series_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        row_num = col("place")
        sample = sample_for_partitioning(self._rows).withColumns(
            {
                "place": row_number().over(series_window),
                "rank": rank().over(series_window),
            }
        )
        boundary = struct(
            to_json(self._row, _LOSSLESS_JSON).alias("text"),
            xxhash64(*self._keys).alias("series"),
            floor((row_num - col("rank")) / SAMPLES_PER_BUCKET).alias("repeats"),
        )
        candidate = when(
            row_num % SAMPLES_PER_BUCKET == 0, struct(self._row, boundary.alias("cut"))
        )
        candidates = sort_array(collect_list(candidate))
        boundaries, estimated_rows = sample.agg(
            candidates["cut"], F.sum("share_rows")
        ).collect()[0]
        return boundaries, estimated_rows or 0

    def _is_flood(self) -> Column:
        candidate = get(self._literal(self._floods), self._count_before(self._floods))
        return candidate.eqNullSafe(self._row)

    def _without_surplus(self) -> DataFrame:
        if not self._floods:
            return self._rows
        deduped = self._rows.sparkSession.range(1).select(
            inline(self._literal(self._floods))
        )
        return self._rows.where(~self._is_flood()).unionByName(deduped)

    def _literal(self, boundaries: list[Row]) -> Column:
        """Return the boundaries as a literal array of structs."""
        json_array = f"[{','.join(boundary.text for boundary in boundaries)}]"
        return from_json(lit(json_array), ArrayType(self._rows.schema), _LOSSLESS_JSON)

    def _count_before(self, boundaries: list[Row]) -> Column:
        """Count the boundaries before a row using binary search; null if its series has none."""
        boundary_array = self._literal(boundaries)
        strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

        def advance_index(index: Column, stride: Column) -> Column:
            is_before = get(boundary_array, index + stride - 1) < self._row
            return when(is_before, index + stride).otherwise(index)

        has_boundary = key_hash_in(
            self._keys, {boundary.series for boundary in boundaries}
        )
        return when(has_boundary, aggregate(lit(strides), lit(0), advance_index))
