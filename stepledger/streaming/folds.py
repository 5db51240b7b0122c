"""Stateful aggregation of per-person histories using Spark's state store."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from stepledger.streaming import histories

cloudpickle.register_pickle_by_value(histories)

_NUMPY_TYPES = {"bigint": "<i8", "double": "<f8"}


def aggregate_with_person_state(
    df: DataFrame,
    reduce_fn: Callable[[np.ndarray], np.ndarray],
    diff_fn: Callable[[np.ndarray, np.ndarray], dict],
    output_schema: str,
) -> DataFrame:
    """Merge each micro-batch into the per-ID histories and emit the changes found by ``diff_fn``.

    ``df`` must contain only non-null ``bigint`` columns and ``double`` columns. Each task
    pre-aggregates its rows in chunks before the shuffle, so even for a shared account, the data
    shuffled per chunk and the state size are bounded by the date range. A micro-batch reads and
    writes state only for the IDs it contains.
    """
    record_dtype = np.dtype(
        [(name, _NUMPY_TYPES[spark_type]) for name, spark_type in df.dtypes]
    )
    aggregator = histories.StatefulAggregator(record_dtype, reduce_fn, diff_fn)
    serialized_df = df.mapInArrow(
        lambda batches: aggregator.pack(batches), "id bigint, history binary"
    )
    updates_df = serialized_df.groupBy("id").applyInPandasWithState(
        lambda key, pdf_iter, state: aggregator.update(key, pdf_iter, state),
        f"{output_schema}, is_change boolean",
        "history binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates_df.where("is_change").drop("is_change")
