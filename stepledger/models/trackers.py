"""Split the records of shared accounts into one time series per tracker."""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    max_by,
    nanvl,
    percentile,
    posexplode,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stepledger.models import clustering
from stepledger.models.cells import fit_cells
from stepledger.models.clustering import cluster_trackers, whiten
from stepledger.models.kdtree import to_list_array, to_matrix
from stepledger.models.traits import has_all_traits, is_final, fit_trait_model
from stepledger.operators.days import ARRIVAL_ORDER, DAY_KEY, latest_version
from stepledger.operators.deltas import compute_deltas_from
from stepledger.operators.records import (
    drop_null_rows,
    filter_valid_keys,
    with_finite_distance,
)
from stepledger.operators.skew import salted_left_join
from stepledger.schemas import DIFFS, MEASURES, MINUTES, TOTALS
from stepledger.session import get_core_count
from stepledger.storage.scratch import materialize

cloudpickle.register_pickle_by_value(clustering)

_RECORD_COLUMNS = (*ARRIVAL_ORDER, "activity_date", *MEASURES)
_PASSTHROUGH_COLUMNS = (*DAY_KEY, *ARRIVAL_ORDER, *TOTALS)
_CELL_KEY = ["id", "cell"]
_MIN_DAYS = 7

# Replicate a record across its nearest cell borders, up to this many within-wearer stddevs away.
_BORDER_WIDTH = 3.0
_BORDERS_PER_RECORD = 3


def split_shared_accounts(
    records_df: DataFrame, cell_records: int = 8_192
) -> DataFrame:
    """Assign a ``tracker`` to each dated record of a shared account and compute per-tracker deltas.

    An account is shared if most of its days have final records with conflicting minutes, which
    corrections do not cause. Its records are clustered by traits such as stride, calories and sync
    time, weighted by each trait's stability in unshared accounts. A tracker is identified by its
    smallest ``record_id``. Assignments are less reliable where ``has_all_traits`` is false, such
    as on unworn days.

    Each account is partitioned into cells of about ``cell_records`` similar records. Cells overlap
    at their borders, and clusters that share records in the overlap are merged. Oversized cells
    are split again by traits, and each cell is clustered as a single group.
    """
    valid_df = filter_valid_keys(records_df).select(*DAY_KEY, *_RECORD_COLUMNS)
    days_df = materialize(_summarize_account_days(valid_df))
    accounts_df = materialize(
        days_df.where("is_shared").groupBy("id").agg(F.sum("size").alias("size"))
    )
    model = fit_trait_model(days_df.where(~col("is_shared")))
    within_cov = model.scatter

    with_size_df = drop_null_rows(
        salted_left_join(
            records_df.select("id", *_RECORD_COLUMNS), accounts_df, ["id"]
        ),
        "size",
    )
    shared_df = (
        filter_valid_keys(with_size_df)
        .select(*DAY_KEY, *_RECORD_COLUMNS, "size")
        .distinct()
    )
    traits_df = materialize(
        model.standardise(with_finite_distance(shared_df)).select(
            *_PASSTHROUGH_COLUMNS, "size", "traits"
        )
    )

    def cluster_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([(name, "ascending") for name in ARRIVAL_ORDER])
        times = (cell[name].to_numpy() for name in ("date_for", "received_at"))
        labels, fit_errors = cluster_trackers(
            to_matrix(cell["traits"]), within_cov, *times
        )
        passthrough = cell.drop_columns("traits")
        return passthrough.append_column("label", [labels]).append_column(
            "misfit", [fit_errors]
        )

    cells_df = _assign_cells(traits_df, within_cov, cell_records)
    cells_df = cells_df.withColumn("has_all_traits", has_all_traits())
    fields = list(cells_df.drop("traits").schema)
    schema = StructType(fields).add("label", "long").add("misfit", "double")
    # If a missing trait makes a record's primary cell ambiguous, use the best-fitting cell.
    priority = when(col("has_all_traits"), col("rank")).otherwise(F.round("misfit", 2))
    row_number = F.row_number().over(
        Window.partitionBy("record_id").orderBy(priority, "rank")
    )
    # Cells are compute-heavy for their byte size, so Spark would put too many in each partition.
    max_rows = traits_df.count() * (1 + _BORDERS_PER_RECORD)
    num_partitions = max(
        get_core_count(records_df.sparkSession), max_rows // cell_records
    )
    clustered_df = materialize(
        cells_df.repartition(num_partitions, *_CELL_KEY)
        .groupBy(*_CELL_KEY)
        .applyInArrow(cluster_cell, schema)
        .withColumns(
            {"cluster": xxhash64(*_CELL_KEY, "label"), "is_home": row_number == 1}
        )
        .select(*_PASSTHROUGH_COLUMNS, "cluster", "is_home", "has_all_traits")
    )
    tracker_window = Window.partitionBy("whole")
    previous = lag(struct(*TOTALS)).over(
        tracker_window.orderBy("date_for", *ARRIVAL_ORDER)
    )
    with_previous_df = (
        clustered_df.where("is_home")
        .join(_merge_clusters_across_cells(clustered_df), "cluster")
        .withColumns(
            {"tracker": F.min("record_id").over(tracker_window), "previous": previous}
        )
    )
    deltas_df = compute_deltas_from(
        with_previous_df, col("previous"), "record_id", "tracker", "has_all_traits"
    )
    return deltas_df.select(
        "id", "tracker", "record_id", "date_for", *TOTALS, *DIFFS, "has_all_traits"
    )


def _summarize_account_days(df: DataFrame) -> DataFrame:
    """Return each account-day's latest record, record count and account ``is_shared`` flag."""
    minutes_hash = when(is_final(), xxhash64(*MINUTES))
    account_window = Window.partitionBy("id")
    conflict_days = count_if("is_crowded").over(account_window)
    is_shared = (conflict_days >= _MIN_DAYS) & (
        2 * conflict_days > count("*").over(account_window)
    )
    return (
        df.groupBy(*DAY_KEY)
        .agg(
            latest_version(*_RECORD_COLUMNS).alias("latest"),
            count("*").alias("size"),
            (F.min(minutes_hash) < F.max(minutes_hash)).alias("is_crowded"),
        )
        .select(*DAY_KEY, "latest.*", "size", is_shared.alias("is_shared"))
    )


def _assign_cells(
    traits_df: DataFrame, within_cov: np.ndarray, cell_records: int
) -> DataFrame:
    """Assign each record to its own ``cell`` (``rank`` 0) and replicate it across nearby borders."""

    @arrow_udf("array<double>")
    def whiten_traits(traits: pa.Array) -> pa.Array:
        values = to_matrix(traits)
        whitened = whiten(np.nan_to_num(values), within_cov).round(3)
        return to_list_array(np.where(np.isnan(values), np.nan, whitened))

    row_count, max_account_size = traits_df.agg(
        count("*"), coalesce(F.max("size"), lit(1))
    ).first()
    vectors_df = traits_df.withColumn("vector", whiten_traits("traits"))
    depth = ((max_account_size - 1) // cell_records).bit_length()
    tree = fit_cells(vectors_df.where(has_all_traits()), row_count, depth)

    @arrow_udf("array<bigint>")
    def find_leaves(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            tree.cells_beside(to_matrix(vectors), _BORDER_WIDTH, _BORDERS_PER_RECORD)
        )

    account_depth = greatest(ceil(log2(col("size") / cell_records)), lit(0))
    leaves_per_cell = F.pow(2, greatest(tree.depth - account_depth, lit(0)))
    cell_ids = array_distinct(
        transform("leaves", lambda leaf: floor(leaf / leaves_per_cell))
    )
    leaves_df = vectors_df.withColumn("leaves", find_leaves("vector"))
    cells_df = materialize(
        leaves_df.select(
            *_PASSTHROUGH_COLUMNS, "traits", posexplode(cell_ids).alias("rank", "cell")
        )
    )
    return _split_oversized_cells(
        cells_df, whiten_traits("traits"), cell_records * (2 + _BORDERS_PER_RECORD)
    )


def _split_oversized_cells(
    cells_df: DataFrame, vector: Column, max_rows: int
) -> DataFrame:
    """Repeatedly bisect cells larger than ``max_rows`` by traits, while splitting shrinks them.

    A split cannot separate records that have identical traits or lack the split trait, so cells
    dominated by such records are left intact.
    """
    is_oversized = (count("*") > max_rows) & (2 * count_if(has_all_traits()) > max_rows)
    finished_dfs = []
    for rank in itertools.count(_BORDERS_PER_RECORD + 1):
        flagged_df = cells_df.groupBy(*_CELL_KEY).agg(is_oversized.alias("is_overfull"))
        oversized_df = materialize(flagged_df.where("is_overfull"))
        if oversized_df.isEmpty():
            break
        vectors_df = cells_df.join(oversized_df, _CELL_KEY, "semi").withColumn(
            "vector", vector
        )
        splits_df = materialize(_cuts(vectors_df.where(has_all_traits())))
        finished_dfs.append(cells_df.join(splits_df, _CELL_KEY, "anti"))
        cells_df = materialize(
            _bisect_cells(vectors_df.join(splits_df, _CELL_KEY), rank)
        )
    return reduce(DataFrame.unionByName, finished_dfs, cells_df)


def _cuts(vectors_df: DataFrame) -> DataFrame:
    """Return each cell's highest-variance ``axis`` and its split value, ``cut``.

    The split value is the mean, clipped to the middle third of the values.
    """
    value = col("value")
    tertiles = percentile(value, [1 / 3, 2 / 3])
    clipped_mean = F.round(least(greatest(avg(value), tertiles[0]), tertiles[1]), 3)
    # Vectors are rounded to three decimals, so this keeps both sides of the split non-empty.
    split_value = greatest(clipped_mean, F.min(value) + 0.001) - 0.0005
    return (
        vectors_df.select(*_CELL_KEY, posexplode("vector").alias("axis", "value"))
        .groupBy(*_CELL_KEY, "axis")
        .agg(
            F.round(var_pop(value), 6).alias("spread"),
            split_value.alias("cut"),
            (F.min(value) < F.max(value)).alias("varies"),
        )
        .where("varies")
        .groupBy(*_CELL_KEY)
        .agg(F.max(struct("spread", "axis", "cut")).alias("widest"))
        .select(*_CELL_KEY, "widest.axis", "widest.cut")
    )


def _bisect_cells(vectors_df: DataFrame, replica_rank: int) -> DataFrame:
    """Split each cell at its ``cut``, replicating nearby rank-0 rows across at ``replica_rank``."""
    offset = nanvl(get("vector", "axis"), lit(None)) - col("cut")
    is_right = coalesce(offset >= 0, lit(False))
    needs_replica = (col("rank") == 0) & coalesce(
        F.abs(offset) <= _BORDER_WIDTH, lit(True)
    )
    original = struct("rank", xxhash64("cell", is_right).alias("cell"))
    replica = struct(
        lit(replica_rank).alias("rank"), xxhash64("cell", ~is_right).alias("cell")
    )
    assignments = when(needs_replica, array(original, replica)).otherwise(
        array(original)
    )
    return vectors_df.select(*_PASSTHROUGH_COLUMNS, "traits", inline(assignments))


def _merge_clusters_across_cells(clustered_df: DataFrame) -> DataFrame:
    """Map each ``cluster`` to ``whole``, the root cluster that represents its tracker.

    A cluster is merged into a larger one in another cell that contains replicas of most of its
    primary (``is_home``) records.
    """
    primary_df = clustered_df.where("is_home").select("record_id", "cluster")
    sizes_df = primary_df.groupBy("cluster").agg(count("*").alias("size"))
    replicas_df = clustered_df.where("NOT is_home").select(
        "record_id", col("cluster").alias("host")
    )
    edges_df = materialize(
        primary_df.join(replicas_df, "record_id")
        .groupBy("cluster", "host")
        .count()
        .join(sizes_df, "cluster")
        .join(sizes_df.toDF("host", "host_size"), "host")
        .where(
            "2 * count > size AND (host_size > size OR host_size = size AND host > cluster)"
        )
        .groupBy("cluster")
        .agg(max_by("host", struct("count", "host")).alias("host"))
    )
    # Pointer jumping halves each path per pass. Edges point to a larger (size, id), so no cycles.
    while not edges_df.join(edges_df.toDF("host", "next"), "host").isEmpty():
        next_hop_df = edges_df.join(edges_df.toDF("host", "next"), "host", "left")
        edges_df = materialize(
            next_hop_df.select("cluster", coalesce("next", "host").alias("host"))
        )
    roots_df = sizes_df.join(edges_df, "cluster", "left")
    return roots_df.select("cluster", coalesce("host", "cluster").alias("whole"))
