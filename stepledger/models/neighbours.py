"""Exact k-nearest-neighbour search for similar people, without an all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from stepledger.models.cells import cell_of, fit_cells
from stepledger.models.kdtree import to_matrix, find_nearest
from stepledger.operators.days import get_days_with_steps
from stepledger.operators.skew import salted_left_join
from stepledger.session import get_shuffle_partitions
from stepledger.storage.scratch import materialize

_MIN_CELL_SIZE = 32
_MAX_CELL_SIZE = 32_768


def find_similar_people(records_df: DataFrame, peers: int = 5) -> DataFrame:
    """Find nearest peers by mean steps per weekday, for people with steps on all seven weekdays."""
    steps = col("total_steps")
    means = (avg(when(F.weekday("date_for") == weekday, steps)) for weekday in range(7))
    profiles_df = (
        get_days_with_steps(records_df).groupBy("id").agg(array(*means).alias("vector"))
    )
    return find_nearest_neighbours(
        profiles_df.where(size(array_compact("vector")) == 7), peers
    )


def find_nearest_neighbours(profiles_df: DataFrame, peers: int) -> DataFrame:
    """For each ``id``, find the nearest other ids by ``vector``, breaking ties by smallest id.

    Vectors are deduplicated before the search. Only the smallest ids of each vector can be
    selected as peers, so many identical profiles cost no more to search than one.
    """
    profiles_df = materialize(profiles_df)
    num_candidates = peers + 1
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points_df = materialize(
        profiles_df.withColumn("place", row_number)
        .where(col("place") <= num_candidates)
        .groupBy("vector")
        .agg(F.min("id").alias("point"), collect_list("id").alias("ids"))
    )
    candidate = struct(sqrt("distance").alias("profile_distance"), "peer_id")
    nearest_ids_df = (
        _find_nearest_points(points_df, num_candidates)
        .withColumn("peer_id", explode("ids"))
        .groupBy("vector")
        .agg(
            F.slice(sort_array(collect_list(candidate)), 1, num_candidates).alias(
                "found"
            )
        )
    )
    neighbours = F.slice(
        F.filter("found", lambda peer: peer["peer_id"] != col("id")), 1, peers
    )
    return (
        salted_left_join(profiles_df, nearest_ids_df, ["vector"])
        .select("id", posexplode(neighbours).alias("at", "peer"))
        .select(
            "id",
            (col("at") + 1).alias("position"),
            "peer.peer_id",
            "peer.profile_distance",
        )
    )


def _find_nearest_points(points_df: DataFrame, k: int) -> DataFrame:
    """Return ``ids`` and squared ``distance`` for at least the ``k`` nearest points per ``vector``.

    Each point's own cell is searched first to get an upper bound on its neighbour distance. Only
    the cells within that radius are then queried.
    """
    num_points = points_df.count()
    num_partitions = get_shuffle_partitions(points_df.sparkSession)
    num_cells = max(
        num_points // _MAX_CELL_SIZE, min(num_partitions, num_points // _MIN_CELL_SIZE)
    )
    tree = fit_cells(points_df, num_points, max(num_cells - 1, 0).bit_length())

    def build_queries(cell_table: pa.Table) -> pa.Table:
        vectors = to_matrix(cell_table["vector"])
        sq_radii = find_nearest(vectors, vectors, np.full(len(vectors), np.inf), k)[0][
            :, -1
        ]
        rows, target_cells = tree.cells_near(vectors, sq_radii)
        return pa.table(
            {
                "asked": target_cells,
                "query": cell_table["vector"].take(rows),
                "reach": sq_radii[rows],
            }
        )

    def search_cell(query_table: pa.Table, cell_table: pa.Table) -> pa.Table:
        rows = indices = np.arange(0)
        distances = np.zeros(0)
        if query_table.num_rows and cell_table.num_rows:
            cell_table = cell_table.sort_by("point")
            vectors = to_matrix(cell_table["vector"])
            queries = to_matrix(query_table["query"])
            distances, nearest_idx = find_nearest(
                vectors, queries, query_table["reach"].to_numpy(), k
            )
            rows, ranks = np.nonzero(np.isfinite(distances))
            indices = nearest_idx[rows, ranks]
            distances = distances[rows, ranks]
        vector = query_table["query"].take(rows)
        ids = cell_table["ids"].take(indices)
        return pa.table({"vector": vector, "ids": ids, "distance": distances})

    by_cell = points_df.withColumn("cell", cell_of(tree)).groupBy("cell")
    queries_df = by_cell.applyInArrow(
        build_queries, "asked bigint, query array<double>, reach double"
    )
    return (
        queries_df.groupBy("asked")
        .cogroup(by_cell)
        .applyInArrow(
            search_cell, "vector array<double>, ids array<bigint>, distance double"
        )
    )
