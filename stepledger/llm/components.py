"""Connected components of a graph that may be far too large for a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from stepledger.llm.workers import ship_library
from stepledger.storage.scratch import materialize


def find_component_roots(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (smallest node) as ``parent``.

    Input edges point from a ``node`` to a smaller ``parent``. Two steps alternate until every
    component is a star. First, tasks contract bounded partitions of the edges, hashed by ``node``
    to spread out a hub's edges. Then pointer jumping redirects each edge to its grandparent, which
    halves long paths.
    """
    ship_library(edges.sparkSession)
    edges = edges.select("node", "parent")
    num_partitions = edges.count() // edges_per_task + 1
    while True:
        grouped_edges = edges.withColumn(
            "share", pmod(xxhash64("node"), num_partitions)
        ).groupBy("share")
        forest = materialize(
            grouped_edges.applyInArrow(_contract_edges, "node long, parent long")
        )
        if num_partitions == 1:
            return forest
        parents = materialize(
            forest.groupBy("node").agg(
                F.min("parent").alias("low"), F.max("parent").alias("high")
            )
        )
        grandparents = parents.select(
            col("node").alias("parent"), col("low").alias("grandparent")
        )
        with_grandparents = materialize(forest.join(grandparents, "parent", "left"))
        if (
            parents.where("low < high").isEmpty()
            and with_grandparents.dropna().isEmpty()
        ):
            return parents.select("node", col("low").alias("parent"))
        edges = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "parent": nodes[roots[is_non_root]]})
