"""Partition rows by their ``vector`` column into k-d tree cells with similar row counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, shiftrightunsigned, xxhash64

from stepledger.models import kdtree
from stepledger.models.kdtree import KdTree, to_matrix

cloudpickle.register_pickle_by_value(kdtree)

# The tree is built from at most 2**MAX_DEPTH * _SAMPLES_PER_CELL vectors.
MAX_DEPTH = 16
_SAMPLES_PER_CELL = 32


def fit_cells(df: DataFrame, row_count: int, depth: int) -> KdTree:
    """Build a k-d tree with ``2**min(depth, MAX_DEPTH)`` cells from a deterministic sample."""
    depth = min(depth, MAX_DEPTH)
    sample_size = _SAMPLES_PER_CELL << max(depth, 5)
    unit_hash = shiftrightunsigned(xxhash64("vector"), 11) / 2**53
    sample = (
        df.where(unit_hash * row_count < sample_size)
        .select("vector")
        .limit(2 * sample_size)
        .toArrow()
    )
    return KdTree.build(to_matrix(sample["vector"]), depth if sample.num_rows else 0)


def cell_of(tree: KdTree) -> Column:
    """Return the ID of the cell containing each row's vector."""

    @arrow_udf("bigint")
    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.cell_of(to_matrix(vectors)))

    return locate("vector")
