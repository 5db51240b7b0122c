"""A k-d tree for spatial partitioning and nearest-neighbour search.

This module is shipped to the executors with each job, so it imports nothing from the package.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class KdTree:
    """An array-backed complete binary tree where node ``n`` has children ``2n`` and ``2n + 1``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build a tree of the given ``depth``, splitting each node on its highest-variance axis."""
        axes = np.zeros(1 << depth, dtype=np.int64)
        split_values = np.full(1 << depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            subset = points_by_node.pop(node)
            if len(subset) > 1:
                axes[node] = subset.var(axis=0).argmax()
                split_values[node] = _choose_split_value(np.sort(subset[:, axes[node]]))
            is_right = subset[:, axes[node]] >= split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(depth, axes, split_values)

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's zero-based cell index. Cells sharing leading bits are neighbours."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - (1 << self.depth)

    def cells_beside(
        self, points: np.ndarray, reach: float, max_splits: int
    ) -> np.ndarray:
        """Return each point's cell, then those across its ``max_splits`` nearest ancestor splits.

        A split further away than ``reach`` yields the point's own cell again. A NaN coordinate is
        treated as having zero distance to every split on that axis.
        """
        rows = np.arange(len(points))
        primary_cells = self.cell_of(points)
        ancestors = (primary_cells[:, None] + (1 << self.depth)) >> np.arange(
            self.depth, 0, -1
        )
        distances = np.nan_to_num(
            np.abs(points[rows[:, None], self.axes[ancestors]] - self.cuts[ancestors])
        )
        cells = [primary_cells]
        for split_levels in np.argsort(distances, axis=1, kind="stable").T[:max_splits]:
            nodes = np.ones(len(points), dtype=np.int64)
            for level in range(self.depth):
                is_right = points[rows, self.axes[nodes]] >= self.cuts[nodes]
                nodes = 2 * nodes + (is_right ^ (split_levels == level))
            cells.append(
                np.where(
                    distances[rows, split_levels] <= reach,
                    nodes - (1 << self.depth),
                    primary_cells,
                )
            )
        return np.column_stack(cells)

    def cells_near(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and cell indices for all cells within squared distance ``reach``."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        sq_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.cuts[nodes]
            near_nodes = 2 * nodes + (offsets >= 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), axes] = offsets**2
            in_range = far_sq_offsets.sum(axis=1) <= reach[rows] * (1 + 1e-9)
            rows = np.r_[rows, rows[in_range]]
            nodes = np.r_[near_nodes, near_nodes[in_range] ^ 1]
            sq_offsets = np.r_[sq_offsets, far_sq_offsets[in_range]]
        return rows, nodes - (1 << self.depth)


def find_nearest(
    points: np.ndarray, queries: np.ndarray, reach: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each query's ``count`` nearest points.

    Only points within the query's squared distance ``reach`` qualify. Ties are broken by lowest
    index. Unfilled result slots have an infinite distance.
    """
    tree = KdTree.build(points, (len(points) // 128).bit_length())
    indices_by_cell = _group_by_key(np.arange(len(points)), tree.cell_of(points))
    distances = np.full((len(queries), count), np.inf)
    indices = np.zeros((len(queries), count), dtype=np.int64)

    def search_cells(rows: np.ndarray, cells: np.ndarray) -> None:
        for cell, query_idx in _group_by_key(rows, cells).items():
            point_idx = indices_by_cell.get(cell, np.arange(0))
            offsets = queries[query_idx, None] - points[point_idx]
            new_distances = np.einsum("qpk,qpk->qp", offsets, offsets)
            new_distances[new_distances > reach[query_idx, None]] = np.inf
            improves = new_distances.min(axis=1, initial=np.inf) <= distances[
                query_idx, -1
            ].clip(max=1e300)
            query_idx = query_idx[improves]
            new_distances = new_distances[improves]
            merged_distances = np.c_[distances[query_idx], new_distances]
            merged_indices = np.c_[
                indices[query_idx], np.broadcast_to(point_idx, new_distances.shape)
            ]
            top_k = np.lexsort((merged_indices, merged_distances))[:, :count]
            distances[query_idx] = np.take_along_axis(merged_distances, top_k, axis=1)
            indices[query_idx] = np.take_along_axis(merged_indices, top_k, axis=1)

    primary_cells = tree.cell_of(queries)
    search_cells(np.arange(len(queries)), primary_cells)
    rows, cells = tree.cells_near(queries, np.minimum(reach, distances[:, -1]))
    search_cells(
        rows[cells != primary_cells[rows]], cells[cells != primary_cells[rows]]
    )
    return distances, indices


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists of doubles to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _choose_split_value(values: np.ndarray) -> float:
    """Return the mean of the sorted values, clipped to their middle third.

    The mean is used because it falls between the clusters when there are two.
    """
    split_value = np.clip(
        values.mean(), values[len(values) // 3], values[2 * len(values) // 3]
    )
    return max(split_value, np.nextafter(values[0], np.inf))


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))
