"""Scalable Ward hierarchical clustering.

The hierarchy is built from the cell summary. Each step merges the two clusters that increase inertia
the least, computed exactly from the cell moments. Rows inherit their cell's cluster, so only merges
within a cell are approximated by nearest-anchor assignment. When every distinct row is an anchor,
this is exact Ward clustering.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import DENDROGRAM_LEAVES
from spendstrata.functions.centres import order_by_size_desc, centroids, sum_by
from spendstrata.operators.clustering.cells import Cells, build_cells
from spendstrata.operators.clustering.points import UNGROUPED, Labeler, Points
from spendstrata.sources.small import create_small_df

DENDROGRAM_SCHEMA = "node int, left_node int, right_node int, height double, n_accounts bigint, centroid array<double>"


@dataclass(frozen=True)
class Hierarchy:
    """A Ward merge tree over cells.

    ``merges`` holds ``(target, source)`` cell pairs by ascending cost. The target represents the merged cluster.
    """

    cells: Cells
    merges: tuple[tuple[int, int], ...]

    def possible(self, ks: Sequence[int]) -> list[int]:
        """Return the values in ``ks`` that do not exceed the number of cells."""
        return [k for k in ks if k <= len(self.cells)]

    def cut(self, k: int) -> np.ndarray:
        """Cut the tree into ``k`` clusters, numbered by descending size, and return each cell's label."""
        labels = np.arange(len(self.cells))
        for target, source in reversed(self.merges[: len(self.cells) - k]):
            labels[source] = labels[target]
        labels = np.unique(labels, return_inverse=True)[1]
        return np.argsort(order_by_size_desc(sum_by(labels, self.cells.moments, k)))[
            labels
        ]

    def unions(self, finer_k: int, k: int) -> np.ndarray:
        """Map each cluster in the ``finer_k`` cut to the cluster that contains it in the ``k`` cut."""
        return self.cut(k)[np.unique(self.cut(finer_k), return_index=True)[1]]

    def cut_moments(self, k: int) -> np.ndarray:
        return sum_by(self.cut(k), self.cells.moments, k)

    def labeler(self, ks: Sequence[int]) -> Labeler:
        """Return a labeler that assigns rows to clusters for each cut in ``ks``."""
        lookup_clusters = self.cells.locate.looking_up(
            np.reshape([self.cut(k) for k in ks], (len(ks), len(self.cells)))
        )
        return lambda block: list(lookup_clusters(block))

    def dendrogram(
        self, spark: SparkSession, n_leaves: int = DENDROGRAM_LEAVES
    ) -> DataFrame:
        """Return a truncated dendrogram: ``n_leaves`` leaf nodes followed by their merge nodes."""
        if len(self.cells) < n_leaves:
            return create_small_df(spark, [], DENDROGRAM_SCHEMA)
        node_by_cell = self.cut(n_leaves)
        moments = list(sum_by(node_by_cell, self.cells.moments, n_leaves))
        linkage: list[tuple] = [(None, None, None)] * n_leaves
        for cell_pair in self.merges[len(self.cells) - n_leaves :]:
            left, right = sorted(node_by_cell[list(cell_pair)].tolist())
            a, b = moments[left], moments[right]
            merge_cost = _merge_costs(a[0], centroids(a), b[:1], centroids(b)[:, None])[
                0
            ]
            node_by_cell[np.isin(node_by_cell, (left, right))] = len(moments)
            linkage.append((left, right, np.sqrt(2 * merge_cost)))
            moments.append(a + b)
        rows = [
            (node, *link, round(node_moments[0]), centroids(node_moments).tolist())
            for node, (link, node_moments) in enumerate(zip(linkage, moments))
        ]
        return create_small_df(spark, rows, DENDROGRAM_SCHEMA)


def build_hierarchy(
    points: Points, cells: Mapping[int, Cells] | None = None
) -> Hierarchy:
    """Build the Ward hierarchy for ungrouped points, reusing ``cells`` if provided."""
    cells = build_cells(points) if cells is None else cells
    return _merge(cells.get(UNGROUPED, Cells.of_no_points(points.dimensions)))


def _merge(cells: Cells) -> Hierarchy:
    """Merge the cells using the nearest-neighbour chain algorithm."""
    weights = cells.moments[:, 0].copy()
    means = centroids(cells.moments).T.copy()
    inactive_penalty = np.zeros(len(cells))
    last_merge_cost = np.zeros(len(cells))
    merges: list[tuple[float, int, int]] = []
    chain: list[int] = []
    while len(merges) < len(cells) - 1:
        if not chain:
            chain.append(int(inactive_penalty.argmin()))
        current = chain[-1]
        costs = (
            _merge_costs(weights[current], means[:, current], weights, means)
            + inactive_penalty
        )
        costs[current] = np.inf
        neighbour = int(costs.argmin())
        if len(chain) == 1 or costs[neighbour] < costs[chain[-2]]:
            chain.append(neighbour)
            continue
        target = chain[-2]
        del chain[-2:]
        # Keep costs monotonic so that rounding error cannot sort a merge before its child merges.
        last_merge_cost[target] = max(
            costs[target], last_merge_cost[target], last_merge_cost[current]
        )
        merges.append((last_merge_cost[target], target, current))
        means[:, target] = np.average(
            means[:, [target, current]], axis=1, weights=weights[[target, current]]
        )
        weights[target] += weights[current]
        inactive_penalty[current] = np.inf
    merges.sort(key=lambda merge: merge[0])
    return Hierarchy(cells, tuple((target, source) for _, target, source in merges))


def _merge_costs(
    weight: float, mean: np.ndarray, weights: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return the inertia increase from merging one cluster with each of the others (one per column of ``means``)."""
    return ((means - mean[:, None]) ** 2).sum(axis=0) * (
        weight * weights / (weight + weights)
    )
