"""Spatial index that prunes nearest-centre candidates when there are thousands of low-dimensional centres."""

from dataclasses import dataclass

import numpy as np

TREE_DEPTH = 5

# Candidates per box, as a multiple of the square root of the number of centres.
CANDIDATE_FACTOR = 8

MAX_CACHED_INDEXES = 16


@dataclass(frozen=True)
class BoxIndex:
    """A k-d tree that splits space along the centres' principal ``axes`` into boxes with equal numbers of centres.

    Node ``n`` splits into ``2n`` and ``2n + 1`` on axis ``cut_axes[n]`` at ``cuts[n]``; node 1 is the root. For each
    leaf, ``listed`` holds the sorted indices of its closest centres, and no other centre is within its ``clearance``.
    """

    axes: np.ndarray
    cut_axes: np.ndarray
    cuts: np.ndarray
    listed: np.ndarray
    clearance: np.ndarray

    def locate(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's zero-based leaf index and the radius within which every centre is a candidate."""
        projected = (x @ self.axes).ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        node = np.ones(len(x), np.intp)
        margin = np.full(len(x), np.inf)
        for _ in range(TREE_DEPTH):
            signed_distance = projected.take(
                row_offsets + self.cut_axes.take(node)
            ) - self.cuts.take(node)
            node = 2 * node + (signed_distance > 0)
            margin = np.minimum(margin, np.abs(signed_distance))
        node -= len(self.cuts)
        return node.astype(np.int16), self.clearance.take(node) + margin


# A plain dict is pickled by value and shipped to executors, which a functools.cache wrapper would not be.
_index_cache: dict[tuple, BoxIndex] = {}


def get_box_index(centres: np.ndarray) -> BoxIndex:
    """Return the index for ``centres``, cached because a task reuses the same few centre sets across blocks."""
    key = centres.shape, centres.tobytes()
    if (index := _index_cache.get(key)) is None:
        if len(_index_cache) >= MAX_CACHED_INDEXES:
            _index_cache.clear()
        index = _index_cache[key] = _build_box_index(centres)
    return index


def _build_box_index(centres: np.ndarray) -> BoxIndex:
    centred = centres - centres.mean(axis=0)
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors
    projected = axes.T @ centres.T
    n_leaves = 2**TREE_DEPTH
    cut_axes = np.zeros(n_leaves, np.intp)
    cuts = np.zeros(n_leaves)
    # For each current leaf: the centres it contains, and every centre's per-axis distance to its box.
    leaves = {1: (projected, [np.zeros(len(centres))] * len(axes))}
    for node in range(1, n_leaves):
        members, axis_dists = leaves.pop(node)
        axis = cut_axes[node] = members.var(axis=1).argmax()
        halves = np.array_split(members[:, members[axis].argsort()], 2, axis=1)
        cuts[node] = halves[1][axis, 0]
        for side, signed_dists in enumerate(
            [projected[axis] - cuts[node], cuts[node] - projected[axis]]
        ):
            child_dists = [
                *axis_dists[:axis],
                np.maximum(axis_dists[axis], signed_dists),
                *axis_dists[axis + 1 :],
            ]
            leaves[2 * node + side] = halves[side], child_dists
    dists = np.array(
        [np.linalg.norm(axis_dists, axis=0) for _, axis_dists in leaves.values()]
    )
    n_candidates = int(CANDIDATE_FACTOR * np.sqrt(len(centres))) // 32 * 32
    order = np.argpartition(dists, n_candidates, axis=1)
    return BoxIndex(
        axes,
        cut_axes,
        cuts,
        np.sort(order[:, :n_candidates]),
        dists[np.arange(n_leaves), order[:, n_candidates]],
    )
