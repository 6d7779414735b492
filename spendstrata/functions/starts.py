"""K-Means initialization on a summary of a few thousand weighted points.

All sets of centres are sampled and updated together, as one array of shape (sets, k, dimensions).
"""

import numpy as np

from spendstrata.functions.centres import (
    centroids,
    cluster_moments,
    nearest,
    sum_squared_distances,
    sum_by,
)

# If a smaller fraction of starts ends within tolerance of the lowest inertia, a better optimum may have been missed.
MIN_START_AGREEMENT = 0.25
INERTIA_TOLERANCE = 0.001


def find_local_optima(
    moments: np.ndarray,
    k: int,
    n_starts: int,
    rng: np.random.Generator,
    max_iterations: int,
) -> np.ndarray:
    """Return the distinct local optima reached from ``n_starts`` initializations, regardless of inertia.

    If few starts agree on the best optimum, swap one centre at a time while inertia improves, and add the result.
    """
    centre_sets, inertias = converge(
        moments, init_kmeans_plus_plus(moments, k, n_starts, rng), max_iterations
    )
    best_centres = centre_sets[inertias.argmin()]
    best_inertia = inertias.min()
    should_swap = (
        k > 1
        and (inertias <= best_inertia * (1 + INERTIA_TOLERANCE)).mean()
        < MIN_START_AGREEMENT
    )
    while should_swap:
        candidates, inertias = converge(
            moments,
            swap_one_centre(moments, best_centres, n_starts, rng),
            max_iterations,
        )
        if should_swap := inertias.min() < best_inertia * (1 - INERTIA_TOLERANCE):
            best_centres = candidates[inertias.argmin()]
            best_inertia = inertias.min()
    return _deduplicate_sets(np.concatenate([centre_sets, [best_centres]]))[0]


def init_kmeans_plus_plus(
    moments: np.ndarray, k: int, n_sets: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample sets of ``k`` centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    x, weights = centroids(moments), moments[:, 0]
    centre_indices = [
        _sample_weighted_indices(np.tile(weights, (n_sets, 1)), 1, rng)[:, 0]
    ]
    min_sq_dists = _squared_distances(x[centre_indices[0]], x)
    while len(centre_indices) < k:
        centre_indices.append(_sample_next_centre(x, weights, min_sq_dists, k, rng))
        min_sq_dists = np.minimum(
            min_sq_dists, _squared_distances(x[centre_indices[-1]], x)
        )
    return x[np.column_stack(centre_indices)]


def swap_one_centre(
    moments: np.ndarray, centres: np.ndarray, n_sets: int, rng: np.random.Generator
) -> np.ndarray:
    """Return ``n_sets`` copies of ``centres``, each with one centre resampled, in round-robin order."""
    x = centroids(moments)
    swap_indices = np.arange(n_sets) % len(centres)
    sq_dists = _squared_distances(centres, x)
    min_sq_dists = np.array(
        [np.delete(sq_dists, i, axis=0).min(axis=0) for i in swap_indices]
    )
    sets = np.tile(centres, (n_sets, 1, 1))
    sets[np.arange(n_sets), swap_indices] = x[
        _sample_next_centre(x, moments[:, 0], min_sq_dists, len(centres), rng)
    ]
    return sets


def converge(
    moments: np.ndarray, sets: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate each set of centres to a local optimum; return the sets and their inertias."""
    x, sets, active = centroids(moments), sets.copy(), np.arange(len(sets))
    for _ in range(max_iterations):
        previous = sets[active]
        sets[active] = centroids(
            cluster_moments(x, moments, previous), if_empty=previous
        )
        active = active[
            np.abs(sets[active] - previous).max(axis=(1, 2))
            > 1e-12 * np.abs(previous).max()
        ]
        if not len(active):
            break
    # A heavily weighted point dominates its own centroid, so Lloyd's algorithm alone often converges prematurely.
    unique_sets, inverse = _deduplicate_sets(sets)
    refined = np.array(
        [refine_with_hartigan(moments, centres) for centres in unique_sets]
    )
    return (
        refined[inverse],
        sum_squared_distances(cluster_moments(x, moments, refined), refined).sum(
            axis=1
        )[inverse],
    )


def refine_with_hartigan(moments: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Reassign one weighted point at a time to another cluster while that lowers the inertia (Hartigan, 1975)."""
    x = centroids(moments)
    weights = moments[:, 0]
    min_gain = 1e-12 * moments[:, -1].sum()
    labels = nearest(x, centres)
    totals = sum_by(labels, moments, len(centres))

    def compute_gains(points: np.ndarray) -> np.ndarray:
        sizes = totals[:, :1]
        current = (labels[points], np.arange(len(points)))
        costs = (
            weights[points] * sizes * _squared_distances(centroids(totals), x[points])
        )
        n_left = sizes[labels[points], 0] - weights[points]
        gains = costs[current] / np.where(
            n_left > 0.5, n_left, np.inf
        ) - costs / np.maximum(sizes + weights[points], 1)
        gains[current] = 0
        return gains

    while len(
        candidates := np.flatnonzero(
            compute_gains(np.arange(len(x))).max(axis=0) > 2 * min_gain
        )
    ):
        while (gains := compute_gains(candidates)).max() > min_gain:
            cluster, candidate_idx = np.unravel_index(gains.argmax(), gains.shape)
            point = candidates[candidate_idx]
            totals[labels[point]] -= moments[point]
            totals[cluster] += moments[point]
            labels[point] = cluster
    return centroids(sum_by(labels, moments, len(centres)), if_empty=centres)


def _deduplicate_sets(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique sets, ignoring centre order and rounding error, and each input set's index among them."""
    keys = np.sort(sets.round(9), axis=1).reshape(len(sets), -1)
    _, first_indices, inverse = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    return sets[first_indices], inverse


def _sample_next_centre(
    x: np.ndarray,
    weights: np.ndarray,
    min_sq_dists: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """For each set, pick the best of a few points sampled by weighted squared distance to the nearest centre."""
    candidates = _sample_weighted_indices(
        weights * min_sq_dists, 2 + int(np.log(k)), rng
    )
    inertias = (
        np.minimum(min_sq_dists[:, None], _squared_distances(x[candidates], x))
        @ weights
    )
    return candidates[np.arange(len(candidates)), inertias.argmin(axis=1)]


def _sample_weighted_indices(
    weights: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_samples`` indices, with replacement, for each row of ``weights``."""
    cumulative = np.cumsum(weights, axis=1)
    draws = rng.random((len(weights), n_samples)) * cumulative[:, -1:]
    return (cumulative[:, None, :] > draws[:, :, None]).argmax(axis=2)


def _squared_distances(centres: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.maximum(
        (centres**2).sum(axis=-1)[..., None] + (x**2).sum(axis=1) - 2 * centres @ x.T,
        0.0,
    )
