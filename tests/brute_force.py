"""In-memory reference implementations of the analysis that share no code with the library."""

from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd

from spendstrata.config import FEATURES

SPEND_COLUMNS = list(FEATURES)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(
        Path(data_dir) / f"{name}.parquet", dtype_backend="numpy_nullable"
    )


@cache
def valid_accounts(data_dir: str) -> pd.DataFrame:
    """Return accounts with no nulls or negative spend, sorted by account ID."""
    complete = read(data_dir, "account_spend").dropna().astype("int64")
    return complete[(complete[SPEND_COLUMNS] >= 0).all(axis=1)].sort_values(
        "account_id", ignore_index=True
    )


def spends(data_dir: str) -> np.ndarray:
    return valid_accounts(data_dir)[SPEND_COLUMNS].to_numpy(float)


def standardize(x: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = x if reference is None else reference
    return (x - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1.0
    )


def scaled(data_dir: str, records: pd.DataFrame | None = None) -> np.ndarray:
    """Log-transform and standardize the valid accounts' spend, or apply the same scaling to ``records``."""
    log_spend = np.log1p(spends(data_dir))
    return standardize(
        (
            log_spend
            if records is None
            else np.log1p(records[SPEND_COLUMNS].to_numpy(float))
        ),
        log_spend,
    )


def load_predefined_segments(data_dir: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid accounts that have a manual segment, and their segment labels."""
    labels = valid_accounts(data_dir).merge(
        read(data_dir, "account_segments"), how="left"
    )[f"segment_k{k}"]
    return labels.notna().to_numpy(), labels.dropna().to_numpy(int)


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(
        (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1), 0.0
    )


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(x, np.vstack(centres)).argmin(axis=1)


def compute_inertia(x: np.ndarray, centres: np.ndarray) -> float:
    return squared_distances(x, np.vstack(centres)).min(axis=1).sum()


def cluster_means(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [x[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def inertia(x: np.ndarray, labels: np.ndarray) -> float:
    return ((x - cluster_means(x, labels)[labels]) ** 2).sum()


def run_lloyd(
    x: np.ndarray, centres: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    """Iterate until the squared centre shift is at most ``tolerance``; return the centres and iteration count."""
    for iteration in range(1, 301):
        membership = np.eye(len(centres))[nearest(x, centres)]
        sizes = membership.sum(axis=0)[:, None]
        previous_centres = centres
        centres = np.where(sizes > 0, membership.T @ x / np.maximum(sizes, 1), centres)
        if ((centres - previous_centres) ** 2).sum() <= tolerance:
            break
    return centres, iteration


def kmeans(x: np.ndarray, k: int, seed: int = 0, n_starts: int = 20) -> np.ndarray:
    """Return the centres with the lowest inertia across ``n_starts`` k-means++ initializations."""
    rng, fits = np.random.default_rng(seed), []
    for _ in range(n_starts):
        centres = x[rng.integers(len(x), size=1)]
        while len(centres) < k:
            weights = squared_distances(x, centres).min(axis=1) + 1e-300
            centres = np.vstack(
                [centres, x[rng.choice(len(x), p=weights / weights.sum())]]
            )
        fits.append(run_lloyd(x, centres, 1e-4 * x.var(axis=0).mean())[0])
    return min(fits, key=lambda centres: compute_inertia(x, centres))


@cache
def least_inertia(data_dir: str, k: int) -> float:
    x = scaled(data_dir)
    return compute_inertia(x, kmeans(x, k))


def silhouette_scores(x: np.ndarray, *labelings: np.ndarray) -> list[np.ndarray]:
    """Compute per-row silhouette scores for each labeling from all pairwise distances."""
    encoded_labelings = [
        np.unique(labels, return_inverse=True)[1] for labels in labelings
    ]
    memberships = [np.eye(codes.max() + 1)[codes] for codes in encoded_labelings]
    all_memberships = np.hstack(memberships)
    chunks = np.array_split(x, len(x) // 64 + 1)
    sums = np.vstack(
        [
            np.sqrt(squared_distances(chunk, x).round(12)) @ all_memberships
            for chunk in chunks
        ]
    )
    scores, rows = [], np.arange(len(x))
    for codes, one_hot in zip(encoded_labelings, memberships):
        sizes = one_hot.sum(axis=0)
        distance_sums = sums[:, : one_hot.shape[1]]
        sums = sums[:, one_hot.shape[1] :]
        a = distance_sums[rows, codes] / np.maximum(sizes[codes] - 1, 1)
        b = np.where(one_hot > 0, np.inf, distance_sums / sizes).min(axis=1)
        scores.append(
            np.where(
                sizes[codes] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0
            )
        )
    return scores


def ward_cuts(x: np.ndarray, ks: list[int]) -> dict[int, np.ndarray]:
    """Return exact Ward labels for each k, always merging the two clusters that increase inertia the least."""
    x, labels, counts = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    means, sizes = x.T.copy(), counts.astype(float)
    neighbours = np.zeros(len(x), int)
    merge_costs = np.zeros(len(x))
    cuts = {}

    def update_nearest_neighbour(i: int) -> None:
        costs = (
            ((means - means[:, [i]]) ** 2).sum(axis=0)
            * sizes
            * sizes[i]
            / (sizes + sizes[i])
        )
        costs[sizes == 0] = costs[i] = np.inf
        neighbours[i], merge_costs[i] = costs.argmin(), costs.min()

    stale = np.arange(len(x))
    for n_clusters in range(len(x), min(ks) - 1, -1):
        if n_clusters in ks:
            cuts[n_clusters] = np.unique(labels, return_inverse=True)[1]
        for i in stale:
            update_nearest_neighbour(i)
        a = merge_costs.argmin()
        b = neighbours[a]
        means[:, a] = (sizes[a] * means[:, a] + sizes[b] * means[:, b]) / (
            sizes[a] + sizes[b]
        )
        sizes[a], sizes[b], merge_costs[b], labels[labels == b] = (
            sizes[a] + sizes[b],
            0,
            np.inf,
            a,
        )
        stale = np.flatnonzero(((neighbours == a) | (neighbours == b)) & (sizes > 0))
    return cuts


def merge_height(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Ward linkage distance (dendrogram height) between two sets of points."""
    return np.linalg.norm(x.mean(axis=0) - y.mean(axis=0)) * np.sqrt(
        2 * len(x) * len(y) / (len(x) + len(y))
    )


def adjusted_rand_index(left: np.ndarray, right: np.ndarray) -> float:
    table = pd.crosstab(np.asarray(left), np.asarray(right)).to_numpy(float)
    joint, rows, columns, total = (
        (n * (n - 1)).sum() for n in (table, table.sum(1), table.sum(0), table.sum())
    )
    if joint == rows == columns:
        return 1.0
    expected = rows * columns / total
    return (joint - expected) / ((rows + columns) / 2 - expected)


def variance_inflation(x: np.ndarray) -> np.ndarray:
    """Compute each column's VIF, 1 / (1 - R^2), from a least-squares regression on the other columns."""
    x, factors = standardize(x), []
    for i, target in enumerate(x.T):
        predictors = np.delete(x, i, axis=1)
        residual = target - predictors @ np.linalg.lstsq(predictors, target)[0]
        factors.append(1 / residual.var())
    return np.array(factors)


def principal_axes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two PCA axes of centred data (largest loading positive) and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(x, full_matrices=False)
    oriented_axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    )
    return oriented_axes, singular_values[:2] ** 2 / (singular_values**2).sum()


def assert_good_clusters(
    x: np.ndarray, labels: np.ndarray, k: int, best_inertia: float, excess: float
) -> None:
    """Assert labels are numbered from 0 by descending size, converged, and within ``excess`` of ``best_inertia``."""
    labels = np.asarray(labels)
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == k and sizes == sorted(sizes, reverse=True)
    assert (nearest(x, cluster_means(x, labels)) == labels).mean() >= 0.99
    assert inertia(x, labels) <= best_inertia * (1 + excess) + 1e-9
