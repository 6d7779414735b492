"""Per-cluster sums for hundreds of centre sets, most of which are nearly identical.

Refits on resamples of the same rows are similar, increasingly so as the row count grows, so similar sets are grouped
into a *family*. A point that provably has the same cluster across a family is assigned once, and only points near
a cluster boundary are compared with every set. Each point is still assigned to its exact nearest centre in every set.
"""

from dataclasses import dataclass

import numpy as np

from spendstrata.functions.centres import centre_terms, cluster_moments, chunk_slices

# A set joins a family if its centres are this close to the reference set's, as a fraction of their minimum separation.
FAMILY_RADIUS = 0.1

# With fewer sets than this, it is cheaper to process them individually.
MIN_FAMILY_SIZE = 8

# Points with identical assignments across a batch of this many families are weighted and summed once per batch.
FAMILIES_PER_BATCH = 5

# Tolerance for float32 rounding errors, relative to the largest score.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CentreSetFamily:
    """Indices of similar ``sets``, with ``clusters`` of shape (sets, k) mapping family clusters to each set's labels.

    ``fences`` holds bounding hyperplanes of shape (k, hyperplanes, dimensions + 1). A point that satisfies all of
    a cluster's hyperplane constraints belongs to that cluster in every set.
    """

    sets: np.ndarray
    clusters: np.ndarray
    fences: np.ndarray

    def sure_members(self, directions: np.ndarray) -> np.ndarray:
        """Return a (k, points) mask of assignments that hold in every set, given ``to_unit_homogeneous`` points."""
        k, n_planes, width = self.fences.shape
        planes = self.fences.reshape(-1, width)
        is_unambiguous = np.empty((k, directions.shape[1]), bool)
        for rows in chunk_slices(directions.shape[1], len(planes)):
            is_unambiguous[:, rows] = (
                (planes @ directions[:, rows] > 1).reshape(k, n_planes, -1).all(axis=1)
            )
        return is_unambiguous


@dataclass(frozen=True)
class CentreSets:
    """``centres`` of shape (sets, k, dimensions), split into ``families`` and ungrouped sets (``loners``)."""

    centres: np.ndarray
    families: list[CentreSetFamily]
    loners: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray) -> "CentreSets":
        n_sets, k, _ = centres.shape
        families, is_ungrouped = [], np.ones(n_sets, bool)
        for ref_id in (
            ref_id
            for ref_id in range(n_sets - MIN_FAMILY_SIZE + 1)
            if k > 1 and is_ungrouped[ref_id]
        ):
            ungrouped = np.flatnonzero(is_ungrouped)
            ref_centres = centres[ref_id]
            min_separation = np.linalg.norm(ref_centres[:, None] - ref_centres, axis=2)[
                np.triu_indices(k, 1)
            ].min()
            distances = np.linalg.norm(
                ref_centres[:, None] - centres[ungrouped, None], axis=3
            )
            is_similar = (
                distances.min(axis=2).max(axis=1) < FAMILY_RADIUS * min_separation
            )
            if is_similar.sum() >= MIN_FAMILY_SIZE:
                sets = ungrouped[is_similar]
                clusters = distances[is_similar].argmin(axis=2)
                families.append(
                    CentreSetFamily(
                        sets,
                        clusters,
                        _bounding_hyperplanes(centres[sets[:, None], clusters]),
                    )
                )
                is_ungrouped[sets] = False
        return cls(centres, families, np.flatnonzero(is_ungrouped))

    def cluster_moments(
        self,
        x: np.ndarray,
        moments: np.ndarray,
        weights: np.ndarray,
        weight_indices: np.ndarray,
    ) -> np.ndarray:
        """Like ``centres.cluster_moments``, with ``weight_indices`` selecting the row of ``weights`` for each set."""
        totals = np.empty((*self.centres.shape[:2], moments.shape[1]))
        if len(ungrouped := self.loners):
            totals[ungrouped] = cluster_moments(
                x, moments, self.centres[ungrouped], weights[weight_indices[ungrouped]]
            )
        if not self.families:
            return totals
        used_indices = np.unique(
            np.concatenate([weight_indices[family.sets] for family in self.families])
        )
        # Gathering contiguous rows is much faster than gathering individual values.
        directions, row_weights, row_moments = to_unit_homogeneous(x), *map(
            np.ascontiguousarray, (weights[used_indices].T, moments)
        )
        for start in range(0, len(self.families), FAMILIES_PER_BATCH):
            families = self.families[start : start + FAMILIES_PER_BATCH]
            masks = np.stack([family.sure_members(directions) for family in families])
            for family, mask, sums in zip(
                families, masks, _masked_sums(masks, row_moments, row_weights)
            ):
                rows = np.flatnonzero(~mask.any(axis=0))
                weight_cols = used_indices.searchsorted(weight_indices[family.sets])
                boundary_args = (
                    x.T.take(rows, axis=1).T,
                    moments.T.take(rows, axis=1).T,
                    self.centres[family.sets],
                )
                boundary_weights = np.ascontiguousarray(
                    row_weights.take(rows, axis=0).T
                )[weight_cols]
                totals[family.sets] = cluster_moments(*boundary_args, boundary_weights)
                totals[family.sets, family.clusters.T] += sums[:, weight_cols]
        return totals


def to_unit_homogeneous(x: np.ndarray) -> np.ndarray:
    """Convert points to unit-length homogeneous coordinates of shape (dimensions + 1, points)."""
    lifted = np.vstack([x.T, np.ones(len(x))], dtype=np.float32)
    lifted *= 1 / np.sqrt(np.einsum("dr,dr->r", lifted, lifted))
    return lifted


def _masked_sums(
    masks: np.ndarray, moments: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum weighted moments over ``masks`` (families, k, points), returning (families, k, weight columns, moments).

    Each point is in at most one cluster per family. Points with identical assignments are pre-aggregated.
    """
    n_families, k, n_points = masks.shape
    labels = (
        masks.view(np.uint8) * np.arange(1, k + 1, dtype=np.min_scalar_type(k))[:, None]
    ).max(axis=1)
    order = np.lexsort(labels)
    starts = np.flatnonzero(np.diff(labels.take(order, axis=1)).any(axis=0)) + 1
    starts = np.union1d(
        starts,
        [
            rows.start
            for rows in chunk_slices(
                n_points, 2 * (weights.shape[1] + moments.shape[1])
            )
        ],
    )
    sums = np.empty((len(starts), weights.shape[1], moments.shape[1]))
    for group_sums, rows in zip(sums, np.split(order, starts[1:])):
        np.matmul(
            weights.take(rows, axis=0).astype(np.float64).T,
            moments.take(rows, axis=0),
            out=group_sums,
        )
    membership = (
        masks.reshape(n_families * k, -1).take(order[starts], axis=1).astype(np.float64)
    )
    return (membership @ sums.reshape(len(starts), -1)).reshape(
        n_families, k, *sums.shape[1:]
    )


def _bounding_hyperplanes(centres: np.ndarray) -> np.ndarray:
    """Compute two bounding hyperplanes per ordered cluster pair, given sets whose centres are in the same order.

    A cluster's margin over another is the dot product of a point's direction with one normal vector per set. All
    these normals lie within some slack of a segment of their principal axis. If the margin exceeds that slack at
    both endpoints, it is positive in every set.
    """
    k = centres.shape[1]
    terms = centre_terms(centres).transpose(1, 0, 2)
    cluster, other_cluster = np.nonzero(~np.eye(k, dtype=bool))
    normals = terms[other_cluster] - terms[cluster]
    mean_normal = normals.mean(axis=1, keepdims=True)
    principal_axis = np.linalg.svd(normals - mean_normal, full_matrices=False).Vh[:, :1]
    projections = ((normals - mean_normal) * principal_axis).sum(axis=2, keepdims=True)
    slack = np.linalg.norm(
        normals - mean_normal - projections * principal_axis, axis=2
    ).max(axis=1)
    slack += ROUNDING_TOLERANCE * terms.shape[2] * np.linalg.norm(terms, axis=2).max()
    endpoints = (
        mean_normal
        + np.stack([projections.min(axis=1), projections.max(axis=1)], axis=1)
        * principal_axis
    )
    return (
        (endpoints / slack[:, None, None])
        .reshape(k, 2 * (k - 1), -1)
        .astype(np.float32)
    )
