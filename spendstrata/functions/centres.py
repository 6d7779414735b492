"""Nearest-centre assignment and per-cluster sums for one block of rows.

A set of points is summarized by its *moments*: one vector holding its weight, the sum of its points
and the sum of their squared norms. Moments are additive across blocks, tasks and clusters.
"""

import math
from collections.abc import Iterator

import numpy as np

from spendstrata.functions.boxes import get_box_index

# Distance scores per chunk, sized to fit in a core's cache.
CHUNK_SIZE = 100_000

# Array arithmetic is fastest on rows aligned to this many bytes.
CACHE_LINE_BYTES = 64

# With at least this many centres, it is faster to resolve unambiguous points in float32 first.
MANY_CENTRES = 1000

# With at most this many centres, it is faster to iterate over centres than over points.
FEW_CENTRES = 12

# Centres per batch in the minimum-distance search, kept small so that a chunk fits long rows of points.
CENTRES_PER_BATCH = 32

# Minimum points per entry for several centre sets to share one aggregation table.
POINTS_PER_ENTRY = 16

# Above this many dimensions, most centres are close to every box, so the index prunes poorly.
FEW_DIMENSIONS = 8


def point_moments(x: np.ndarray) -> np.ndarray:
    return np.vstack([np.ones(len(x)), x.T, np.einsum("ij,ij->i", x, x)]).T


def centroids(moments: np.ndarray, if_empty: np.ndarray | float = 0.0) -> np.ndarray:
    weight = moments[..., :1]
    return np.where(
        weight > 0, moments[..., 1:-1] / np.where(weight > 0, weight, 1.0), if_empty
    )


def sum_squared_distances(
    moments: np.ndarray, centres: np.ndarray | None = None
) -> np.ndarray:
    """Sum the squared distances from each set's points to ``centres``, which default to the centroids."""
    centres = centroids(moments) if centres is None else centres
    correction = (centres * (moments[..., :1] * centres - 2 * moments[..., 1:-1])).sum(
        axis=-1
    )
    return np.maximum(moments[..., -1] + correction, 0.0)


def order_by_size_desc(moments: np.ndarray) -> np.ndarray:
    """Return the cluster numbering order: descending size, with ties broken by centroid."""
    return np.lexsort((*centroids(moments).round(9).T[::-1], -moments[:, 0]))


def sum_by(labels: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` grouped by ``labels``, which lie in ``[0, n_groups)``."""
    return np.column_stack(
        [np.bincount(labels, column, n_groups) for column in values.T]
    )


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, in their original order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def chunk_slices(n_rows: int, values_per_row: int) -> list[slice]:
    step = max(CHUNK_SIZE // values_per_row, 16)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def round_up_to_cache_line(length: int, dtype: type) -> int:
    """Round ``length`` up to an element count that fills whole cache lines."""
    return length + -length % (CACHE_LINE_BYTES // np.dtype(dtype).itemsize)


def empty_aligned(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate an uninitialized array aligned to a cache line."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def pad_to_cache_lines(matrix: np.ndarray, dtype: type) -> np.ndarray:
    """Return an aligned copy of ``matrix`` with its rows zero-padded to whole cache lines."""
    padded = empty_aligned(
        (len(matrix), round_up_to_cache_line(matrix.shape[1], dtype)), dtype
    )
    padded[:, : matrix.shape[1]], padded[:, matrix.shape[1] :] = matrix, 0
    return padded


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    if len(centres) <= FEW_CENTRES:
        return nearest_in_sets(x, centres[None])[0].astype(np.int64)
    left, right = _score_terms(x, centres)
    right = np.ascontiguousarray(right.T)
    labels = np.full(len(x), -1)
    if len(x) >= len(centres) >= MANY_CENTRES // 2 and x.shape[1] <= FEW_DIMENSIONS:
        labels = _nearest_box_candidate(x, centres, right)
    if len(centres) >= MANY_CENTRES:
        labels[labels < 0] = _unambiguous_argmin(left[labels < 0], right)
    unresolved = np.flatnonzero(labels < 0)
    left = left if len(unresolved) == len(x) else left[unresolved]
    for rows in chunk_slices(len(unresolved), len(centres)):
        labels[unresolved[rows]] = (left[rows] @ right).argmin(axis=1)
    return labels


def nearest_in_sets(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Like ``nearest``, but take ``centres`` of shape (sets, k, dimensions) and return shape (sets, points)."""
    labels, is_unambiguous = _nearest_in_sets_float32(x, centres)
    if len(unresolved := np.flatnonzero(~is_unambiguous)):
        for rows, is_member in _iter_membership_masks(x[unresolved], centres):
            labels[:, unresolved[rows]] = sum(
                mask * np.int16(index) for index, mask in enumerate(is_member)
            )
    return labels


def approx_nearest_sq_distances(
    x: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its nearest centre, computed in float32, and an error bound."""
    sq_norms = np.einsum("ij,ij->i", x, x)
    step = round_up_to_cache_line(
        chunk_slices(1, 2 * CENTRES_PER_BATCH)[0].stop, np.float32
    )
    with np.errstate(over="ignore", invalid="ignore"):
        left = _float32_point_terms(x)
        right = centre_terms(centres).astype(np.float32)
        min_scores = np.full(left.shape[1], np.inf, np.float32)
        scores = empty_aligned((CENTRES_PER_BATCH, step), np.float32)
        batches = [
            right[offset : offset + CENTRES_PER_BATCH]
            for offset in range(0, len(right), CENTRES_PER_BATCH)
        ]
        for start in range(0, len(x), step):
            chunk, best = (
                left[:, start : start + step],
                min_scores[start : start + step],
            )
            for batch in batches:
                np.minimum(
                    best,
                    np.matmul(batch, chunk, out=scores[: len(batch), : len(best)]).min(
                        axis=0
                    ),
                    out=best,
                )
        sq_distances = min_scores[: len(x)] + sq_norms
        # By the triangle inequality, a nearest centre's norm is at most the point's norm plus their distance.
        return sq_distances, _float32_error_bound(
            len(left), 8 * sq_norms + 4 * np.abs(sq_distances)
        )


def cluster_moments(
    x: np.ndarray,
    moments: np.ndarray,
    centres: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Sum the ``moments`` of the points ``x`` by nearest centre, for many sets of centres at once.

    ``centres`` has shape (sets, k, dimensions) and the result has shape (sets, k, moments). ``weights``,
    of shape (sets, points), gives each point's sample weight in each set.
    """
    (n_sets, k, _), width = centres.shape, moments.shape[1]
    labels, sets_per_batch = nearest_in_sets(x, centres), 1
    while (
        sets_per_batch < n_sets
        and 1 < k ** (sets_per_batch + 1) <= len(x) // POINTS_PER_ENTRY
    ):
        sets_per_batch += 1
    if k * sets_per_batch >= 2 * width and (weights is None or (weights == 1).all()):
        label_batches = (
            labels[start : start + sets_per_batch]
            for start in range(0, n_sets, sets_per_batch)
        )
        return np.concatenate(
            [_sums_by_joint_label(batch, moments, k) for batch in label_batches]
        )
    totals = np.zeros((k * n_sets, width))
    cluster_ids = np.arange(k, dtype=np.int16)[:, None, None]
    for rows in chunk_slices(len(x), 2 * k * n_sets):
        is_member = (labels[:, rows] == cluster_ids).view(np.int8)
        member_weights = is_member if weights is None else is_member * weights[:, rows]
        totals += (
            member_weights.reshape(k * n_sets, -1).astype(np.float64) @ moments[rows]
        )
    return totals.reshape(k, n_sets, -1).transpose(1, 0, 2)


def centre_terms(centres: np.ndarray) -> np.ndarray:
    """Return, for each centre c, the vector whose dot product with (x, 1) is |x - c|^2 - |x|^2."""
    return np.concatenate(
        [-2 * centres, (centres**2).sum(axis=-1, keepdims=True)], axis=-1
    )


def _score_terms(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product ranks the centres by distance for each point."""
    return np.vstack([x.T, np.ones(len(x))]).T, centre_terms(centres)


def _nearest_box_candidate(
    x: np.ndarray, centres: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each point's nearest centre among its box's candidates, or -1 unless all others are provably further."""
    index = get_box_index(centres)
    leaf_ids, radius = index.locate(x)
    left = np.ones((len(x), len(right)))
    labels = np.empty(len(x), np.int64)
    left[:, :-1] = x
    for leaf_id, leaf_rows in group_indices_by_key(leaf_ids):
        candidates = index.listed[leaf_id]
        terms = right.take(candidates, axis=1)
        for rows in (
            leaf_rows[chunk] for chunk in chunk_slices(len(leaf_rows), len(candidates))
        ):
            labels[rows] = candidates[(left.take(rows, axis=0) @ terms).argmin(axis=1)]
    residuals = x - centres.take(labels, axis=0)
    tolerance = 1e-12 * (np.einsum("ij,ij->i", x, x) + right[-1].max())
    return np.where(
        np.einsum("ij,ij->i", residuals, residuals) + tolerance < radius**2, labels, -1
    )


def _unambiguous_argmin(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise argmin of ``left @ right``, or -1 unless its margin exceeds the float32 error bound."""
    error_bound = _float32_error_bound(
        len(right), np.abs(left) @ np.abs(right).max(axis=1)
    )
    n_columns = right.shape[1]
    step = chunk_slices(1, right.shape[1])[0].stop
    labels, (min_scores, second_scores) = np.empty(len(left), np.intp), np.empty(
        (2, len(left)), np.float32
    )
    with np.errstate(over="ignore", invalid="ignore"):
        left, right = np.ascontiguousarray(left, np.float32), pad_to_cache_lines(
            right, np.float32
        )
        right[-1, n_columns:] = np.inf
        scores, row_offsets = (
            empty_aligned((step, right.shape[1]), np.float32),
            np.arange(step) * right.shape[1],
        )
        for rows in chunk_slices(len(left), n_columns):
            if rows.stop > len(left):
                scores, row_offsets = (
                    scores[: len(left) - rows.start],
                    row_offsets[: len(left) - rows.start],
                )
            min_indices = row_offsets + np.matmul(left[rows], right, out=scores).argmin(
                axis=1, out=labels[rows]
            )
            min_scores[rows] = scores.take(min_indices)
            scores.put(min_indices, np.inf)
            second_scores[rows] = scores.take(row_offsets + scores.argmin(axis=1))
        margins = second_scores - min_scores
    return np.where(np.isfinite(margins) & (margins > error_bound), labels, -1)


def _float32_point_terms(x: np.ndarray) -> np.ndarray:
    """Return the points in homogeneous coordinates as float32 columns, padded to whole cache lines."""
    terms = empty_aligned(
        (x.shape[1] + 1, round_up_to_cache_line(len(x), np.float32)), np.float32
    )
    terms[:-1, : len(x)], terms[:-1, len(x) :], terms[-1] = x.T, 0, 1
    return terms


def _float32_error_bound(n_terms: int, magnitude: np.ndarray) -> np.ndarray:
    """Bound the float32 error in the difference of two dot products whose absolute terms sum to ``magnitude``."""
    return (n_terms + 4) * np.finfo(np.float32).eps * magnitude + np.finfo(
        np.float32
    ).tiny


def _nearest_in_sets_float32(
    x: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``nearest_in_sets`` in float32, along with a mask of the points whose labels are unambiguous."""
    n_sets, k, _ = centres.shape
    # The codes sum to k + index for a single candidate, and to at least 2k for multiple candidates.
    codes = np.arange(k, 2 * k, dtype=np.min_scalar_type(3 * k * k // 2))[:, None, None]
    with np.errstate(over="ignore", invalid="ignore"):
        left = _float32_point_terms(x)
        right = np.ascontiguousarray(
            centre_terms(centres).transpose(1, 0, 2), np.float32
        )
        max_abs = np.maximum(left.max(axis=1, initial=1), -left.min(axis=1, initial=1))
        error_bound = _float32_error_bound(len(left), (np.abs(right) @ max_abs).max())
        step = round_up_to_cache_line(
            min(chunk_slices(1, k * n_sets)[0].stop, len(x) + 1), np.float32
        )
        scores = empty_aligned((k * n_sets, step), np.float32)
        code_sums = np.empty((n_sets, left.shape[1]), codes.dtype)
        for start in range(0, len(x), step):
            n_rows = (chunk := left[:, start : start + step]).shape[1]
            chunk = np.matmul(
                right.reshape(k * n_sets, -1), chunk, out=scores[:, :n_rows]
            ).reshape(k, n_sets, -1)
            is_candidate = (chunk <= chunk.min(axis=0) + error_bound).view(np.uint8)
            code_sums[:, start : start + step] = (is_candidate * codes).sum(
                axis=0, dtype=codes.dtype
            )
    labels = code_sums[:, : len(x)] - k
    return labels.astype(np.int16), labels.max(axis=0) < k


def _sums_by_joint_label(labels: np.ndarray, moments: np.ndarray, k: int) -> np.ndarray:
    """Sum ``moments`` by each row of ``labels``, marginalizing one table keyed by all label combinations."""
    joint_labels = labels[0].astype(np.int32)
    for set_labels in labels[1:]:
        joint_labels = joint_labels * k + set_labels
    table = sum_by(joint_labels.astype(np.intp), moments, k ** len(labels))
    sums = []
    for _ in labels:
        table = table.reshape(k, -1, moments.shape[1])
        sums.append(table.sum(axis=1))
        table = table.sum(axis=0)
    return np.array(sums)


def _iter_membership_masks(
    x: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's slice with a one-hot nearest-centre mask of shape (k, sets, points)."""
    n_sets, k, n_dims = centres.shape
    left, right = _score_terms(x, centres.transpose(1, 0, 2).reshape(-1, n_dims))
    for rows in chunk_slices(len(x), k * n_sets):
        scores = (right @ left[rows].T).reshape(k, n_sets, -1)
        is_member = scores == scores.min(axis=0)
        is_unassigned = ~is_member[0]
        for mask in is_member[1:]:
            mask &= is_unassigned
            is_unassigned ^= mask
        yield rows, is_member
