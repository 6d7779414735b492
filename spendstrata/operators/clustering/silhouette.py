"""Euclidean silhouette scores, computed in a few passes without a pairwise join.

The first passes summarize each segment as sufficiently fine-grained subclusters (``pieces``), and the final pass
computes each row's distances to them. No rows are sampled on either side, and all labelings share the same
passes. When each distinct row is its own piece, the result equals the exact pairwise silhouette.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spendstrata.functions.centres import (
    empty_aligned,
    pad_to_cache_lines,
    chunk_slices,
)
from spendstrata.functions.distances import (
    clear_rounding_errors,
    mean_distance_unchecked,
    mean_distance,
    mean_distance_bounds,
    query_terms,
    set_terms,
)
from spendstrata.operators.clustering.cells import Cells
from spendstrata.operators.clustering.pieces import (
    SEGMENT_KEYS,
    PiecePage,
    Pieces,
    ZoneAssigner,
    iter_piece_pages,
    make_zone_assigner,
)
from spendstrata.operators.clustering.points import NO_LABEL, Block, Labeler, Points
from spendstrata.session import checkpoint_frame
from spendstrata.sources.small import collect_small

# Mean distances below this threshold are rounding error and treated as zero.
DISTANCE_RESOLUTION = 1e-6

# A squared distance below this fraction of a row's squared norm loses too many digits in single precision.
PROXIMITY_RATIO = 0.005

_ROW_KEYS = [*SEGMENT_KEYS, "id"]
_DISTANCES_SCHEMA = (
    "group bigint, labeling int, id bigint, segment bigint, own double, other double"
)


def given_labels(block: Block) -> Sequence[np.ndarray]:
    """Return the label columns supplied with the points."""
    return block.labels


def compute_silhouettes(
    points: Points, cells: Mapping[int, Cells], labeler: Labeler = given_labels
) -> DataFrame:
    """Return ``(group, labeling, segment, id, silhouette)`` for every labelled row.

    A row in a singleton segment scores 0. Labelings with only one segment produce no rows.
    """
    return _score_rows(
        points, iter_piece_pages(points, make_zone_assigner(cells, labeler))
    )


def compute_mean_silhouettes(
    points: Points,
    cells: Mapping[int, Cells],
    labeler: Labeler,
    unions: Sequence[np.ndarray] = (),
) -> dict[tuple[int, int], float]:
    """Return the mean silhouette for each group and clustering with at least two clusters.

    Nested clusterings can be scored at little extra cost: have ``labeler`` return only the finest one, and
    pass one array per clustering in ``unions`` that maps the finest clusters to that clustering's labels.

    Means are rounded to seven decimals, so single precision is used for rows that are not close to another piece.
    """
    means = {}
    schema = "group bigint, labeling int, total double, n bigint"
    for place, page in iter_piece_pages(
        points, make_zone_assigner(cells, labeler), kept_together=["group", "labeling"]
    ):
        totals = points.map_blocks(partial(_block_totals, place, page, unions), schema)
        page_means = collect_small(
            totals.groupBy("group", "labeling").agg(F.sum("total") / F.sum("n"))
        )
        means |= {
            (group, labeling): round(mean, 7) for group, labeling, mean in page_means
        }
    return means


def _block_totals(
    place: ZoneAssigner, page: PiecePage, unions: Sequence[np.ndarray], block: Block
) -> Iterator[Sequence]:
    """Yield the sum and count of a block's scores per labeling. ``page`` must contain complete labelings."""
    totals = []
    for group, labeling, _, labels, intra_dist, nearest_dist in _block_distances(
        place, page, unions, np.float32, block
    ):
        is_scored = ~np.isnan(nearest_dist) & (labels != NO_LABEL)
        max_dist = np.maximum(intra_dist, nearest_dist)
        if is_scored.any():
            mask = is_scored & (max_dist >= DISTANCE_RESOLUTION)
            totals.append(
                (
                    group,
                    labeling,
                    ((nearest_dist - intra_dist)[mask] / max_dist[mask]).sum(),
                    is_scored.sum(),
                )
            )
    if totals:
        yield tuple(zip(*totals))


def _score_rows(
    points: Points, pages: Iterable[tuple[ZoneAssigner, PiecePage]]
) -> DataFrame:
    distances = None
    for place, page in pages:
        page_distances = points.map_blocks(
            partial(_block_distances, place, page, (), np.float64), _DISTANCES_SCHEMA
        )
        if distances is not None:
            grouped = distances.unionByName(page_distances).groupBy(*_ROW_KEYS)
            page_distances = checkpoint_frame(
                grouped.agg(F.max("own").alias("own"), F.min("other").alias("other"))
            )
        distances = page_distances
    score_sql = f"""if(own IS NULL OR greatest(own, other) < {DISTANCE_RESOLUTION}D,
                   0D, (other - own) / greatest(own, other))"""
    # Round so that identical rows tie regardless of the order in which the pieces were summed.
    rounded_score = expr(f"rint({score_sql} * 1e9D) / 1e9D AS silhouette")
    return distances.where(f"other IS NOT NULL AND segment != {NO_LABEL}").select(
        *_ROW_KEYS, rounded_score
    )


def _block_distances(
    place: ZoneAssigner,
    page: PiecePage,
    unions: Sequence[np.ndarray],
    precision: type,
    block: Block,
) -> Iterator[Sequence]:
    """Yield each row's mean distance to its own segment and to the nearest other segment on the page."""
    mean_terms, variance_terms = map(np.asfortranarray, query_terms(block.x))
    for labeling, labels, zone in place(block):
        if not (pieces := page.get((block.group, labeling))):
            continue
        (segments, sizes), own_piece = pieces.segment_sizes(), pieces.find(labels, zone)
        for rows in chunk_slices(len(labels), len(segments)):
            distance_args = (
                mean_terms[:, rows],
                variance_terms[:, rows],
                own_piece[rows],
                pieces,
                precision,
            )
            ids, chunk_labels = block.ids[rows], labels[rows]
            sums = (
                _distance_sums(*distance_args)
                if unions
                else _pruned_distance_sums(*distance_args, chunk_labels)
            )
            if not unions:
                yield block.group, labeling, ids, *_intra_and_nearest_distances(
                    chunk_labels, segments, sizes, sums
                )
            for union_idx, label_map in enumerate(unions):
                merged_segments = np.unique(label_map[segments])
                membership = merged_segments[:, None] == label_map[segments]
                yield block.group, union_idx, ids, *_intra_and_nearest_distances(
                    label_map[chunk_labels],
                    merged_segments,
                    membership @ sizes,
                    membership @ sums,
                )


def _pruned_distance_sums(
    mean_terms: np.ndarray,
    variance_terms: np.ndarray,
    own_piece: np.ndarray,
    pieces: Pieces,
    precision: type,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute ``_distance_sums``, pruning other segments that cannot be a row's nearest. Pruned sums are infinite."""
    segments, segment_starts = np.unique(pieces.segments, return_index=True)
    means, covariances = set_terms(
        np.add.reduceat(pieces.summaries, segment_starts), len(mean_terms) - 2
    )
    lower_bounds, upper_bounds = mean_distance_bounds(
        means @ mean_terms, covariances @ variance_terms
    )
    is_own_segment = segments[:, None] == labels
    is_required = is_own_segment | (
        lower_bounds <= np.where(is_own_segment, np.inf, upper_bounds).min(axis=0)
    )
    return _distance_sums(
        mean_terms, variance_terms, own_piece, pieces, precision, is_required
    )


def _distance_sums(
    mean_terms: np.ndarray,
    variance_terms: np.ndarray,
    own_piece: np.ndarray,
    pieces: Pieces,
    precision: type,
    is_required: np.ndarray | bool = True,
) -> np.ndarray:
    """Sum each row's distances to the members of each segment flagged in ``is_required``, with shape (segments, rows)."""
    segment_idx = np.cumsum(np.diff(pieces.segments, prepend=pieces.segments[0]) != 0)
    sums = np.full((segment_idx[-1] + 1, len(own_piece)), np.inf)
    queries = np.hstack([mean_terms.T, variance_terms.T], dtype=precision)
    is_required = np.broadcast_to(is_required, sums.shape)
    for batch_segments, piece_slice, batch_pieces in pieces.derived(Pieces.portions):
        rows = np.flatnonzero(is_required[batch_segments].any(axis=0))
        batch_own_piece = np.where(
            own_piece[rows] < piece_slice.stop, own_piece[rows] - piece_slice.start, -1
        )
        batch_queries = (
            queries if len(rows) == len(queries) else queries.take(rows, axis=0)
        )
        batch_sums, is_close = _sums_to_other_pieces(
            batch_queries, batch_own_piece, batch_pieces
        )
        if precision is not np.float64 and is_close.any():
            close_queries = np.hstack(
                [mean_terms.T[rows[is_close]], variance_terms.T[rows[is_close]]]
            )
            batch_sums[is_close] = _sums_to_other_pieces(
                close_queries, batch_own_piece[is_close], batch_pieces
            )[0]
        sums[np.ix_(batch_segments, rows)] = batch_sums.T

    # Exclude each row's zero distance to itself, which would bias the distances to the rest of its piece.
    mean, variance = np.empty((2, len(own_piece)))
    for rows in chunk_slices(len(own_piece), 4 * len(variance_terms)):
        for piece_terms, row_terms, out in zip(
            pieces.derived(Pieces.terms), (mean_terms, variance_terms), (mean, variance)
        ):
            np.einsum(
                "rt,tr->r",
                piece_terms.take(own_piece[rows], axis=0),
                row_terms[:, rows],
                out=out[rows],
            )
    member_rows = np.flatnonzero(own_piece >= 0)
    counts = pieces.summaries[own_piece[member_rows], 0]
    non_self_fraction = np.maximum(counts - 1, 1) / counts
    mean = mean[member_rows] / non_self_fraction
    variance = variance[member_rows] / non_self_fraction
    variance -= (1 - non_self_fraction) * mean**2
    sums[segment_idx[own_piece[member_rows]], member_rows] += mean_distance(
        mean, variance
    ) * (counts - 1)
    return sums


def _sums_to_other_pieces(
    queries: np.ndarray, own_piece: np.ndarray, pieces: Pieces
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, segments) distance sums excluding each row's own piece, and a mask of rows close to another piece.

    Each row of ``queries`` concatenates both ``query_terms``, and its dtype sets the precision. This is the hot
    path of the silhouette computation, so two buffers are reused across chunks to stay in the CPU cache.
    """
    precision = queries.dtype.type
    n_rows = len(queries)
    means, covariances, weights = pieces.derived(_distance_terms, precision)
    mean_terms = queries[:, : len(means)]
    variance_terms = queries[:, len(means) :]
    width = means.shape[1]
    sums = np.empty((n_rows, weights.shape[1]), precision)
    is_close = _flag_close_rows(mean_terms, own_piece, pieces)

    chunk_size = chunk_slices(1, 3 * width)[0].stop
    member_rows = np.flatnonzero(own_piece >= 0)
    own_piece_offsets = member_rows % chunk_size * width + own_piece[member_rows]
    member_bounds = member_rows.searchsorted(
        np.arange(0, n_rows + chunk_size, chunk_size)
    ).tolist()
    mean, variance = buffers = empty_aligned(
        (2, min(chunk_size, n_rows), width), precision
    )
    close_chunk_starts = set(
        (np.flatnonzero(is_close) // chunk_size * chunk_size).tolist()
    )
    # Rounding may leave the distance to a row's own piece undefined. This is safe because it is overwritten with 0.
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for start, member_start, member_stop in zip(
            range(0, n_rows, chunk_size), member_bounds, member_bounds[1:]
        ):
            rows = slice(start, start + chunk_size)
            if rows.stop > n_rows:
                mean, variance = buffers[:, : n_rows - start]
            np.matmul(mean_terms[rows], means, out=mean)
            np.matmul(variance_terms[rows], covariances, out=variance)
            if start in close_chunk_starts:
                clear_rounding_errors(mean, variance)
            distances = mean_distance_unchecked(mean, variance)
            if member_start < member_stop:
                distances.ravel()[own_piece_offsets[member_start:member_stop]] = 0
            np.matmul(distances, weights, out=sums[rows])
    return sums.astype(np.float64), is_close


def _distance_terms(
    pieces: Pieces, precision: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return mean terms and covariance terms / 4 (one column per piece), and each piece's member count per segment."""
    means, covariances = pieces.terms()
    weights = (
        np.unique(pieces.segments)[:, None] == pieces.segments
    ) * pieces.summaries[:, 0]
    means, covariances, weights = (
        pad_to_cache_lines(matrix, precision)
        for matrix in (means.T, covariances.T / 4, weights)
    )
    # Cache-line padding acts as zero-weight pieces at distance 1.
    means[-1, len(pieces.segments) :] = 1
    return means, covariances, np.ascontiguousarray(weights.T)


def _flag_close_rows(
    mean_terms: np.ndarray, own_piece: np.ndarray, pieces: Pieces
) -> np.ndarray:
    """Flag the rows of ``mean_terms`` that are close to a piece other than their own. Only compact pieces can qualify."""
    (compact_idx, margins), is_close = pieces.derived(
        _find_compact_pieces, mean_terms.dtype.type
    ), np.zeros(len(own_piece), bool)
    for rows in (
        chunk_slices(len(own_piece), margins.shape[1]) if len(compact_idx) else ()
    ):
        row_idx, piece_idx = np.divmod(
            np.flatnonzero(mean_terms[rows] @ margins < 0), margins.shape[1]
        )
        is_close[rows][
            row_idx[compact_idx[piece_idx] != own_piece[rows][row_idx]]
        ] = True
    return is_close


def _find_compact_pieces(
    pieces: Pieces, precision: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of low-variance pieces and a margin column for each.

    The dot product of a margin column and a row's terms is negative if the row is close to that piece.
    """
    means = pieces.terms()[0]
    variances = means[:, -1] - (means[:, 1:-1] ** 2).sum(axis=1)
    compact_idx = np.flatnonzero(
        variances < 2 * (PROXIMITY_RATIO * means[:, -1] + DISTANCE_RESOLUTION)
    )
    margins = means[compact_idx].T
    margins[0] -= PROXIMITY_RATIO
    margins[-1] -= DISTANCE_RESOLUTION
    return compact_idx, pad_to_cache_lines(margins, precision)


def _intra_and_nearest_distances(
    labels: np.ndarray, segments: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's label, mean intra-segment distance and mean nearest-segment distance (NaN if undefined)."""
    segment_idx = np.minimum(np.searchsorted(segments, labels), len(segments) - 1)
    row_idx = np.arange(len(labels))
    has_segment = segments[segment_idx] == labels
    intra_dist = sums[segment_idx, row_idx] / np.where(
        has_segment & (sizes[segment_idx] > 1), sizes[segment_idx] - 1, np.nan
    )
    means = sums / sizes[:, None]
    means[segment_idx[has_segment], row_idx[has_segment]] = np.nan
    return labels, intra_dist, np.fmin.reduce(means)
