"""Per-segment summary statistics (*pieces*) for estimating a row's distances to all members of a segment.

The feature space is partitioned into *zones*, and each piece starts as the intersection of one segment and
one zone. Every member contributes to the summary of its piece (see ``functions.distances``). Pieces are
split recursively until the error in the estimated mean distance to their segment is within tolerance.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendstrata.functions.centres import (
    centroids,
    sum_squared_distances,
    chunk_slices,
    group_indices_by_key,
    sum_by,
)
from spendstrata.functions.columns import double_fields
from spendstrata.functions.distances import (
    mean_distance_error,
    member_terms,
    query_terms,
    set_terms,
    summary_dimensions,
    summary_width,
)
from spendstrata.operators.clustering.cells import ANCHORS_PER_ROUND, Cells
from spendstrata.operators.clustering.points import (
    NO_LABEL,
    Block,
    Labeler,
    Points,
    as_matrix,
)
from spendstrata.sources.small import collect_pages

# Zones are centred on the anchors of the first two rounds: one covers dense regions, the other covers outliers.
N_ZONES = 2 * ANCHORS_PER_ROUND

# Maximum relative error of a mean distance. Each silhouette depends on two mean distances.
MAX_UNCERTAINTY = 0.02

# Each split bisects a piece along this many of its principal axes. Later splits cover the remaining axes.
AXES_PER_SPLIT = 3

# Most blocks contain the same pieces, so each task pre-aggregates them and flushes once it exceeds this many.
PIECES_PER_TASK = 100_000

# Segments with fewer pieces than this are batched together for distance computation.
PIECE_BATCH_SIZE = 64

# Use a dense lookup table for pieces when there are at most this many (segment, zone) combinations.
MAX_LOOKUP_ENTRIES = 2**19

SEGMENT_KEYS = ["group", "labeling", "segment"]
_PIECE_KEYS = [*SEGMENT_KEYS, "zone"]

# Yields (labeling index, row labels, row zones) for each labeling of a block. Rows in zone -1 belong to no piece.
ZoneAssigner = Callable[[Block], Iterator[tuple[int, np.ndarray, np.ndarray]]]

Derived = TypeVar("Derived")


@dataclass(frozen=True)
class Pieces:
    """All pieces of a set of segments from one labeling, sorted by segment and zone."""

    segments: np.ndarray
    zones: np.ndarray
    summaries: np.ndarray
    _derived: dict = field(default_factory=dict, repr=False, compare=False)

    def derived(self, func: Callable[..., Derived], *args: object) -> Derived:
        """Return ``func(self, *args)``, memoized across all blocks of a task."""
        if (func, args) not in self._derived:
            self._derived[func, args] = func(self, *args)
        return self._derived[func, args]

    def find(self, labels: np.ndarray, row_zones: np.ndarray) -> np.ndarray:
        """Return each row's piece index, or -1 if its segment is not present."""
        segments, stride, keys, lookup_table = self.derived(Pieces._index)
        is_contiguous = segments[0] == 0 and segments[-1] == len(segments) - 1
        segment_idx = (
            labels.clip(0, len(segments))
            if is_contiguous
            else segments.searchsorted(labels)
        )
        lookup_keys = segment_idx * stride + np.minimum(row_zones + 1, stride - 1)
        if lookup_table is None:
            lookup_keys, inverse = _unique_with_inverse(lookup_keys)
            piece_idx = (keys.searchsorted(lookup_keys, side="right") - 1)[inverse]
        else:
            piece_idx = lookup_table.take(lookup_keys, mode="clip").astype(np.int64)
        return np.where(self.segments[piece_idx] == labels, piece_idx, -1)

    def _index(self) -> tuple[np.ndarray, int, np.ndarray, np.ndarray | None]:
        """Return the distinct segments, key stride, piece keys and key-to-piece lookup table (None if too large)."""
        segments = np.unique(self.segments)
        stride = self.zones.max() + 2
        keys = segments.searchsorted(self.segments) * stride + self.zones + 1
        n_keys = len(segments) * stride
        if n_keys > min(MAX_LOOKUP_ENTRIES, self.summaries[:, 0].sum()):
            return segments, stride, keys, None
        return (
            segments,
            stride,
            keys,
            np.cumsum(np.bincount(keys, minlength=n_keys), dtype=np.int32) - 1,
        )

    def portions(self) -> list[tuple[np.ndarray, slice, "Pieces"]]:
        """Batch the segments for distance computation, returning (segment indices, piece slice, pieces) tuples."""
        starts = np.unique(self.segments, return_index=True)[1]
        ends = np.append(starts[1:], len(self.segments))
        batches = []
        for _, segment_idx in group_indices_by_key(starts // PIECE_BATCH_SIZE):
            span = slice(starts[segment_idx[0]], ends[segment_idx[-1]])
            batches.append(
                (
                    segment_idx,
                    span,
                    Pieces(self.segments[span], self.zones[span], self.summaries[span]),
                )
            )
        return batches

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``set_terms`` of the pieces as contiguous arrays."""
        return tuple(
            map(
                np.ascontiguousarray,
                set_terms(self.summaries, summary_dimensions(self.summaries)),
            )
        )

    def segment_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct segments in ascending order and their member counts."""
        segments, starts = np.unique(self.segments, return_index=True)
        return segments, np.add.reduceat(self.summaries[:, 0], starts)

    def is_coarse(self, dimensions: int) -> np.ndarray:
        """Flag the pieces that contribute most to the mean distance error wherever it exceeds the tolerance.

        The error is largest among a segment's own members, so it is evaluated at the centroid of every piece.
        """
        moments, (means, covariances) = self.summaries[:, : dimensions + 2], set_terms(
            self.summaries, dimensions
        )
        mean_terms, var_terms = query_terms(centroids(moments))
        can_split = sum_squared_distances(moments) > 1e-11 * (
            moments[:, 0] + moments[:, -1]
        )
        coarse = np.zeros(len(moments), bool)
        for _, idx in group_indices_by_key(self.segments):
            splittable = idx[can_split[idx]]
            for queries in (
                idx[rows]
                for rows in chunk_slices(len(idx), len(idx))
                if len(splittable)
            ):
                mean = mean_terms[:, queries].T @ means[idx].T
                errors = mean_distance_error(
                    mean[:, can_split[idx]],
                    var_terms[:, queries].T @ covariances[splittable].T,
                )
                errors *= moments[splittable, 0]
                errors = errors[
                    errors.sum(axis=1)
                    > MAX_UNCERTAINTY * np.sqrt(np.abs(mean)) @ moments[idx, 0]
                ]
                coarse[splittable] |= (
                    errors >= errors.max(axis=1, keepdims=True) / 4
                ).any(axis=0)
        return coarse

    def cuts(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's centroid and split axes. The axes are zero for pieces that need no split."""
        coarse = self.is_coarse(dimensions)
        upper = np.zeros((coarse.sum(), dimensions + 1, dimensions + 1))
        row_idx, col_idx = np.triu_indices(dimensions + 1)
        upper[:, row_idx, col_idx] = set_terms(self.summaries[coarse], dimensions)[1]
        axes = np.zeros((len(coarse), dimensions, min(dimensions, AXES_PER_SPLIT)))
        axes[coarse] = np.linalg.eigh((upper + upper.transpose(0, 2, 1))[:, :-1, :-1])[
            1
        ][..., -AXES_PER_SPLIT:]
        return centroids(self.summaries[:, : dimensions + 2]), axes


# A page of pieces that fits in task memory, keyed by (group, labeling).
PiecePage = dict[tuple[int, int], Pieces]


def make_zone_assigner(cells: Mapping[int, Cells], labeler: Labeler) -> ZoneAssigner:
    centres = {
        group: group_cells.locate.anchors[:N_ZONES]
        for group, group_cells in cells.items()
    }

    def assign_zones(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        row_zones = block.nearest(centres[block.group])
        return (
            (labeling, labels, row_zones)
            for labeling, labels in enumerate(labeler(block))
        )

    return assign_zones


def iter_piece_pages(
    points: Points, place: ZoneAssigner, kept_together: Sequence[str] = SEGMENT_KEYS
) -> Iterator[tuple[ZoneAssigner, PiecePage]]:
    """Aggregate all pieces in one pass and yield each page (usually just one) with its zone assigner.

    Each round of splitting coarse pieces takes another pass.
    """
    for table in collect_pages(_aggregate_pieces(points, place), kept_together):
        page = _table_to_page(table)
        cuts = {key: pieces.cuts(points.dimensions) for key, pieces in page.items()}
        if any(axes.any() for _, axes in cuts.values()):
            yield from iter_piece_pages(
                points, partial(_assign_refined_zones, place, page, cuts), kept_together
            )
        else:
            yield place, page


def _assign_refined_zones(
    place: ZoneAssigner,
    page: PiecePage,
    cuts: Mapping[tuple[int, int], tuple[np.ndarray, np.ndarray]],
    block: Block,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Assign zones to the rows of the page's segments, splitting each piece by its hyperplanes in ``cuts``."""
    for labeling, labels, row_zones in place(block):
        if pieces := page.get((block.group, labeling)):
            piece, (centres, axes) = (
                pieces.find(labels, row_zones),
                cuts[block.group, labeling],
            )
            rows = np.flatnonzero(axes.any(axis=(1, 2))[piece])
            subzone = np.zeros_like(piece)
            # Round so that floating-point noise does not decide the side along an axis with zero variance.
            is_above = (
                np.einsum(
                    "rd,rda->ra",
                    block.x[rows] - centres[piece[rows]],
                    axes[piece[rows]],
                ).round(12)
                > 0
            )
            subzone[rows] = is_above @ 2 ** np.arange(axes.shape[2])
            yield labeling, labels, np.where(
                piece >= 0, piece * 2**AXES_PER_SPLIT + subzone, -1
            )


def _aggregate_pieces(points: Points, place: ZoneAssigner) -> DataFrame:
    def aggregate_partition(blocks: Iterator[Block]) -> Iterator[Sequence]:
        acc: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}

        def flush() -> Iterator[Sequence]:
            while acc:
                key, (segments, zones, sums) = acc.popitem()
                yield *key, segments, zones, *sums.T

        for block in blocks:
            terms = member_terms(block.x)
            for labeling, labels, row_zones in place(block):
                key, update = (block.group, labeling), _sums_per_piece(
                    labels, row_zones, terms
                )
                if len(update[0]):
                    acc[key] = (
                        _sums_per_piece(*map(np.concatenate, zip(acc[key], update)))
                        if key in acc
                        else update
                    )
            if sum(len(segments) for segments, _, _ in acc.values()) > PIECES_PER_TASK:
                yield from flush()
        yield from flush()

    term_cols = [f"t{i}" for i in range(summary_width(points.dimensions))]
    schema = f"group bigint, labeling int, segment bigint, zone bigint, {double_fields(term_cols)}"
    return (
        points.map_tasks(aggregate_partition, schema)
        .groupBy(*_PIECE_KEYS)
        .sum(*term_cols)
    )


def _sums_per_piece(
    labels: np.ndarray, row_zones: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segment, zone and summed ``terms`` of each non-empty piece."""
    (segments, segment_idx), stride = _unique_with_inverse(labels), row_zones.max() + 2
    keys, piece_idx = _unique_with_inverse(segment_idx * stride + row_zones + 1)
    segments = segments[keys // stride]
    zones = keys % stride - 1
    sums = sum_by(piece_idx, terms, len(keys))
    is_valid = (segments != NO_LABEL) & (zones >= 0)
    return segments[is_valid], zones[is_valid], sums[is_valid]


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices, using ``bincount`` for small non-negative values."""
    if values.min() < 0 or values.max() > len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[values]


def _table_to_page(table: pa.Table) -> PiecePage:
    table = table.sort_by([(key, "ascending") for key in _PIECE_KEYS])
    groups, labelings, segments, zones = (table[key].to_numpy() for key in _PIECE_KEYS)
    summaries = as_matrix(table.columns[len(_PIECE_KEYS) :])
    return {
        (group, labeling): Pieces(
            segments[rows[idx]], zones[rows[idx]], summaries[rows[idx]]
        )
        for group, rows in group_indices_by_key(groups)
        for labeling, idx in group_indices_by_key(labelings[rows])
    }
