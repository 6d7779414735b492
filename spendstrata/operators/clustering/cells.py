"""Summarize all points as a few thousand Voronoi cells, each with exact moments.

*Anchors* are sampled from all rows in rounds, as in k-means|| (Bahmani et al., 2012). Each row is weighted by its
squared distance to the nearest existing anchor, so a small, distant cluster almost certainly gets its own anchor.
Sampling continues while it reduces the total squared distance. Each row belongs to the cell of its nearest anchor.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from spendstrata.config import DEFAULTS
from spendstrata.functions.centres import (
    nearest,
    point_moments,
    approx_nearest_sq_distances,
    sum_squared_distances,
    group_indices_by_key,
    sum_by,
)
from spendstrata.functions.columns import double_fields
from spendstrata.functions.resampling import uniform_by_id, bootstrap_count_matrix
from spendstrata.operators.clustering.points import Block, Points, as_matrix

ANCHORS_PER_ROUND = 512

# Sampling stops once a round reduces the cost (total squared distance to the anchors) by less than this fraction.
MIN_COST_REDUCTION = 0.2

# An approximate distance is used in the cost only if it exceeds its error bound by this factor.
MIN_APPROX_DISTANCE_RATIO = 100

# Anchors keyed by group, then by seed.
_Anchors = Mapping[int, Mapping[int, np.ndarray]]


@dataclass(frozen=True)
class Locator:
    """Maps a point to its cell, or to any other per-anchor value. Small enough to serialize with every task."""

    anchors: np.ndarray
    per_anchor: np.ndarray

    def __call__(self, block: Block) -> np.ndarray:
        return self.per_anchor.take(block.nearest(self.anchors), axis=-1)

    def looking_up(self, cell_values: np.ndarray) -> "Locator":
        """Return a locator that maps a point to its cell's entry in ``cell_values``."""
        return Locator(self.anchors, cell_values[..., self.per_anchor])


@dataclass(frozen=True)
class Cells:
    """One group's cells, with their moments and their sample counts in each bootstrap resample."""

    locate: Locator
    moments: np.ndarray
    draws: np.ndarray

    @classmethod
    def of_no_points(cls, dimensions: int) -> "Cells":
        empty_locator = Locator(np.empty((0, dimensions)), np.empty(0, int))
        return cls(empty_locator, np.empty((0, dimensions + 2)), np.empty((0, 0)))

    def __len__(self) -> int:
        return len(self.moments)

    @property
    def mean_variance(self) -> float:
        """The variance of the group's points, averaged over the dimensions."""
        total_moments = self.moments.sum(axis=0)
        return float(
            sum_squared_distances(total_moments)
            / total_moments[0]
            / (len(total_moments) - 2)
        )

    def weights(self, resample: int | None) -> np.ndarray:
        """Return the mean number of times each cell's points appear in the resample."""
        return (
            np.ones(len(self))
            if resample is None
            else self.draws[:, resample] / self.moments[:, 0]
        )


def build_cells(
    points: Points, seed: int = DEFAULTS.seed, n_resamples: int = 0
) -> dict[int, Cells]:
    """Build each group's cell summary, including sample counts for ``n_resamples`` bootstrap resamples."""
    return build_cells_per_seed(points, {seed: n_resamples})[seed]


def build_cells_per_seed(
    points: Points, n_resamples: Mapping[int, int]
) -> dict[int, dict[int, Cells]]:
    """Like ``build_cells`` for each seed in ``n_resamples``. Seeds share passes but sample anchors independently."""
    anchors = _sample_anchors(points, list(n_resamples))
    width = points.dimensions + 2
    end_offsets = {
        group: np.cumsum(
            [
                len(seed_anchors) * (width + n_resamples[seed])
                for seed, seed_anchors in by_seed.items()
            ]
        )
        for group, by_seed in anchors.items()
    }

    def sum_by_cell(block: Block) -> np.ndarray:
        bootstrap_counts = bootstrap_count_matrix(
            block.ids, range(max(n_resamples.values()))
        )
        values = np.vstack([point_moments(block.x).T, bootstrap_counts]).T
        sums = (
            sum_by(
                nearest(block.x, seed_anchors),
                values[:, : width + n_resamples[seed]],
                len(seed_anchors),
            )
            for seed, seed_anchors in anchors[block.group].items()
        )
        return np.concatenate([seed_sums.ravel() for seed_sums in sums])

    cells: dict[int, dict[int, Cells]] = {seed: {} for seed in n_resamples}
    for group, totals in points.sum_blocks(
        sum_by_cell,
        {group: (int(offsets[-1]),) for group, offsets in end_offsets.items()},
    ).items():
        for (seed, seed_anchors), flat_sums in zip(
            anchors[group].items(), np.split(totals, end_offsets[group][:-1])
        ):
            sums = flat_sums.reshape(len(seed_anchors), -1)
            # An anchor within rounding error of another may be assigned no points, not even itself.
            non_empty = sums[:, 0] > 0
            cells[seed][group] = Cells(
                Locator(seed_anchors, np.cumsum(non_empty) - 1),
                sums[non_empty, :width],
                sums[non_empty, width:],
            )
    return cells


def _sample_anchors(points: Points, seeds: Sequence[int]) -> _Anchors:
    """Sample distinct anchors, ordered by round, until the cost plateaus or no rows remain."""
    anchors = {
        group: dict.fromkeys(seeds, np.empty((0, points.dimensions)))
        for group in points.sizes
    }
    active = anchors
    previous_costs = defaultdict(lambda: np.inf)
    for round_no in count():
        if not active:
            return anchors
        samples = list(_run_sampling_round(points, active, round_no))
        active = {}
        for group, seed, cost, new_anchors in samples:
            anchors[group][seed] = _deduplicate_points(
                np.vstack([anchors[group][seed], new_anchors])
            )
            if (
                len(new_anchors) == ANCHORS_PER_ROUND
                and cost < (1 - MIN_COST_REDUCTION) * previous_costs[group, seed]
            ):
                active.setdefault(group, {})[seed] = anchors[group][seed]
            if round_no:
                previous_costs[group, seed] = cost


def _run_sampling_round(
    points: Points, anchors: _Anchors, round_no: int
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """In one pass, compute the total squared distance to ``anchors`` and sample new anchors, per group and seed.

    Uses weighted reservoir sampling: each row gets an exponential priority with its squared distance as the rate, and
    the lowest values are kept. Each task emits its partial cost in a sentinel row, a point at infinity that sorts first.
    """

    def sample_partition(blocks: Iterator[Block]) -> Iterator[Sequence]:
        costs, reservoirs = defaultdict(float), {}
        for block in blocks:
            for seed, seed_anchors in anchors.get(block.group, {}).items():
                key = (block.group, seed)
                exp_variates = -np.log1p(-uniform_by_id(block.ids, seed, round_no))
                reservoir = reservoirs.get(key, np.empty((0, 1 + block.x.shape[1])))
                cutoff = (
                    reservoir[-1, 0] if len(reservoir) == ANCHORS_PER_ROUND else np.inf
                )
                sq_distances = _sampling_distances(
                    block.x, seed_anchors, exp_variates / cutoff
                )
                eligible = np.flatnonzero(sq_distances > 0)
                priorities = exp_variates[eligible] / sq_distances[eligible]
                candidates = np.column_stack(
                    [
                        priorities[priorities <= cutoff],
                        block.x[eligible[priorities <= cutoff]],
                    ]
                )
                reservoirs[key] = _earliest_distinct_points(
                    np.vstack([reservoir, candidates])
                )
                costs[key] += sq_distances.sum()
        for key, samples in reservoirs.items():
            rows = np.vstack([[-1.0, *[np.inf] * (samples.shape[1] - 1)], samples])
            yield *key, costs[key] * (rows[:, 0] < 0), *rows.T

    axes = [f"axis_{index}" for index in range(points.dimensions)]
    samples_df = points.map_tasks(
        sample_partition,
        f"group bigint, seed bigint, {double_fields(['spread', 'turn', *axes])}",
    )
    if points.needs_reducing(sum(map(len, anchors.values())) * ANCHORS_PER_ROUND):
        rank = row_number().over(Window.partitionBy("group", "seed").orderBy("turn"))
        merged_df = samples_df.groupBy("group", "seed", *axes).agg(
            F.sum("spread").alias("spread"), F.min("turn").alias("turn")
        )
        samples_df = (
            merged_df.withColumn("place", rank)
            .where(f"place <= {ANCHORS_PER_ROUND + 1}")
            .select(*samples_df.columns)
        )
    table = samples_df.toArrow()
    seeds = table["seed"].to_numpy()
    sample_matrix = as_matrix(table.columns[2:])
    for group, group_indices in group_indices_by_key(table["group"].to_numpy()):
        for seed, seed_indices in group_indices_by_key(seeds[group_indices]):
            seed_rows = sample_matrix[group_indices[seed_indices]]
            yield group, seed, seed_rows[:, 0].sum(), _earliest_distinct_points(
                seed_rows[seed_rows[:, 1] >= 0, 1:]
            )[:, 1:]


def _sampling_distances(
    x: np.ndarray, anchors: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return squared distances to the nearest anchor, exact wherever they may reach the sampling ``thresholds``."""
    if not len(anchors):
        return np.ones(len(x))
    if not thresholds.any():
        return _squared_gaps(x, anchors)
    sq_distances, error_bounds = approx_nearest_sq_distances(x, anchors)
    needs_exact = ~(
        (sq_distances > MIN_APPROX_DISTANCE_RATIO * error_bounds)
        & (sq_distances < thresholds - error_bounds)
    )
    sq_distances[needs_exact] = _squared_gaps(x[needs_exact], anchors)
    return sq_distances


def _squared_gaps(x: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return ((x.T - anchors.T.take(nearest(x, anchors), axis=1)) ** 2).sum(axis=0)


def _earliest_distinct_points(candidates: np.ndarray) -> np.ndarray:
    """Deduplicate ``(priority, *point)`` rows by point and keep the ``ANCHORS_PER_ROUND`` lowest priority values."""
    candidates = candidates[np.argsort(candidates[:, 0])]
    scan_limit = 2 * ANCHORS_PER_ROUND
    while len(
        unique_indices := _first_occurrence_indices(candidates[:scan_limit, 1:])
    ) < ANCHORS_PER_ROUND and scan_limit < len(candidates):
        scan_limit *= 4
    return candidates[unique_indices[:ANCHORS_PER_ROUND]]


def _deduplicate_points(x: np.ndarray) -> np.ndarray:
    return x[_first_occurrence_indices(x)]


def _first_occurrence_indices(x: np.ndarray) -> np.ndarray:
    order = np.lexsort(x.T)
    return np.sort(order[np.diff(x[order], axis=0, prepend=np.inf).any(axis=1)])
