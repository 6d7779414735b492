"""Fit many K-Means models in a few shared passes over the rows.

Selecting a segment count takes thousands of runs: twenty initializations for every k, seed and bootstrap
resample. One Spark job per run and iteration would be far too slow, so fitting has two phases:

1. *Search.* Each seed builds its own cell summary from all rows, and its runs iterate to convergence on
   that summary. Fits are distributed across tasks. Runs that end with identical centres are deduplicated.
2. *Refinement.* The distinct runs of all fits perform Lloyd iterations on the full data, in shared
   passes, until each has converged. Each fit keeps the run with the lowest inertia on the full data.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import DEFAULTS, FEATURES, Settings
from spendstrata.errors import DataError
from spendstrata.functions.centres import (
    order_by_size_desc,
    centroids,
    nearest,
    point_moments,
    sum_squared_distances,
)
from spendstrata.functions.columns import double_fields
from spendstrata.functions.families import CentreSets
from spendstrata.functions.resampling import bootstrap_count_matrix
from spendstrata.functions.starts import find_local_optima
from spendstrata.operators.clustering.cells import Cells, build_cells_per_seed
from spendstrata.operators.clustering.points import UNGROUPED, Block, Labeler, Points
from spendstrata.sources.small import create_small_df


@dataclass(frozen=True)
class FitSpec:
    """Parameters of one fit: cluster count ``k``, random ``seed``, group and optional bootstrap resample."""

    k: int
    seed: int = DEFAULTS.seed
    resample: int | None = None
    group: int = UNGROUPED


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres and the moments of the rows assigned to each."""

    centres: np.ndarray
    moments: np.ndarray
    n_iterations: int

    @property
    def sizes(self) -> list[int]:
        return [round(weight) for weight in self.moments[:, 0]]

    @property
    def cluster_inertias(self) -> list[float]:
        return sum_squared_distances(self.moments, self.centres).tolist()

    @property
    def inertia(self) -> float:
        return sum(self.cluster_inertias)

    @property
    def inertia_about_means(self) -> float:
        """Sum of squared distances to the cluster means, which are nearly equal to the centres at convergence."""
        return float(sum_squared_distances(self.moments).sum())


@dataclass
class _LloydState:
    """State of one run during refinement: the next centres to evaluate and the last evaluated model."""

    fit: FitSpec
    centres: np.ndarray
    model: KMeansModel | None = None
    gain: float = np.inf
    shift: float = np.inf
    last_means: np.ndarray | None = None
    n_gains: int = 0

    def advance(self, moments: np.ndarray) -> None:
        new_model = KMeansModel(
            self.centres, moments, self.model.n_iterations + 1 if self.model else 0
        )
        if self.model:
            self.gain = self.model.inertia - new_model.inertia
        self.model, self.centres = new_model, centroids(
            new_model.moments, if_empty=self.centres
        )
        self.shift = float(((self.centres - new_model.centres) ** 2).sum())

    def hasten(self) -> None:
        """Apply momentum that grows with each consecutive improvement, which saves a third of the passes."""
        means = self.centres
        self.n_gains = (
            self.n_gains + 1 if self.last_means is not None and self.gain > 0 else 0
        )
        if self.n_gains:
            self.centres = means + self.n_gains / (self.n_gains + 2) * (
                means - self.last_means
            )
        self.last_means = means


def fit_kmeans(
    points: Points,
    specs: Iterable[FitSpec],
    settings: Settings = DEFAULTS,
    cells: Mapping[int, Cells] | None = None,
) -> dict[FitSpec, KMeansModel]:
    """Fit the best of ``settings.n_starts`` runs for each spec, with clusters sorted by descending size.

    ``cells`` may supply precomputed cells for ``settings.seed``. Each result is independent of the other specs.
    """
    specs = list(dict.fromkeys(specs))
    if any(spec.group not in points.sizes for spec in specs):
        raise DataError("There are no usable rows to fit a model on.")
    cells_by_seed = {} if cells is None else {settings.seed: cells}
    n_resamples: dict[int, int] = defaultdict(int)
    for spec in (spec for spec in specs if spec.seed not in cells_by_seed):
        n_resamples[spec.seed] = max(
            n_resamples[spec.seed], 0 if spec.resample is None else spec.resample + 1
        )
    if n_resamples:
        cells_by_seed |= build_cells_per_seed(points, n_resamples)
    cells_by_spec = {spec: cells_by_seed[spec.seed][spec.group] for spec in specs}
    tolerances = {
        spec: settings.tolerance * spec_cells.mean_variance
        for spec, spec_cells in cells_by_spec.items()
    }

    active = runs = _search_initial_centres(points, cells_by_spec, settings)
    for _ in range(settings.max_iterations):
        if not active:
            break
        _run_lloyd_iteration(points, active)
        active = [
            run for run in active if run.gain != 0 and run.shift > tolerances[run.fit]
        ]
        for run in active:
            run.hasten()
    best_models = {
        run.fit: run.model for run in sorted(runs, key=lambda run: -run.model.inertia)
    }
    return {spec: _sort_clusters_by_size(best_models[spec]) for spec in specs}


def fit_from_centres(
    points: Points,
    initial_centres: Sequence[np.ndarray],
    settings: Settings = DEFAULTS,
    weighted: bool = False,
) -> list[KMeansModel]:
    """Run standard Lloyd iterations from each set of initial centres, preserving their order.

    A run stops after the first iteration whose total squared centre shift is at most the tolerance.
    If ``weighted``, each point's first label is used as its sample weight.
    """
    runs = [_LloydState(FitSpec(len(centres)), centres) for centres in initial_centres]
    active = runs
    while active:
        # A converged run needs one more pass to evaluate its final centres.
        next_active = [
            run
            for run in active
            if run.model is None
            or (
                run.shift > settings.tolerance
                and run.model.n_iterations + 1 < settings.max_iterations
            )
        ]
        _run_lloyd_iteration(points, active, weighted)
        active = next_active
    return [run.model for run in runs]


def model_labeler(models: Mapping[FitSpec, KMeansModel]) -> Labeler:
    """Return a labeler that assigns rows to their nearest centre, once per model of their group, in order."""
    centres_by_group = defaultdict(list)
    for spec, model in models.items():
        centres_by_group[spec.group].append(model.centres)
    return lambda block: [
        nearest(block.x, centres) for centres in centres_by_group[block.group]
    ]


def build_centroid_table(
    spark: SparkSession,
    models: Mapping[FitSpec, KMeansModel],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one row per k and cluster, with its size, inertia and centre."""
    rows = [
        (spec.k, cluster, size, inertia, *centre)
        for spec, model in models.items()
        for cluster, (size, inertia, centre) in enumerate(
            zip(model.sizes, model.cluster_inertias, model.centres)
        )
    ]
    return create_small_df(
        spark,
        rows,
        f"k int, cluster int, n_accounts bigint, inertia double, {double_fields(features)}",
    )


def stack_centres_by_k(
    centres: Iterable[tuple[FitSpec, np.ndarray]],
) -> list[tuple[tuple[FitSpec, ...], np.ndarray]]:
    """Stack the centres of consecutive fits with the same k so they can share one matrix multiplication."""
    batches = (
        zip(*entries) for _, entries in groupby(centres, key=lambda entry: entry[0].k)
    )
    return [(specs, np.stack(batch_centres)) for specs, batch_centres in batches]


def _run_lloyd_iteration(
    points: Points, runs: Sequence[_LloydState], weighted: bool = False
) -> None:
    """Advance all ``runs`` by one Lloyd iteration, in a single pass over the rows."""
    runs_by_group: dict[int, list[_LloydState]] = defaultdict(list)
    for run in sorted(runs, key=lambda run: run.fit.k):
        runs_by_group[run.fit.group].append(run)
    plans = {
        group: _plan_pass(group_runs) for group, group_runs in runs_by_group.items()
    }
    width = points.dimensions + 2

    def compute_block_moments(block: Block) -> np.ndarray:
        resamples, stacks = plans[block.group]
        row_moments, bootstrap_counts = point_moments(block.x), bootstrap_count_matrix(
            block.ids, resamples
        )
        if weighted:
            row_moments = row_moments * block.labels[0][:, None]
        sums = [
            centre_sets.cluster_moments(
                block.x, row_moments, bootstrap_counts, resample_indices
            )
            for centre_sets, resample_indices in stacks
        ]
        return np.vstack([stack.reshape(-1, width) for stack in sums])

    end_offsets = {
        group: np.cumsum([run.fit.k for run in group_runs])
        for group, group_runs in runs_by_group.items()
    }
    totals = points.sum_blocks(
        compute_block_moments,
        {group: (int(offsets[-1]), width) for group, offsets in end_offsets.items()},
    )
    for group, group_runs in runs_by_group.items():
        for run, moments in zip(
            group_runs, np.split(totals[group], end_offsets[group][:-1])
        ):
            run.advance(moments)


def _plan_pass(
    runs: Sequence[_LloydState],
) -> tuple[list[int | None], list[tuple[CentreSets, np.ndarray]]]:
    """Return the distinct resamples of ``runs`` and, per k, the stacked centres with each run's resample index."""
    resamples = list(dict.fromkeys(run.fit.resample for run in runs))
    return resamples, [
        (
            CentreSets.of(centres),
            np.array([resamples.index(spec.resample) for spec in specs]),
        )
        for specs, centres in stack_centres_by_k((run.fit, run.centres) for run in runs)
    ]


def _search_initial_centres(
    points: Points, cells: Mapping[FitSpec, Cells], settings: Settings
) -> list[_LloydState]:
    """Find each fit's initial centres on its cells. Fits run in parallel, and a task gets only the cells it needs."""
    if not cells:
        return []
    specs = list(cells)
    n_tasks = min(len(cells), points.spark.sparkContext.defaultParallelism)
    searches = [
        (
            spec_index,
            spec.seed,
            spec.k,
            spec.resample,
            spec_cells.moments,
            spec_cells.weights(spec.resample),
        )
        for spec_index, (spec, spec_cells) in enumerate(cells.items())
    ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (
            payload for batch in batches for payload in batch["share"].to_pylist()
        ):
            for spec_index, seed, k, resample, moments, weights in pickle.loads(
                payload
            ):
                rng = np.random.default_rng(
                    [seed, k, 0 if resample is None else resample + 1]
                )
                optima = find_local_optima(
                    moments * weights[:, None],
                    k,
                    settings.n_starts,
                    rng,
                    settings.max_iterations,
                )
                yield pa.record_batch(
                    {
                        "number": [spec_index] * len(optima),
                        "centres": [centres.ravel() for centres in optima],
                    }
                )

    payloads = pa.table(
        {"share": [pickle.dumps(searches[task::n_tasks]) for task in range(n_tasks)]}
    )
    optima_df = points.spark.createDataFrame(payloads).mapInArrow(
        search_partition, "number bigint, centres array<double>"
    )
    return [
        _LloydState(
            specs[row["number"]], np.reshape(row["centres"], (-1, points.dimensions))
        )
        for row in optima_df.toArrow().to_pylist()
    ]


def _sort_clusters_by_size(model: KMeansModel) -> KMeansModel:
    order = order_by_size_desc(model.moments)
    return KMeansModel(model.centres[order], model.moments[order], model.n_iterations)
