"""Jobs that compare cluster counts (k) using K-Means and Ward hierarchical clustering."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import DEFAULTS, Settings
from spendstrata.operators.clustering.cells import Cells, build_cells
from spendstrata.operators.clustering.kmeans import FitSpec, fit_kmeans
from spendstrata.operators.clustering.points import Block, Points
from spendstrata.operators.clustering.selection import ClusteringInputs
from spendstrata.operators.clustering.sweeps import (
    compare_methods,
    score_kmeans,
    score_ward,
    silhouette_profile,
)
from spendstrata.operators.clustering.ward import build_hierarchy
from spendstrata.plans.inputs import load_scaled_accounts
from spendstrata.session import checkpoint_frame, memoize, run_concurrently
from spendstrata.sources.workspace import Workspace


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit K-Means for each k in the sweep and return the scores for the elbow and silhouette curves."""
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        return _fit_and_score_kmeans(
            points, build_cells(points, settings.seed), settings
        )


def silhouette_profile_best_two(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-account silhouette plot data for the two best values of k in the K-Means sweep."""
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        cells = build_cells(points, settings.seed)
        return silhouette_profile(
            points, cells, _fit_and_score_kmeans(points, cells, settings)
        )


def ward_k_sweep(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each cut of the Ward hierarchy to cross-check the choice of k."""
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        return score_ward(
            points,
            build_hierarchy(points, build_cells(points, settings.seed)),
            settings.sweep_ks,
        )


def ward_account_labels(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's cluster label at each nested cut of the Ward hierarchy."""
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        hierarchy = build_hierarchy(points, build_cells(points, settings.seed))
        ks = hierarchy.possible(settings.sweep_ks)
        labeler = hierarchy.labeler(ks)

        def label_block(block: Block) -> Iterator[Sequence]:
            return ((block.ids, k, clusters) for k, clusters in zip(ks, labeler(block)))

        return checkpoint_frame(
            points.map_blocks(label_block, "account_id bigint, k int, cluster int")
        )


def ward_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated Ward dendrogram: its leaf groups and their merges."""
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        return build_hierarchy(points).dendrogram(spark)


def kmeans_ward_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare K-Means and Ward for each k, including the agreement between their cluster assignments."""
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        cells = build_cells(points, settings.seed)
        get_hierarchy = memoize(lambda: build_hierarchy(points, cells))
        scores = run_concurrently(
            spark,
            lambda: _fit_and_score_kmeans(points, cells, settings),
            lambda: score_ward(points, get_hierarchy(), settings.sweep_ks),
        )
        return compare_methods(points, get_hierarchy(), *scores)


def write_sweep_charts(groundwork: ClusteringInputs, workspace: Workspace) -> None:
    """Write chart data for the saved ``kmeans_scores`` and ``ward_scores``, which must use the same features."""
    kmeans_scores = workspace.read("kmeans_scores")
    ward_scores = workspace.read("ward_scores")
    points = groundwork.placed_points()
    workspace.write_all(
        silhouette_profile=lambda: silhouette_profile(
            points, groundwork.cells(), kmeans_scores
        ),
        method_comparison=lambda: compare_methods(
            points, groundwork.hierarchy(), kmeans_scores, ward_scores
        ),
        dendrogram=lambda: groundwork.hierarchy().dendrogram(workspace.spark),
    )


def _fit_and_score_kmeans(
    points: Points, cells: Mapping[int, Cells], settings: Settings
) -> DataFrame:
    fit_specs = [FitSpec(k, settings.seed) for k in settings.sweep_ks]
    return score_kmeans(points, cells, fit_kmeans(points, fit_specs, settings, cells))
