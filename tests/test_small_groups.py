"""Tests that the pre-clustering summary preserves small, well-separated clusters in imbalanced data."""

import numpy as np
import pytest

from spendstrata.config import DEFAULTS
from spendstrata.functions.centres import sum_squared_distances
from spendstrata.operators.clustering.cells import build_cells
from spendstrata.operators.clustering.kmeans import FitSpec, fit_kmeans
from spendstrata.operators.clustering.points import Points
from spendstrata.operators.clustering.ward import build_hierarchy
from spendstrata.plans.inputs import load_scaled_accounts
from tests import brute_force, made_up

CUTS = [*range(2, 11), 30]


def write_imbalanced_tables(
    data_dir, large_cluster_size: int, spread: float, seed: int
) -> str:
    accounts = made_up.make_account_rows(
        made_up.generate_imbalanced_clusters(large_cluster_size, spread, seed)
    )
    return made_up.write_tables(data_dir, {"account_spend": accounts})


@pytest.mark.parametrize(
    "table",
    [(1000, 0.004, 1), (5000, 0.02, 2), (5000, 0.004, 3), (5000, 0.004, 4)],
    ids=str,
)
def test_ward_and_kmeans_inertia_is_within_tolerance_of_reference(
    spark, tmp_path, table
):
    data_dir = write_imbalanced_tables(tmp_path, *table)
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        cells = build_cells(points)
        hierarchy = build_hierarchy(points, cells)
        models = fit_kmeans(points, map(FitSpec, DEFAULTS.sweep_ks), cells=cells)
    x = brute_force.scaled(data_dir)
    for k, labels in brute_force.ward_cuts(x, CUTS).items():
        assert sum_squared_distances(
            hierarchy.cut_moments(k)
        ).sum() <= 1.05 * brute_force.inertia(x, labels)
    for spec, model in models.items():
        assert model.inertia <= 1.01 * brute_force.least_inertia(data_dir, spec.k)


def test_every_seed_finds_small_clusters_in_60k_accounts(spark, tmp_path):
    data_dir = write_imbalanced_tables(tmp_path, 30_000, 0.004, 3)
    specs = [
        FitSpec(5),
        FitSpec(10),
        *(FitSpec(4, seed) for seed in DEFAULTS.stability_seeds),
    ]
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        models = fit_kmeans(points, specs)
    for spec, model in models.items():
        assert brute_force.compute_inertia(
            brute_force.scaled(data_dir), model.centres
        ) <= 1.01 * brute_force.least_inertia(data_dir, spec.k)


def test_anchors_vary_by_seed_and_rows_are_assigned_to_nearest_anchor(
    spark, medium_dir
):
    with Points.of(load_scaled_accounts(spark, medium_dir)) as points:
        (first_cells,), (second_cells,) = (
            build_cells(points, seed).values() for seed in (1, 2)
        )
    assert (
        np.isin(
            first_cells.locate.anchors.sum(axis=1),
            second_cells.locate.anchors.sum(axis=1),
        ).mean()
        < 0.6
    )
    assignments = brute_force.nearest(
        brute_force.scaled(medium_dir), first_cells.locate.anchors
    )
    assert first_cells.moments[:, 0].tolist() == np.bincount(assignments).tolist()
