"""Tests for the fits and label comparisons used in model selection."""

from threading import Barrier

import numpy as np

from spendstrata.config import FEATURES, Settings
from spendstrata.operators import agreement
from spendstrata.operators.clustering import selection
from spendstrata.operators.clustering.kmeans import fit_kmeans


def test_sweep_and_refits_run_concurrently_without_duplicate_fits(spark, monkeypatch):
    settings = Settings(
        sweep_ks=(2, 3), candidate_ks=(2,), stability_seeds=(42, 7), n_bootstraps=2
    )
    barrier = Barrier(2, timeout=30)
    recorded_fits = []

    def fit_after_barrier(points, fits, *args):
        recorded_fits.extend(fits)
        barrier.wait()
        return fit_kmeans(points, fits, *args)

    monkeypatch.setattr(selection, "fit_kmeans", fit_after_barrier)
    df = spark.range(100).selectExpr(
        "id AS account_id", *(f"id % 2 + id / 1e4D AS {name}" for name in FEATURES)
    )
    with selection.ClusteringInputs(df, settings) as inputs:
        evidence = selection.gather_evidence(inputs, settings)
    assert len(recorded_fits) == len(set(recorded_fits)) == 5
    assert sorted(
        (row.n_runs, row.mean_ari) for row in evidence.stability_summary.collect()
    ) == [(1, 1), (2, 1)]


def test_membership_bitmap_intersections_match_contingency_table():
    first, second = np.random.default_rng(0).integers(-1, 3, (2, 1001))
    counts = np.bitwise_count(
        agreement._membership_bitmaps(first)[:, None]
        & agreement._membership_bitmaps(second)
    ).sum(axis=2)
    assert counts.tolist() == [
        [((first == left) & (second == right)).sum() for right in range(3)]
        for left in range(3)
    ]
    assert not agreement._membership_bitmaps(np.full(70, -1)).any()
