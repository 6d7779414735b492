"""Tests that training computes distances in single precision only where it cannot affect labels or sampling."""

import numpy as np
import pytest

from spendstrata.functions import centres, families
from spendstrata.operators.clustering import cells


def squared_distances(x: np.ndarray, centre_sets: np.ndarray) -> np.ndarray:
    return ((x[:, None] - centre_sets[..., None, :, :]) ** 2).sum(axis=-1)


@pytest.mark.parametrize("n_anchors", [40, 700])
def test_exact_distances_are_computed_only_for_sampling_candidates_and_rows_near_anchors(
    monkeypatch, n_anchors
):
    rng = np.random.default_rng(0)
    x = rng.permutation(
        np.vstack([rng.normal(0, 1, (5000, 6)), rng.normal(5, 1e-4, (200, 6))])
    )
    anchors = x[:n_anchors]
    thresholds = rng.exponential(50, len(x))
    exact_row_counts = []
    exact_fn = cells._squared_gaps
    monkeypatch.setattr(
        cells,
        "_squared_gaps",
        lambda rows, targets: exact_row_counts.append(len(rows))
        or exact_fn(rows, targets),
    )

    actual = cells._sampling_distances(x, anchors, thresholds)
    expected = squared_distances(x, anchors).min(axis=1)
    needs_exact = (expected >= thresholds) | (expected < 1e-3)
    assert np.array_equal(actual >= thresholds, expected >= thresholds)
    assert actual[needs_exact] == pytest.approx(expected[needs_exact], rel=1e-12, abs=0)
    assert (
        actual.sum() == pytest.approx(expected.sum(), rel=1e-6)
        and sum(exact_row_counts) < len(x) / 4
    )
    approx_distances, error_bounds = centres.approx_nearest_sq_distances(x, anchors)
    assert (np.abs(approx_distances - expected) <= error_bounds).all()


@pytest.mark.parametrize("k", [1, 3, 13, 14])
def test_small_k_falls_back_to_double_precision_only_for_near_ties(k):
    rng = np.random.default_rng(0)
    centre_sets = rng.normal(0, 1, (5, k, 6))
    x = np.vstack(
        [
            rng.normal(0, 1, (3000, 6)),
            centre_sets[0, :2].mean(axis=0) + rng.normal(0, 1e-9, (100, 6)),
        ]
    )
    assert centres._nearest_in_sets_float32(x, centre_sets)[1][:3000].mean() > 0.99
    for scale in (1e-30, 1, 1e30):
        expected = squared_distances(x * scale, centre_sets * scale).argmin(axis=2)
        assert np.array_equal(
            centres.nearest_in_sets(x * scale, centre_sets * scale), expected
        )


@pytest.mark.parametrize("is_weighted", [False, True])
def test_shared_aggregation_across_sets_and_families_gives_exact_moments_per_set(
    is_weighted,
):
    rng, k = np.random.default_rng(0), 6
    x = (rng.normal(0, 1, (4001, 6)) * 16).round() / 16
    base_sets = rng.normal(0, 1, (7, k, 6))
    perturbed_sets = [
        rng.permutation(base + rng.normal(0, 0.003, base.shape))
        for base in base_sets
        for _ in range(9)
    ]
    centre_sets = families.CentreSets.of(
        np.array([*rng.normal(0, 1, (10, k, 6)), *perturbed_sets, *np.zeros((9, k, 6))])
    )
    weights = (
        rng.poisson(1, (7, len(x))).astype(np.int8)
        if is_weighted
        else np.ones((7, len(x)), np.int8)
    )
    moments = centres.point_moments(x)
    weight_indices = rng.integers(7, size=len(centre_sets.centres))

    labels_per_set = [
        squared_distances(x, centre_set).argmin(axis=1)
        for centre_set in centre_sets.centres
    ]
    expected = [
        np.eye(k)[labels].T * weights[i] @ moments
        for labels, i in zip(labels_per_set, weight_indices)
    ]
    assert np.array_equal(
        centre_sets.cluster_moments(x, moments, weights, weight_indices), expected
    )
    assert len(centre_sets.families) == 7 > families.FAMILIES_PER_BATCH
