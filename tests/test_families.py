"""Tests that cluster moments for many similar centre sets match brute-force assignment to each set."""

import numpy as np
import pytest

from spendstrata.functions.centres import point_moments
from spendstrata.functions.families import CentreSets, to_unit_homogeneous


@pytest.mark.parametrize("k", [2, 4])
@pytest.mark.parametrize("noise", [0, 0.01])
def test_similar_centre_sets_share_most_assignments_and_yield_exact_moments(k, noise):
    rng = np.random.default_rng(0)
    x = (rng.normal(0, 1, (6000, 6)) * 16).round() / 16
    base_centres = 2 * np.eye(6)[:k]
    similar_sets = [
        rng.permutation(base_centres + rng.normal(0, noise, base_centres.shape))
        for _ in range(30)
    ]
    centres = np.array([rng.normal(0, 1, (k, 6)), *similar_sets, *np.zeros((3, k, 6))])
    moments = point_moments(x)
    weights = rng.poisson(1, (7, len(x))).astype(np.int8)
    centre_sets = CentreSets.of(centres)
    weight_indices = rng.integers(7, size=len(centres))

    labels = ((x[:, None] - centres[:, None]) ** 2).sum(axis=3).argmin(axis=2)
    expected = [
        np.eye(k)[set_labels].T * weights[row] @ moments
        for set_labels, row in zip(labels, weight_indices)
    ]
    assert np.array_equal(
        centre_sets.cluster_moments(x, moments, weights, weight_indices), expected
    )
    [family] = centre_sets.families
    assert (
        len(family.sets) == 30
        and family.sure_members(to_unit_homogeneous(x)).any(axis=0).mean() > 0.85
    )
